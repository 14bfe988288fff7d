"""Histogram-based gradient-boosted trees for large tables, with features binned only once.

Binned rows stay on the executors in cached blocks. Each tree level runs one Spark job, which
aggregates residuals by node, feature and bin. Only these histograms are collected to the driver.
When many rows have identical bins, ``cell_counts`` computes the same histograms without those jobs.

Binning, row and feature sampling, and the split criterion match MLlib's ``GBTClassifier``, so the
trees are the same. The only exception is tie-breaking: when two features split a node equally well,
MLlib's choice depends on rounding error, whereas this implementation picks the first.
"""

import json
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, transform
from pyspark.sql.types import ArrayType

from fairline.models import binned_rows
from fairline.models.binned_rows import Tree
from fairline.models.cell_counts import (
    CellCounts,
    count_rows_per_cell,
    aggregate_by_cell,
)
from fairline.models.examples import FEATURES, LABEL, WEIGHT
from fairline.models.tree_growth import TreeParams, grow_tree
from fairline.sources import files
from fairline.sources.scratch import create_scratch_dir

# Launching a task costs about as much as aggregating this many rows.
TASK_ROWS = 400_000
# Number of rounds between caching the margins. Newer trees are applied as the rows are read.
MARGIN_ROUNDS = 10
# Cached blocks hold sampling masks for this many rounds, and are then reloaded from storage.
STRETCH_ROUNDS = 64


@dataclass(frozen=True, eq=False)
class BinnedTrees:
    """A boosted classifier made of per-feature bin thresholds (``cuts``) and trees over the bins."""

    cuts: Sequence[np.ndarray]
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named for compatibility with MLlib's ensemble models."""
        return len(self.trees)

    def probability(self, inputs: Sequence[Column]) -> Column:
        """Return the predicted probability of class 1."""
        score_udf = arrow_udf(binned_rows.scorer(self.cuts, self.trees), "double")
        return score_udf(array(*[feature.cast("double") for feature in inputs]))

    def log_losses(self, examples: DataFrame, rounds: Sequence[int]) -> list[float]:
        """Compute the log loss after each of ``rounds`` (1-based) in a single pass."""
        sum_losses = partial(
            binned_rows.loss_sums, cuts=self.cuts, trees=self.trees, rounds=rounds
        )
        sums_df = _features_to_arrays(examples).mapInArrow(
            sum_losses, "weight double, losses array<double>"
        )
        weights, losses = zip(*sums_df.collect())
        return (np.sum(losses, axis=0) / sum(weights)).tolist()

    def save(self, path: str) -> None:
        payload = json.dumps(
            {"cuts": self.cuts, "trees": self.trees}, default=np.ndarray.tolist
        )
        files.write_line(SparkSession.active(), f"{path}/trees.json", payload)

    @classmethod
    def load(cls, path: str) -> "BinnedTrees":
        payload = json.loads(
            files.read_first_line(SparkSession.active(), f"{path}/trees.json")
        )
        trees = [
            (np.array(boxes, np.uint16), np.array(leaf_values))
            for boxes, leaf_values in payload["trees"]
        ]
        return cls([np.array(cuts) for cuts in payload["cuts"]], trees)


class RowBlocks:
    """Aggregates residuals over cached row blocks, running one Spark job per tree level."""

    def __init__(self, drawn: DataFrame, cuts: Sequence[np.ndarray], n_rows: int):
        self._n_bins = max(binned_rows.bin_counts(cuts))
        blocks_df = drawn.mapInArrow(
            partial(binned_rows.pack, cuts=cuts), "block binary"
        )
        # Write the blocks out to truncate their lineage, which each of the many small tasks must load.
        path = f"{create_scratch_dir(drawn.sparkSession, 'blocks')}/rows"
        blocks_df.rdd.map(lambda row: pickle.loads(row.block)).saveAsPickleFile(
            path, batchSize=1
        )
        stored_rdd = drawn.sparkSession.sparkContext.pickleFile(
            *files.escape_globs([path]), 1
        )
        self._stored = stored_rdd.coalesce(n_rows // TASK_ROWS + 2)
        self._cached = []
        self._n_cached = 0

    def extend(self, trees: list[Tree], rounds: Sequence[TreeParams]) -> None:
        """Append one tree per round, sampling features in the background during its first job."""
        with ThreadPoolExecutor(1) as pool:
            for params in rounds:
                feature_subsets = chain.from_iterable(pool.map(list, [params.offered]))
                with self._round_after(trees) as compute_histograms:
                    trees.append(
                        grow_tree(
                            compute_histograms, params._replace(offered=feature_subsets)
                        )
                    )

    @contextmanager
    def _round_after(
        self, trees: Sequence[Tree]
    ) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
        """Yield a function mapping boxes to the next round's histograms. Rounds must run in order."""
        blocks = self._blocks_after(trees)
        sample_rdd = _cache(
            blocks.mapPartitions(partial(binned_rows.next_sample, is_first=not trees))
        )
        try:
            yield partial(_aggregate_histograms, sample_rdd, self._n_bins)
        finally:
            sample_rdd.unpersist()
        if self._cached[1:]:
            self._cached.pop(0).unpersist()

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()

    def _blocks_after(self, trees: Sequence[Tree]) -> RDD:
        """Return the blocks with ``trees`` applied to their margins.

        Periodically reloading from storage keeps the cache small and the lineage short in a long fit.
        """
        if len(trees) % STRETCH_ROUNDS == 0:
            broadcast_trees = self._stored.context.broadcast(list(trees))
            resume = partial(
                binned_rows.resume, earlier=broadcast_trees, n_rounds=STRETCH_ROUNDS
            )
            blocks = self._stored.mapPartitions(resume)
        else:
            new_trees = trees[self._n_cached :]
            blocks = self._cached[-1].mapPartitions(
                partial(binned_rows.advance, trees=new_trees)
            )
            if len(new_trees) < MARGIN_ROUNDS:
                return blocks
        self._cached.append(_cache(blocks))
        self._n_cached = len(trees)
        return blocks


class BinnedBooster:
    """Trains with ``estimator``'s parameters. The fit can be inspected and resumed after any round."""

    def __init__(self, examples: DataFrame, n_rows: int, estimator: GBTClassifier):
        self._learner = estimator
        self._cuts = _find_split_thresholds(examples, estimator)
        self._trees = []
        self._context = examples.sparkSession.sparkContext
        rows = _features_to_arrays(examples)
        self._rows = rows
        rows_with_masks = _with_draws(rows, estimator)
        if cell_counts := count_rows_per_cell(rows, n_rows, self._cuts):
            self._residuals = CellCounts(rows_with_masks, self._cuts, *cell_counts)
        else:
            self._residuals = RowBlocks(rows_with_masks, self._cuts, n_rows)

    @property
    def n_grown(self) -> int:
        return len(self._trees)

    def grow_to(self, rounds: int) -> None:
        remaining_rounds = [
            self._round(round_idx) for round_idx in range(self.n_grown, rounds)
        ]
        self._residuals.extend(self._trees, remaining_rounds)

    def model(self, rounds: int) -> BinnedTrees:
        """Return the model truncated to its first ``rounds`` trees."""
        return BinnedTrees(self._cuts, self._trees[:rounds])

    @contextmanager
    def condensed(self, examples: DataFrame) -> Iterator[DataFrame]:
        """Yield ``examples`` aggregated by cell and cached for repeated scoring, with the same losses.

        If the fit does not use ``CellCounts``, the examples are yielded unchanged.
        """
        if not isinstance(self._residuals, CellCounts):
            yield examples
            return
        n_partitions = examples.rdd.getNumPartitions()
        aggregated_df = aggregate_by_cell(
            _features_to_arrays(examples), self._cuts, n_partitions
        ).persist()
        try:
            yield aggregated_df
        finally:
            aggregated_df.unpersist()

    def fitted_rows(self) -> DataFrame:
        """Return the training rows, pre-aggregated by cell when cell counts are available.

        The result has the same losses and needs no extra pass over the training examples.
        """
        has_cell_counts = isinstance(self._residuals, CellCounts)
        return self._residuals.weighted_rows() if has_cell_counts else self._rows

    def close(self) -> None:
        self._residuals.close()

    def _round(self, number: int) -> TreeParams:
        estimator = self._learner
        n_features = len(self._cuts)
        feature_fraction = float(estimator.getFeatureSubsetStrategy())
        seed = estimator.getSeed() + number
        feature_subsets = _sample_feature_subsets(
            self._context, n_features, feature_fraction, seed
        )
        return TreeParams(
            number=number,
            root=np.array([[0, max(map(len, self._cuts))]] * n_features, np.uint16),
            max_depth=estimator.getMaxDepth(),
            min_rows=estimator.getMinInstancesPerNode(),
            rate=estimator.getStepSize() if number else 1.0,
            offered=islice(feature_subsets, 2 ** estimator.getMaxDepth() - 1),
        )


def _aggregate_histograms(
    sample_rdd: RDD, n_bins: int, boxes: np.ndarray
) -> np.ndarray:
    compute_histograms = partial(
        binned_rows.task_histograms, boxes=boxes, n_bins=n_bins
    )
    return sum(sample_rdd.map(compute_histograms).collect())


def _sample_feature_subsets(
    sc: SparkContext, n_features: int, share: float, seed: int
) -> Iterator[list]:
    """Yield each node's candidate split features, using reservoir sampling with Spark's RNG."""
    subset_size = math.ceil(share * n_features)
    if subset_size == n_features:
        yield from repeat(list(range(subset_size)))
    seed_rng = getattr(sc._jvm, "java.util.Random")(seed)
    rng = getattr(sc._jvm, "org.apache.spark.util.random.XORShiftRandom")(0)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(subset_size))
        for feature_idx in range(subset_size, n_features):
            if (replace_idx := int(rng.nextDouble() * (feature_idx + 1))) < subset_size:
                reservoir[replace_idx] = feature_idx
        yield reservoir


def _find_split_thresholds(
    examples: DataFrame, estimator: GBTClassifier
) -> list[np.ndarray]:
    """Compute each feature's weighted quantiles using MLlib internals that PySpark does not expose.

    The quantiles are estimated from a sample. If its total weight is higher than expected, a few
    more thresholds than requested are returned.
    """
    jvm = examples.sparkSession._jvm

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    estimator._transfer_params_to_java()
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        estimator._java_obj, examples._jdf, jvm.scala.Some(2)
    )
    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def _with_draws(rows: DataFrame, estimator: GBTClassifier) -> DataFrame:
    """Add one sampling mask byte per eight rounds, with a bit set for each round that samples the row."""
    first_seed = estimator.getSeed() + 1
    fraction = estimator.getSubsamplingRate()
    mask_exprs = [
        " | ".join(
            f"if(rand({seed + bit}) < {fraction}D, {1 << bit}, 0)" for bit in range(8)
        )
        for seed in range(first_seed, first_seed + estimator.getMaxIter(), 8)
    ]
    mask_cols = [
        expr(mask_expr).alias(f"drawn_{i}") for i, mask_expr in enumerate(mask_exprs)
    ]
    # The identity lambda stops codegen from fusing all masks into a method too large for the JVM to compile.
    inputs = transform(FEATURES, lambda value: value).alias(FEATURES)
    return rows.select(inputs, LABEL, WEIGHT, *mask_cols)


def _features_to_arrays(examples: DataFrame) -> DataFrame:
    if isinstance(examples.schema[FEATURES].dataType, ArrayType):
        return examples
    return examples.select(
        vector_to_array(col(FEATURES)).alias(FEATURES), LABEL, WEIGHT
    )


def _cache(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
