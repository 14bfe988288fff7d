"""Joint feature histogram of a training table, computed once for all boosting rounds.

A *cell* is a combination of one bin per feature. Trees cannot distinguish rows within a cell, so
each round only needs the cell's sampled win and loss counts. These do not depend on earlier trees,
so a single shuffle computes them for every round. With few or correlated features, the number of
non-empty cells stays bounded as the table grows.
"""

import pickle
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, xxhash64

from fairline.models import binned_rows
from fairline.models.binned_rows import Tree
from fairline.models.examples import FEATURES, LABEL, WEIGHT
from fairline.models.tree_growth import TreeParams, grow_from_counts
from fairline.sources.scratch import create_scratch_dir

# The histogram is used for split finding only if it is small and actually compresses the data.
MAX_CELLS, MIN_ROWS_PER_CELL = 500_000, 2
# Target rows per counting task. Larger cells are split across tasks.
PART_ROWS = 200_000
# Rounds per task: each task loads the counts for this many rounds and fits their trees.
TASK_ROUNDS = 48
# Target cells per task when evaluating all trees to compute the training loss.
SCORED_CELLS = 50_000


def count_rows_per_cell(
    rows: DataFrame, n_rows: int, cuts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return non-empty cell IDs and row counts, or None for too many cells or weighted rows."""
    if (
        not binned_rows.can_index_cells(cuts)
        or not rows.filter(col(WEIGHT) != 1).select().isEmpty()
    ):
        return None
    cell_limit = min(MAX_CELLS, n_rows // MIN_ROWS_PER_CELL)
    cells_df = rows.select(FEATURES).mapInArrow(
        partial(binned_rows.cells, cuts=cuts), "cell long"
    )
    counts = (
        cells_df.groupBy("cell").count().limit(cell_limit + 1).toArrow().sort_by("cell")
    )
    return (
        None
        if len(counts) > cell_limit
        else (counts["cell"].to_numpy(), counts["count"].to_numpy())
    )


def aggregate_by_cell(
    rows: DataFrame, cuts: Sequence[np.ndarray], n_partitions: int
) -> DataFrame:
    """Aggregate to one row per cell and label, summing weights to preserve any ensemble's loss."""
    cell_id_udf = arrow_udf(
        lambda features: pa.array(binned_rows.to_cell_ids(features, cuts)), "long"
    )
    min_features = array(*[F.min(col(FEATURES)[i]) for i in range(len(cuts))])
    return (
        rows.withColumn("cell", cell_id_udf(FEATURES))
        .groupBy("cell", LABEL)
        .agg(min_features.alias(FEATURES), F.sum(WEIGHT).alias(WEIGHT))
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell", LABEL)
        .select(FEATURES, LABEL, WEIGHT)
    )


class CellCounts:
    """Fits trees from stored counts inside Spark tasks, so concurrent fits each get a core."""

    def __init__(
        self,
        drawn: DataFrame,
        cuts: Sequence[np.ndarray],
        cell_ids: np.ndarray,
        sizes: np.ndarray,
    ):
        self._spark = drawn.sparkSession
        grid_shape = binned_rows.bin_counts(cuts)
        self._path = f"{create_scratch_dir(self._spark, 'counts')}/rows"
        assign_partitions = partial(
            binned_rows.deal,
            cuts=cuts,
            filled=cell_ids,
            sizes=sizes,
            part_rows=PART_ROWS,
        )
        assigned_df = drawn.mapInArrow(
            assign_partitions, "part long, slot long, drawn binary"
        )
        grouped = assigned_df.repartition(
            int(sizes.sum()) // PART_ROWS + 1, "part"
        ).groupBy("part")
        counts_df = grouped.applyInArrow(binned_rows.count_draws, binned_rows.COUNTS)
        counts_df.write.partitionBy("byte").parquet(self._path)
        self._bins = np.array(
            np.unravel_index(cell_ids, grid_shape), np.min_scalar_type(max(grid_shape))
        )
        self._cuts = cuts
        self._margin = np.zeros(len(cell_ids))

    def extend(self, trees: list[Tree], rounds: Sequence[TreeParams]) -> None:
        """Fit one tree for each of the given rounds and append them to ``trees``."""
        for start in range(0, len(rounds), TASK_ROUNDS):
            batch = rounds[start : start + TASK_ROUNDS]
            batch_params = [
                params._replace(offered=list(params.offered)) for params in batch
            ]
            fit_batch = partial(
                grow_from_counts,
                bins=self._bins,
                margin=self._margin,
                rounds=batch_params,
            )
            [(serialized,)] = (
                self._counts(batch).mapInArrow(fit_batch, "grown binary").collect()
            )
            new_trees, self._margin = pickle.loads(serialized)
            trees.extend(new_trees)

    def weighted_rows(self) -> DataFrame:
        """Return roughly one weighted row per cell and label, preserving any ensemble's loss."""
        to_rows = partial(binned_rows.slot_rows, bins=self._bins, cuts=self._cuts)
        schema = "inputs array<double>, label double, weight double"
        rows = self._read({binned_rows.ALL_ROWS}).mapInArrow(to_rows, schema)
        partitioned_df = rows.repartition(
            len(self._margin) // SCORED_CELLS + 1, "inputs"
        )
        sorted_df = partitioned_df.sortWithinPartitions(xxhash64(*rows.columns))
        return sorted_df.toDF(FEATURES, LABEL, WEIGHT)

    def close(self) -> None:
        self._bins = self._margin = None

    def _counts(self, rounds: Sequence[TreeParams]) -> DataFrame:
        """Read the histogram for ``rounds``. Its size is bounded by cell count, not row count."""
        return self._read({params.number // 8 for params in rounds}).coalesce(1)

    def _read(self, byte_indices: set[int]) -> DataFrame:
        partition_paths = sorted(f"{self._path}/byte={byte}" for byte in byte_indices)
        reader = self._spark.read.schema(binned_rows.COUNTS).option(
            "basePath", self._path
        )
        return reader.parquet(*partition_paths)
