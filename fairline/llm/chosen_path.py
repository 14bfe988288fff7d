"""Bucket similar sets with the Chosen Path algorithm of Christiani, Pagh and Sivertsen (2018).

All sets start in one bucket. Each bucket samples 1/threshold sketch positions on average and, for
each position, assigns its sets to child buckets keyed by their sketch value there. Two sets at the
threshold are thus expected to share one child of every bucket they share, while less similar sets
separate quickly. A single run can miss a pair, so runs are repeated until the target recall is met.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fairline.llm.frames import uniform, with_group_aggregates
from fairline.sources.scratch import materialize

# Path depth assumed for the initial number of runs. More runs are added if any path goes deeper.
EXPECTED_DEPTH = 3
# Minimum number of shingles that a set contributes to its bucket's load.
MIN_LOAD = 1000


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for a similarity join.

    ``recall`` is the minimum probability of finding a pair at the ``threshold``; it is higher for
    more similar pairs. Buckets of up to ``small_bucket`` sets are not split further. That limit
    doubles at each level, since splitting cannot break up a large cluster of truly similar sets.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    small_bucket: int = 1000
    sketch_size: int = 64
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        if self.least_agreement() == 0:
            raise ValueError(
                "The sketch is too small to reach this recall at this threshold."
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching sketch positions for a pair to be verified.

        This filter uses half of the false-negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    def recall_after(self, n_runs: int, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a path this deep and is verified."""
        match_rate = np.linspace(0, 1, self.sketch_size + 1)
        p_extra_child, n_children = math.modf(1 / self.threshold)
        p_survive = np.ones_like(match_rate)
        for _ in range(depth):
            p_miss = 1 - match_rate * p_survive
            p_survive = 1 - p_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_miss
            )
        p_found = self._agreement_chances() * (1 - (1 - p_survive) ** n_runs)
        return float(p_found[self.least_agreement() :].sum())

    def runs_needed(self, depth: int) -> int:
        n_runs = 1
        while self.recall_after(n_runs, depth) < self.recall:
            n_runs += 1
        return n_runs

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch positions at the threshold."""
        n, p = self.sketch_size, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def build_leaf_buckets(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return leaf buckets with two or more sets, as rows of ``bucket``, member ``id`` and ``load``.

    ``sets`` is a materialized DataFrame of ``id``, ``sketch`` and ``n_shingles``. A bucket's load
    is the sum of its members' shingle counts, each raised to at least ``MIN_LOAD``.
    """
    leaves, n_runs, depth = [], 0, EXPECTED_DEPTH
    while (required_runs := config.runs_needed(depth)) > n_runs:
        levels = _run_repetitions(sets, range(n_runs, required_runs), config)
        leaves = leaves + levels
        n_runs = required_runs
        depth = max(depth, len(levels))
    return reduce(DataFrame.union, leaves)


def _run_repetitions(
    sets: DataFrame, runs: range, config: ChosenPathConfig
) -> list[DataFrame]:
    """Execute several runs in one batch and return the leaf buckets of each level."""
    roots = array(*[xxhash64(lit(config.seed), lit(run)) for run in runs])
    active_sets = sets.select("id", "sketch", "n_shingles", roots.alias("parents"))
    load = F.sum(greatest("n_shingles", lit(MIN_LOAD)))
    levels = []
    while True:
        children = _assign_child_buckets(active_sets, config)
        with_stats = with_group_aggregates(
            children, "bucket", size=count("*"), load=load
        )
        members = materialize(with_stats.filter(col("size") > 1).drop("n_shingles"))
        is_leaf = col("size") <= config.small_bucket * 2 ** len(levels)
        levels.append(members.filter(is_leaf).select("bucket", "id", "load"))
        oversized = members.filter(~is_leaf)
        if not oversized.count():
            return levels
        parents = oversized.groupBy("id").agg(collect_list("bucket").alias("parents"))
        active_sets = materialize(active_sets.drop("parents").join(parents, "id"))


def _assign_child_buckets(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each set to its next-level buckets. Sampling depends only on the parent bucket's id."""
    n_children = floor(1 / config.threshold + uniform("parent"))
    sketch_index = pmod(xxhash64("parent", "child"), lit(config.sketch_size)).cast(
        "int"
    )
    bucket = xxhash64("parent", "child", get("sketch", sketch_index))
    return (
        sets.withColumn("parent", explode("parents"))
        .withColumn("child", explode(sequence(lit(1), n_children)))
        .select(bucket.alias("bucket"), "id", "n_shingles")
    )
