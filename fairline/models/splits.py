"""Deterministic, exactly sized random splits that depend only on row keys and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from fairline import defaults
from fairline.operators.keyed import join_lookup
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

TRAIN = "train"
HOLDOUT = "holdout"
HOLDOUT_FRACTION = 0.25


def stratified_folds(
    rows: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    folds: int = 2,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Within each stratum, fold sizes differ by at most one.

    ``keys`` uniquely identify a row, and rows are ordered by a hash of the first key. When every
    game has one row per class, this keeps a game's mirrored rows in the same fold.
    """
    fold = (col("_place") % folds + 1).cast("int")
    return (
        _with_shuffle_position(rows, strata, keys, seed)
        .withColumn("fold", fold)
        .drop("_place")
    )


def stratified_holdout(
    rows: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add ``split``, holding out fraction ``share`` of each stratum, rounded to the nearest row."""

    def holdout_size(n_rows: Column) -> Column:
        return floor(n_rows * share + 0.5)

    position = col("_place")
    split = when(
        holdout_size(position + 1) > holdout_size(position), HOLDOUT
    ).otherwise(TRAIN)
    return (
        _with_shuffle_position(rows, strata, keys, seed)
        .withColumn("split", split)
        .drop("_place")
    )


def group_holdout(
    rows: DataFrame,
    strata: Sequence[str],
    group: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add ``split``, holding out a fraction of whole groups. Groups must not span strata."""
    groups_df = materialize(rows.select(*dict.fromkeys([*group, *strata])).distinct())
    splits_df = stratified_holdout(groups_df, strata, group, share, seed).select(
        *group, "split"
    )
    return join_lookup(rows, splits_df, group).select(*rows.columns, "split")


def _with_shuffle_position(
    rows: DataFrame, strata: Sequence[str], keys: Sequence[str], seed: int
) -> DataFrame:
    """Add ``_place``, each row's 0-based position in a seeded permutation of its stratum."""
    hashed_df = rows.withColumn("_draw", xxhash64(lit(seed), keys[0]))
    return with_preceding_sums(
        hashed_df, strata, ["_draw", *keys], {"_place": lit(1)}
    ).drop("_draw")
