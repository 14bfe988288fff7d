"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

GAME_KEY = ("league", "game_id")
RUNNER_KEY = (*GAME_KEY, "runner")

# Session config: target on-disk bytes per partition for ``repartition_by_input_size``.
PARTITION_BYTES_SETTING = "spark.fairline.storedBytesPerPartition"
# A tick takes about 5 bytes in Parquet, but about 200 in an aggregation hash table.
PARTITION_BYTES = 2 << 20


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a nearly unique key, scaling the partition count with the input size on disk.

    Grouping by such a key holds a task's entire input in memory, both before and after the shuffle.
    After repartitioning, the aggregation needs no further shuffle and per-task input does not grow
    with the table. Inputs that are small or of unknown size are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    jvm_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [jvm_leaves.apply(i) for i in range(jvm_leaves.size())]
    relations = [scan for scan in scans if scan.nodeName() == "LogicalRelation"]
    n_bytes = sum(
        scan.relation().sizeInBytes() for scan in relations if _is_file_scan(scan)
    )
    n_partitions = n_bytes // int(
        spark.conf.get(PARTITION_BYTES_SETTING, str(PARTITION_BYTES))
    )
    if n_partitions < 2:
        return df
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits the skewed partitions of
    ``df`` at runtime. AQE skips that split when an aggregation before or after the join shares the
    join's partitioning, which is the usual case here. Adding a hash of the keys as an extra join
    key gives the join a distinct partitioning.
    """
    key_hash = F.hash(*[col(key).cast("string") for key in keys])
    hashed = lookup.withColumn("_spread", key_hash)
    return (
        df.withColumn("_spread", key_hash)
        .join(hashed, [*keys, "_spread"], how)
        .drop("_spread")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, using map-side aggregation."""
    return _select_row_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, using map-side aggregation."""
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def drop_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping keys whose rows have conflicting values."""
    values = _non_key_struct(df, keys)
    consistent_values = when(F.min(values) == F.max(values), F.min(values))
    return _select_row_per_key(df, keys, consistent_values)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Each task applies the per-key limit locally, so few rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _is_file_scan(scan) -> bool:
    return scan.relation().getClass().getSimpleName() == "HadoopFsRelation"


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    selected = df.groupBy(*keys).agg(agg_expr.alias("_picked"))
    return selected.filter(col("_picked").isNotNull()).select(*keys, "_picked.*")
