"""Stratified sharding that preserves the corpus's source mixture in every shard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    lit,
    to_json,
    xxhash64,
)

from fairline.llm.frames import SEGMENT_ROWS, AliasedFrame, uniform
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based position within the shard.

    Each source is shuffled by a seeded hash of ``keys``. The row with rank r out of n gets the sort
    key (r + phase) / n, with one random phase per source, which spreads the source evenly over
    [0, 1). All rows are sorted by that key and split into shards whose row counts differ by at most
    one. Every shard, and every contiguous range within it, therefore has the corpus's mixture.

    The result does not depend on partitioning; rows with the same source and keys get adjacent
    ranks. Null sources form their own group, and null keys are hashed like any others. Duplicate
    rows get separate slots. With fewer rows than shards, some shards are empty. Other columns pass
    through, and empty input gives an empty result. Both rankings run in segments to avoid a
    single-task bottleneck.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    null_safe_source = to_json(array("source"))
    aliased = AliasedFrame(
        docs, source=null_safe_source, draw=xxhash64(lit(seed), *keys)
    )
    hashed = materialize(aliased.rows)
    source_counts = materialize(
        hashed.groupBy("source").agg(count("*").alias("source_rows"))
    )
    ranked = with_preceding_sums(
        hashed, ["source"], ["draw"], {"rank": lit(1)}, SEGMENT_ROWS
    )
    sort_key = (col("rank") + uniform(lit(seed), "source")) / col("source_rows")
    keyed = materialize(
        ranked.join(source_counts, "source").withColumn("fraction", sort_key)
    )

    indexed = with_preceding_sums(
        keyed, [], ["fraction", "source"], {"place": lit(1)}, SEGMENT_ROWS
    )
    n_rows = max(hashed.count(), 1)
    shard = _int_div(col("place") * n_shards, n_rows)
    shard_start = _int_div(shard * n_rows + (n_shards - 1), n_shards)
    return aliased.restore(
        indexed, shard=shard.cast("int"), slot=col("place") - shard_start
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks, each covering a range of slots. Reading its files in
    part-number order gives its rows in slot order. Empty input creates no partition directories.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
