from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from fairline.operators.keyed import (
    first_per_key,
    join_lookup,
    last_per_key,
    top_per_key,
    drop_conflicting_keys,
)
from tests.helpers import get_executed_plan, settings, collect_sorted_tuples

# Lower the thresholds so a few megabytes trigger the skew handling that terabytes would by default.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 120_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    lookup_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = join_lookup(df, lookup_df, ["key"])
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
        )
    assert "skew=true" in plan


def test_join_lookup_matches_standard_join_semantics(frame):
    df = frame("key int, a string", [(1, "x"), (2, "y"), (None, "z")])
    lookup_df = frame("key bigint, b string", [(1, "one"), (None, "none")])
    actual = collect_sorted_tuples(join_lookup(df, lookup_df, ["key"], "left"))
    assert actual == [(None, "z", None), (1, "x", "one"), (2, "y", None)]


def test_first_and_last_per_key_return_whole_rows_including_nulls(frame):
    df = frame(
        "key string, place int, value int", [("a", 1, None), ("a", 2, 5), (None, 3, 6)]
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["place"])) == [
        (None, 3, 6),
        ("a", 1, None),
    ]
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["place"])) == [
        (None, 3, 6),
        ("a", 2, 5),
    ]


def test_exact_duplicates_are_deduplicated_but_null_conflicts_with_non_null(frame):
    df = frame(
        "key string, value int",
        [("a", 1), ("a", 1), ("b", 1), ("b", None), ("c", None)],
    )
    assert collect_sorted_tuples(drop_conflicting_keys(df, ["key"])) == [
        ("a", 1),
        ("c", None),
    ]


def test_top_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_per_key(df, ["key"], [desc("id")], 2, "place")
    assert collect_sorted_tuples(top_df) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
