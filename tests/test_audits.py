import numpy as np
from pyspark.sql.functions import col, lit, rand, when

from fairline.operators import audits
from fairline.operators.market import compute_snapshot_features
from tests.helpers import (
    START_TIME,
    START_TIMES_SCHEMA,
    TICKS_SCHEMA,
    at,
    collect_sorted_tuples,
)

ARRIVALS_SCHEMA = "game_id string, tick_seq bigint, ts timestamp"


def test_time_order_audit_uses_arrival_order_and_allows_equal_timestamps(
    frame, short_segments
):
    in_order = [("good", i, at(seconds=i // 2)) for i in range(100)]
    out_of_order = [
        ("bad", i, at(seconds=seconds))
        for i, seconds in enumerate([5, 2.5, 3, 3, 2] * 20)
    ]
    assert collect_sorted_tuples(
        audits.audit_time_order(frame(ARRIVALS_SCHEMA, in_order + out_of_order))
    ) == [
        ("bad", 100, 40, 2.5, False, False),
        ("good", 100, 0, 0.0, True, False),
    ]
    assert collect_sorted_tuples(
        audits.audit_time_order(frame(ARRIVALS_SCHEMA, in_order)), "all_in_order"
    ) == [(True,)]


def test_outcome_column_fails_leakage_audit_even_for_empty_table(frame):
    table = frame(
        "`odd.name` int, final_score int, semifinal_no int", [(1, None, 2), (3, 4, 5)]
    )
    assert collect_sorted_tuples(audits.audit_leakage(table, "t")) == [
        ("t", "final_score", 1, True, False),
        ("t", "odd.name", 2, False, False),
        ("t", "semifinal_no", 2, False, False),
    ]
    empty_table_audit = audits.audit_leakage(table.limit(0), "t")
    assert (
        collect_sorted_tuples(empty_table_audit, "n_filled", "table_passes")
        == [(0, False)] * 3
    )


def test_null_labels_are_profiled_but_excluded_from_class_count(frame):
    table = frame("y int", [(1,), (1,), (0,), (None,)])
    expected = [("t", None, 1, 4, 2), ("t", 0, 1, 4, 2), ("t", 1, 2, 4, 2)]
    assert collect_sorted_tuples(audits.label_profile(table, "t", "y")) == expected
    assert collect_sorted_tuples(audits.label_profile(table.limit(0), "t", "y")) == []


def test_settled_game_requires_start_time_both_sides_and_result(frame):
    start_times = [
        ("full", START_TIME),
        ("full", at(days=1)),
        ("full", START_TIME),
        ("lopsided", START_TIME),
        ("", START_TIME),
    ]
    schedule = frame(START_TIMES_SCHEMA, [("L", *start) for start in start_times])
    sides = [("full", "HOME"), ("full", "AWAY"), ("lopsided", "HOME")]
    ticks = frame(
        TICKS_SCHEMA,
        [("L", game, START_TIME, "b", runner, 2.0) for game, runner in sides],
    )
    results = frame(
        "league string, game_id string",
        [("L", game) for game in ("full", "lopsided", "x")],
    )
    coverage = audits.audit_game_coverage(
        schedule, ticks, compute_snapshot_features(ticks, schedule), results
    )
    assert collect_sorted_tuples(coverage.drop("league")) == [
        ("full", 2, 2, 2, True, True),
        ("lopsided", 1, 1, 1, True, False),
        ("x", 0, 0, 0, True, False),
    ]


def test_bin_bounds_are_observed_values_within_rank_tolerance(spark):
    skewed_feature = when(col("id") % 3 == 0, 0.5).otherwise(rand(1))
    table = spark.range(0, 60_000, numPartitions=4).select(
        lit("L").alias("league"), skewed_feature.alias("x")
    )
    values = np.sort(table.toArrow()["x"].to_numpy())
    bins = collect_sorted_tuples(
        audits.approx_feature_bins(table, ["x"], ["league"]), "bin_no", "upper_bound"
    )
    assert [bin_no for bin_no, _ in bins] == list(range(1, 255))
    for bin_no, bound in bins:
        lower_rank, upper_rank = (
            np.searchsorted(values, bound, side) / 60_000 for side in ("left", "right")
        )
        assert lower_rank < upper_rank
        assert lower_rank - 0.001 <= bin_no / 255 <= upper_rank + 0.001
