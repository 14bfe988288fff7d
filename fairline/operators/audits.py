"""Data quality checks to run on feeds and feature tables before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from fairline.functions.betting import AWAY, HOME
from fairline.functions.times import seconds_between
from fairline.operators.keyed import GAME_KEY, union_by_name
from fairline.operators.series import with_lookback
from fairline.operators.ticks import usable_ticks
from fairline.sources.scratch import materialize

OUTCOME_PREFIX = "final_"
FEATURE_BINS = 255
# An approximate quantile has a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def audit_time_order(
    ticks: DataFrame,
    keys: Sequence[str] = ("game_id",),
    time_col: str = "ts",
    arrival_col: str = "tick_seq",
) -> DataFrame:
    """Report per key how often and how far timestamps go backward between consecutive arrivals."""

    def with_backward_seconds(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "setback", seconds_between(col(time_col), lag(time_col).over(window))
        )

    deltas = with_lookback(
        ticks.select(*keys, arrival_col, time_col),
        keys,
        [arrival_col],
        1,
        with_backward_seconds,
    )
    n_backward = count_if(col("setback") > 0)
    summary = materialize(
        deltas.groupBy(*keys).agg(
            count("*").alias("n_ticks"),
            n_backward.alias("n_backward"),
            greatest(F.max("setback"), lit(0.0)).alias("max_backward_seconds"),
            (n_backward == 0).alias("in_order"),
        )
    )
    return summary.withColumn(
        "all_in_order", lit(summary.filter(~col("in_order")).isEmpty())
    )


def audit_leakage(
    table: DataFrame, name: str, prefix: str = OUTCOME_PREFIX
) -> DataFrame:
    """Report each column's non-null count, and flag names starting with ``prefix`` as leakage."""
    leak_flags = [column.startswith(prefix) for column in table.columns]
    positional_df = table.toDF(*[f"column_{i}" for i in range(len(table.columns))])
    findings = [
        struct(
            lit(column).alias("column_name"),
            count(alias).alias("n_filled"),
            lit(is_leak).alias("leaks"),
        )
        for column, alias, is_leak in zip(
            table.columns, positional_df.columns, leak_flags
        )
    ]
    return positional_df.agg(array(*findings).alias("findings")).select(
        lit(name).alias("table_name"),
        inline("findings"),
        lit(not any(leak_flags)).alias("table_passes"),
    )


def label_profile(table: DataFrame, name: str, label: str) -> DataFrame:
    """Report a training table's size and class balance. Null labels get their own row."""
    class_counts = table.groupBy(col(label).cast("long").alias("label")).agg(
        count("*").alias("n_rows")
    )
    class_counts = materialize(class_counts)
    n_total, n_labels = class_counts.agg(F.sum("n_rows"), count("label")).first()
    return class_counts.select(
        lit(name).alias("dataset"),
        "label",
        "n_rows",
        lit(n_total).cast("long").alias("n_total"),
        lit(n_labels).cast("long").alias("n_labels"),
    )


def audit_game_coverage(
    schedule: DataFrame, ticks: DataFrame, snapshots: DataFrame, results: DataFrame
) -> DataFrame:
    """Report each game's coverage by source, and whether there is enough data to label it."""
    runner_flags = [
        F.max((col("runner") == runner).cast("long")) for runner in (HOME, AWAY)
    ]
    source_counts = [
        schedule.groupBy(*GAME_KEY).agg(
            count_distinct("start_time_utc").alias("n_starts")
        ),
        usable_ticks(ticks)
        .groupBy(*GAME_KEY)
        .agg(count("*").alias("n_ticks"), sum(runner_flags).alias("n_runners")),
        snapshots.groupBy(*GAME_KEY).agg(count("*").alias("n_snapshots")),
        results.select(*GAME_KEY, lit(1).alias("n_results")),
    ]
    count_cols = ("n_starts", "n_ticks", "n_runners")
    has_result = count("n_results") > 0
    return (
        union_by_name(source_counts)
        .filter(col("game_id") != "")
        .groupBy(*GAME_KEY)
        .agg(
            *[coalesce(F.max(name), lit(0)).alias(name) for name in count_cols],
            has_result.alias("has_result"),
            (has_result & (count("n_snapshots") > 0)).alias("settled"),
        )
    )


def approx_feature_bins(
    table: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    bins: int = FEATURE_BINS,
) -> DataFrame:
    """Compute each feature's equal-frequency bin boundaries from mergeable quantile sketches."""
    quantiles = [bin_no / bins for bin_no in range(1, bins)]
    bounds = table.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *[
            percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
            for name in features
        ],
    )
    return (
        bounds.unpivot([*by, "n_rows"], list(features), "feature", "bounds")
        .select(
            *by, "feature", "n_rows", posexplode("bounds").alias("index", "upper_bound")
        )
        .select(
            *by, "feature", (col("index") + 1).alias("bin_no"), "n_rows", "upper_bound"
        )
    )
