"""Decision-time market snapshots, labelled with game outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    unix_micros,
    when,
)

from fairline import defaults
from fairline.functions.betting import win_label
from fairline.functions.probability import squared_error
from fairline.operators.keyed import GAME_KEY, RUNNER_KEY
from fairline.operators.market import SNAPSHOT_VALUES

PRIMARY = "primary"
FALLBACK = "fallback"
SWEEP_OFFSETS_MIN = (0, 15, 30, 60, 240, 1440)

# Larger than any timestamp in microseconds, but small enough to add to one without overflow.
_PRIMARY_SORT_OFFSET = 2**62


def select_decision_snapshots(
    snapshots: DataFrame,
    offset_min: Column | float = defaults.DECISION_OFFSET_MIN,
    keys: Sequence[str] = RUNNER_KEY,
) -> DataFrame:
    """Select each runner's latest snapshot at least ``offset_min`` minutes before the start.

    These have source 'primary'. A runner first quoted after the cutoff gets its earliest snapshot
    instead (source 'fallback'). Priority is encoded as a single number so that Spark can use a hash
    aggregate and avoid a sort.
    """
    meets_cutoff = col("mins_to_start") >= offset_min
    micros = unix_micros("ts_utc")
    priority = when(meets_cutoff, micros + _PRIMARY_SORT_OFFSET).otherwise(-micros)
    selected = (
        snapshots.withColumn("preference", priority)
        .groupBy(*keys)
        .agg(
            max_by("ts_utc", "preference").alias("decision_ts"),
            *[max_by(name, "preference").alias(name) for name in SNAPSHOT_VALUES],
        )
    )
    return selected.withColumn(
        "source", when(meets_cutoff, PRIMARY).otherwise(FALLBACK)
    )


def attach_outcome(decisions: DataFrame, results: DataFrame) -> DataFrame:
    """Add the label ``y`` and its source ``result_id``, dropping games without a result."""
    settled = decisions.join(
        results.select(*GAME_KEY, "winner", "result_id"), list(GAME_KEY)
    )
    return settled.withColumn("y", win_label(col("runner"), col("winner"))).drop(
        "winner"
    )


def build_decision_labels(
    snapshots: DataFrame,
    results: DataFrame,
    offset_min: float = defaults.DECISION_OFFSET_MIN,
) -> DataFrame:
    """Build one labelled row per runner for every game with both a snapshot and a result."""
    return attach_outcome(
        select_decision_snapshots(snapshots, offset_min), results
    ).select(*RUNNER_KEY, "decision_ts", *SNAPSHOT_VALUES, "y", "source", "result_id")


def sweep_offsets(
    snapshots: DataFrame,
    results: DataFrame,
    offsets_min: Sequence[int] = SWEEP_OFFSETS_MIN,
) -> DataFrame:
    """Compute market coverage and accuracy for each decision offset in a single pass.

    Between two adjacent offsets, only a runner's latest snapshot can be selected as primary. The
    others are dropped first to reduce the number of rows exploded across offsets.
    """
    mins_to_start = col("mins_to_start")
    offset_bucket = sum((mins_to_start >= offset).cast("int") for offset in offsets_min)
    candidates = snapshots.groupBy(*RUNNER_KEY, offset_bucket.alias("band")).agg(
        F.max("ts_utc").alias("ts_utc"),
        *[max_by(name, "ts_utc").alias(name) for name in SNAPSHOT_VALUES],
    )
    offset_expr = explode(lit(list(offsets_min)))
    exploded = candidates.repartition(*GAME_KEY).withColumn("offset_min", offset_expr)
    decisions = select_decision_snapshots(
        exploded, col("offset_min"), [*RUNNER_KEY, "offset_min"]
    )
    is_primary = col("source") == PRIMARY
    error = squared_error(col("imp_prob_vigadj"), col("y"))
    return (
        attach_outcome(decisions, results)
        .groupBy("league", "offset_min")
        .agg(
            count("*").alias("n_labels"),
            count_if(is_primary).alias("n_primary"),
            avg(when(is_primary, mins_to_start)).alias("mean_mins_to_start"),
            avg(when(is_primary, error)).alias("brier"),
        )
    )
