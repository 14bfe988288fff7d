"""Game start times and final results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fairline.functions.betting import winner_by_score
from fairline.functions.cleaning import blank_to_null
from fairline.functions.times import minutes_between
from fairline.operators.keyed import GAME_KEY, join_lookup, last_per_key

SCORE_COLUMNS = ("final_home_score", "final_away_score")


def get_game_start_times(schedule: DataFrame) -> DataFrame:
    """Return the latest start time per game, since a postponed game is listed twice."""
    start_times = schedule.groupBy(*GAME_KEY).agg(
        F.max("start_time_utc").alias("start_time_utc")
    )
    return start_times.filter(col("start_time_utc").isNotNull())


def with_minutes_to_start(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``mins_to_start`` as of ``ts_utc`` (negative in play) and drop unscheduled games."""
    minutes = minutes_between(col("ts_utc"), col("start_time_utc"))
    joined = join_lookup(df, get_game_start_times(schedule), GAME_KEY)
    return joined.withColumn("mins_to_start", minutes).drop("start_time_utc")


def derive_winner(reports: DataFrame) -> DataFrame:
    """Fill in a missing winner from the scores. A reported winner is left unchanged."""
    derived_winner = winner_by_score(*map(col, SCORE_COLUMNS))
    return reports.withColumn(
        "winner", coalesce(blank_to_null(col("winner")), derived_winner)
    )


def final_results(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one per game, keeping the highest ``result_id``.

    A correction replaces the entire earlier report, nulls included. For reports without an id, the
    remaining columns break the tie, so the result never depends on row order.
    """
    columns = ["result_id", *SCORE_COLUMNS, "winner"]
    valid_reports = reports.filter(col("game_id") != "").select(*GAME_KEY, *columns)
    return derive_winner(last_per_key(valid_reports, GAME_KEY, columns))
