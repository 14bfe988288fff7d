"""Current team statistics and home-minus-away differentials for matchups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fairline import defaults
from fairline.functions.cleaning import blank_to_null, finite
from fairline.operators.keyed import first_per_key, join_lookup

BASKETBALL_STATS = ("plus_minus", "fg_pct")
FOOTBALL_STATS = ("net_ypp", "plus_minus", "ypp")
ALL_STATS = tuple(dict.fromkeys(BASKETBALL_STATS + FOOTBALL_STATS))


def get_latest_download(
    downloads: DataFrame,
    season: str = defaults.CURRENT_SEASON,
    season_type: str = defaults.SEASON_TYPE,
) -> DataFrame:
    """Return the basketball averages from a season's latest download.

    Missing data is never backfilled from older downloads.
    """
    season_downloads = downloads.filter(
        (col("season") == season) & (col("season_type") == season_type)
    )
    latest_fetch = season_downloads.agg(F.max("fetched_at").alias("fetched_at"))
    averages = [
        finite(col(name)).alias(name) for name in ("fg_pct", "reb", "ast", "plus_minus")
    ]
    return season_downloads.join(latest_fetch, "fetched_at", "left_semi").select(
        "row_id", "team_id", "team_name", "gp", *averages
    )


def team_efficiency(raw_stats: DataFrame) -> DataFrame:
    """Return offensive, defensive and net football yards per play, dropping incomplete rows."""
    complete_stats = raw_stats.select(
        "row_id",
        blank_to_null(col("team")).alias("team_name"),
        finite(col("off_yds_per_play")).alias("ypp"),
        finite(col("def_yds_per_play")).alias("ypp_def"),
        finite(col("point_diff")).alias("plus_minus"),
        col("win").cast("long"),
    ).dropna()
    return complete_stats.withColumn("net_ypp", col("ypp") - col("ypp_def"))


def current_stats(teams: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Deduplicate by league and team, keeping the row with the lowest ``row_id``."""
    team_stats = teams.select("league", "team_name", "row_id", *stats)
    return first_per_key(team_stats, ["league", "team_name"], ["row_id"])


def with_differentials(
    matchups: DataFrame, teams: DataFrame, stats: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add ``<stat>_diff``, home minus away, for each statistic.

    Matchups with an unknown team are dropped, or get null differentials if ``how`` is 'left'.
    """
    team_stats = current_stats(teams, stats)
    joined = matchups
    for side in ("home", "away"):
        lookup = team_stats.select(
            "league",
            col("team_name").alias(f"{side}_team"),
            struct(*stats).alias(f"_{side}"),
        )
        joined = join_lookup(joined, lookup, ["league", f"{side}_team"], how)
    home, away = col("_home"), col("_away")
    return joined.select(
        *matchups.columns,
        *[(home[stat] - away[stat]).alias(f"{stat}_diff") for stat in stats],
    )
