"""Schemas and readers for the raw Parquet feeds in the landing zone."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files over a week older than the newest, such as a copied-in backlog.
MAX_FILE_AGE = "36500d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes all new files in each batch, regardless of age.

    A per-trigger file limit would split a backlog by modification time, which may not match
    the row order.
    """
    return spark.readStream.option("maxFileAge", MAX_FILE_AGE)


class Feed(NamedTuple):
    """A raw, uncleaned input and its declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream rows from the folder ``<data_dir>/<name>.parquet`` as new files arrive."""
        return (
            file_stream_reader(spark).schema(self.schema).parquet(self.path(data_dir))
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


ODDS_FIELDS_DDL = (
    "game_id string, ts_utc string, book string, market string, runner string, "
    "price_decimal double, price_american double"
)
VENDOR_ODDS = Feed(
    "vendor_odds",
    f"{ODDS_FIELDS_DDL}, league string, file_name string, file_header string, landed_at timestamp",
)
INPLAY_TICKS = Feed(
    "inplay_ticks",
    "tick_seq bigint, ts timestamp, game_id string, market_id string, runner string, "
    "odds double, score_h bigint, score_a bigint",
)
ODDS_PAYLOADS = Feed(
    "odds_payloads",
    "payload_id bigint, league string, fetched_at timestamp, payload_json string",
)
GAME_SCHEDULE = Feed(
    "game_schedule",
    "game_id string, league string, season int, date_utc date, start_time_utc timestamp, "
    "home_team string, away_team string, venue string",
)
GAME_RESULTS = Feed(
    "game_results",
    "result_id bigint, league string, game_id string, final_home_score int, "
    "final_away_score int, winner string",
)
TEAM_GAME_LOGS = Feed(
    "team_game_logs",
    "game_date string, season_id string, game_id string, team_id bigint, "
    "team_abbreviation string, team_name string, matchup string, wl string, pts int, "
    "fg_pct double, fg3_pct double, ft_pct double, reb int, ast int",
)
LEGACY_GAMES = Feed(
    "legacy_games",
    "game_date_est string, season int, team_id_home bigint, team_id_away bigint, "
    "pts_home string, pts_away string, fg_pct_home string, fg_pct_away string, "
    "home_team_wins int",
)
HOOP_TEAM_STATS = Feed(
    "hoop_team_stats",
    "row_id bigint, fetched_at timestamp, season string, season_type string, team_id bigint, "
    "team_name string, gp int, fg_pct double, reb double, ast double, plus_minus double",
)
GRID_TEAM_STATS = Feed(
    "grid_team_stats",
    "row_id bigint, team string, off_yds_per_play double, def_yds_per_play double, "
    "point_diff double, win int",
)
MATCHUP_REQUESTS = Feed(
    "matchup_requests",
    "request_id bigint, requested_at timestamp, league string, home_team string, "
    "away_team string, home_price double, away_price double",
)
TEAM_ROSTER = Feed("team_roster", "team_name string, league string")
TEAM_ALIASES = Feed("team_aliases", "alias_name string, team_name string")
