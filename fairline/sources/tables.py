"""Warehouse table definitions. Their schemas are the data contracts between jobs."""

import re
from dataclasses import dataclass

from fairline.sources.landing import GAME_SCHEDULE

RANGE_COLUMN = "from_key"
BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Table:
    """A Parquet table, partitioned by league.

    ``order`` is the sort order within a league. A table that supports upserts is also range
    partitioned on the first ``ranged_by`` sort columns, so a changed row's key identifies its
    partition. A ``batched`` table has one partition per appended batch.
    """

    name: str
    schema: str
    order: tuple[str, ...] = ()
    ranged_by: int = 0
    batched: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(re.findall(r"(\w+) (\w+(?:<[^>]*>)?)", self.schema))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def range_columns(self) -> tuple[str, ...]:
        return self.order[: self.ranged_by]

    @property
    def partitions(self) -> list[str]:
        if self.ranged_by:
            return ["league", RANGE_COLUMN]
        return ["league", BATCH_COLUMN] if self.batched else ["league"]

    @property
    def sort_key(self) -> list[str]:
        return [*self.partitions, *self.order]


_MARKET_FEATURES_SCHEMA = (
    "imp_prob_mean double, imp_prob_vigadj double, vig_spread double, home_away_ratio double, "
    "mins_to_start double"
)
_QUOTE_SCHEMA = (
    "payload_id bigint, game_pos int, book_pos int, league string, fetched_at timestamp, "
    "home_team string, away_team string, book string, home_odds double, away_odds double"
)
_TICK_SCHEMA = (
    "league string, game_id string, ts_utc timestamp, book string, market string, "
    "runner string, price_decimal double"
)
_INPLAY_TICK_SCHEMA = (
    "league string, tick_seq bigint, ts timestamp, game_id string, market_id string, "
    "runner string, odds double"
)
_INPLAY_FEATURES_SCHEMA = (
    f"{_INPLAY_TICK_SCHEMA}, odds_diff double, implied_p double, odds_ma_5 double, odds_ma_10 double, "
    "odds_ma_20 double, odds_vol_10 double"
)

SCHEDULE = Table("schedule", GAME_SCHEDULE.schema, order=("game_id",), ranged_by=1)
RESULTS = Table(
    "results",
    "league string, game_id string, final_home_score int, final_away_score int, winner string, "
    "result_id bigint",
    order=("game_id",),
    ranged_by=1,
)
# Ticks and snapshots are also range partitioned by time, so a high-volume game spans many ranges.
TICKS = Table(
    "ticks",
    f"{_TICK_SCHEMA}, landed_at timestamp",
    order=("game_id", "ts_utc", "book", "runner"),
    ranged_by=2,
)
MARGIN_TICKS = Table(
    "margin_ticks",
    f"{_TICK_SCHEMA}, home_team_id bigint, away_team_id bigint",
    order=("game_id", "ts_utc", "runner"),
)
CONSENSUS = Table(
    "consensus",
    "league string, game_id string, runner string, n_ticks bigint, imp_prob_mean double, "
    "price_best double, last_landed_at timestamp",
    order=("game_id", "runner"),
    ranged_by=1,
)
HISTORY = Table(
    "history",
    "league string, era string, game_id string, game_date date, season string, "
    "home_team_id bigint, away_team_id bigint, pts_home double, pts_away double, "
    "fg_pct_home double, fg_pct_away double, home_win int, margin double, fg_diff double",
)
HOOP_TEAMS = Table(
    "hoop_teams",
    "league string, row_id bigint, team_id bigint, team_name string, gp int, fg_pct double, "
    "reb double, ast double, plus_minus double",
)
GRID_TEAMS = Table(
    "grid_teams",
    "league string, row_id bigint, team_name string, ypp double, ypp_def double, "
    "plus_minus double, win bigint, net_ypp double",
)
PREGAME_FEATURES = Table(
    "pregame_features",
    "league string, game_id string, runner string, home_team_id bigint, away_team_id bigint, "
    "imp_prob_mean double, vig_spread double, home_away_ratio double, margin double, "
    "fg_diff double, label int",
)
SNAPSHOT_FEATURES = Table(
    "snapshot_features",
    f"league string, game_id string, ts_utc timestamp, runner string, {_MARKET_FEATURES_SCHEMA}",
    order=("game_id", "ts_utc", "runner"),
    ranged_by=2,
)
LABELS = Table(
    "labels",
    f"league string, game_id string, runner string, decision_ts timestamp, {_MARKET_FEATURES_SCHEMA}, "
    "y int, source string, result_id bigint",
    order=("game_id", "runner"),
    ranged_by=1,
)
PRICED_LABELS = Table(
    "priced_labels",
    f"{LABELS.schema}, price_best double",
    order=LABELS.order,
    ranged_by=1,
)
# The pregame tables that are updated in place by vendor deliveries.
RANGED = (SCHEDULE, RESULTS, TICKS, CONSENSUS, SNAPSHOT_FEATURES, LABELS, PRICED_LABELS)
SIGNALS = Table(
    "signals",
    "league string, game_id string, runner string, row_no bigint, decision_ts timestamp, y int, "
    "p double, price_best double, ev double, stake double, pnl double, bankroll double, "
    "is_bet boolean, log_growth double",
)
TRAINING_RUNS = Table(
    "training_runs",
    "run_no int, league string, run_name string, learning_rate double, max_leaves int, "
    "min_leaf_rows int, seed int, n_rows bigint, brier_mean double, logloss_mean double, "
    "auc_mean double, artifact_path string",
    batched=True,
)
PROMOTIONS = Table(
    "promotions",
    "league string, trial_no int, max_rounds int, learning_rate double, max_leaves int, "
    "min_leaf_rows int, input_share double, row_share double, patience int, seed int, "
    "incumbent_loss double, challenger_loss double, incumbent_path string, "
    "challenger_path string, promoted boolean",
    batched=True,
)
QUOTES = Table("quotes", _QUOTE_SCHEMA)
QUOTE_HISTORY = Table("quote_history", _QUOTE_SCHEMA)
CURRENT_QUOTES = Table("current_quotes", _QUOTE_SCHEMA)
VALUE_BOARD = Table(
    "value_board",
    "league string, edge_rank int, payload_id bigint, matchup string, book string, "
    "home_odds double, model_prob double, implied_prob double, edge double, ev double, "
    "has_value boolean",
    order=("payload_id", "edge_rank"),
)
CURRENT_BOARD = Table("current_board", VALUE_BOARD.schema)
FETCHES = Table(
    "fetches",
    "payload_id bigint, league string, fetched_at timestamp, fetch_ok boolean",
    batched=True,
)
FETCHED_QUOTES = Table("fetched_quotes", _QUOTE_SCHEMA, batched=True)
SCORED_MATCHUPS = Table(
    "scored_matchups", f"{VALUE_BOARD.schema}, on_board boolean", batched=True
)
INPLAY_FEATURES = Table("inplay_features", _INPLAY_FEATURES_SCHEMA)
LIVE_INPLAY_FEATURES = Table(
    "live_inplay_features", _INPLAY_FEATURES_SCHEMA, batched=True
)
INPLAY_SIGNALS = Table(
    "inplay_signals",
    "league string, tick_seq bigint, ts timestamp, game_id string, runner string, odds double, "
    "p_hat double, ev double, edge double, is_signal boolean",
    batched=True,
)
UNSEEN_GAME_SIGNALS = Table("unseen_game_signals", INPLAY_SIGNALS.schema, batched=True)
INPLAY_HISTORY = Table("inplay_history", "league string, game_id string")
INPLAY_BETS = Table(
    "inplay_bets",
    "league string, tick_seq bigint, ts timestamp, game_id string, runner string, odds double, "
    "y int, fold int, p_hat double, ev double, stake_share double, log_growth double",
)
INPLAY_SESSIONS = Table(
    "inplay_sessions",
    "league string, game_id string, runner string, first_ts timestamp, last_ts timestamp, "
    "n_ticks bigint, open_odds double, close_odds double, low_odds double, high_odds double, "
    "open_ts timestamp, open_seq bigint, close_ts timestamp, close_seq bigint",
    order=("game_id", "runner", "first_ts"),
    ranged_by=1,
)


def get_raw_records_table(file_type: str, schema: str) -> Table:
    """Return the table of raw, as-delivered records for a CSV file type."""
    league_ddl = (
        "" if "league" in Table(file_type, schema).columns else "league string, "
    )
    metadata_ddl = (
        "other_cells map<string, string>, file_path string, file_header string"
    )
    return Table(f"{file_type}_records", f"{league_ddl}{schema}, {metadata_ddl}")


def get_malformed_lines_table(file_type: str) -> Table:
    """Return a CSV file type's quarantine table, for lines that do not start a valid record."""
    schema = (
        "league string, file_path string, line_no bigint, reason string, line string"
    )
    return Table(f"{file_type}_quarantine", schema, batched=True)


def get_compacted_state_table(output: Table) -> Table:
    """Return an in-play stream's compacted state table: the last few ticks of each series."""
    order = ("game_id", "runner", "tick_seq")
    return Table(f"{output.name}_state", _INPLAY_TICK_SCHEMA, order, ranged_by=2)


def get_state_changelog_table(output: Table) -> Table:
    """Return the changelog table of state added by an in-play stream's recent batches."""
    return Table(
        f"{output.name}_state_log",
        f"{_INPLAY_TICK_SCHEMA}, written_by string",
        batched=True,
    )


def get_rejected_ticks_table(output: Table) -> Table:
    """Return the quarantine table of a stream's rejected ticks and their rejection reasons."""
    return Table(
        f"{output.name}_quarantine",
        f"{_INPLAY_TICK_SCHEMA}, reason string",
        batched=True,
    )


def get_payload_state_table(output: Table) -> Table:
    """Return the state table that tracks each league's current payload in ``output``."""
    return Table(
        f"{output.name}_state", "league string, fetched_at timestamp, payload_id bigint"
    )
