"""Live pipeline from landed odds payloads and raw team data to a league's published value board."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from fairline import defaults
from fairline.desk import Desk
from fairline.models import store
from fairline.operators.payloads import extract_live_quotes, parse_payload_games
from fairline.operators.quotes import get_latest_fetches, select_preferred_quotes
from fairline.operators.team_stats import (
    FOOTBALL_STATS,
    BASKETBALL_STATS,
    with_differentials,
)
from fairline.operators.value import Scorer, rank_home_bets
from fairline.plans import ingest, scoring, training
from fairline.sources import landing, tables
from fairline.sources.scratch import materialize, scratch_scope

PAYLOAD_KEY = ["payload_id", "league"]


class SportConfig(NamedTuple):
    """Per-sport configuration of the team statistics source and the win probability model."""

    store_teams: Callable[[Desk, str, str], None]
    teams: tables.Table
    stats: tuple[str, ...]
    model: str
    train: Callable[[Desk, str], object]
    scorer: Callable[[Desk, str], Scorer]


def _store_basketball_teams(desk: Desk, league: str, landed: str) -> None:
    ingest.store_team_download(
        desk, league, landing.HOOP_TEAM_STATS.read(desk.spark, landed)
    )
    ingest.keep_rostered_teams(
        desk, league, landing.TEAM_ROSTER.read(desk.spark, landed)
    )


def _train_on_history(desk: Desk, league: str) -> None:
    ingest.build_history(desk, league)
    training.train_matchup_model(desk, league)


def _store_football_teams(desk: Desk, league: str, landed: str) -> None:
    ingest.ingest_team_efficiency(desk, league)


SPORTS = {
    "basketball": SportConfig(
        _store_basketball_teams,
        tables.HOOP_TEAMS,
        BASKETBALL_STATS,
        store.MATCHUP,
        _train_on_history,
        scoring.hoop_scorer,
    ),
    "football": SportConfig(
        _store_football_teams,
        tables.GRID_TEAMS,
        FOOTBALL_STATS,
        store.TEAM,
        training.train_team_model,
        scoring.grid_scorer,
    ),
}


@scratch_scope()
def run_live(
    desk: Desk,
    league: str,
    sport: SportConfig,
    landed: str,
    stake: float = defaults.FLAT_STAKE,
    retrain: bool = False,
    after_stage: Callable[[str], None] = lambda name: None,
) -> None:
    """Extract and score quotes from the league's new payloads, then publish its current board.

    Parquet feeds are read from ``landed``, and game logs or team statistics from the league's
    vendor folder. A model is trained only if none exists or ``retrain`` is set. ``after_stage``
    is called with the name of each stage as it completes.

    The run aborts on the first stage failure, leaving the previous board published. Payloads are
    marked as processed only after their quotes and scores are stored, so a retry rewrites the
    same batch.
    """
    spark, warehouse = desk.spark, desk.warehouse
    warehouse.create(tables.FETCHES)
    processed = _read_league_rows(desk, tables.FETCHES, league)
    batch_id = f"after-{processed.count()}"
    payloads = materialize(
        _filter_new_payloads(
            landing.ODDS_PAYLOADS.read(spark, landed), processed, league
        )
    )
    team_lookups = [
        feed.read(spark, landed) for feed in (landing.TEAM_ROSTER, landing.TEAM_ALIASES)
    ]
    warehouse.append(
        tables.FETCHED_QUOTES, extract_live_quotes(payloads, *team_lookups), batch_id
    )
    after_stage("quotes")

    sport.store_teams(desk, league, landed)
    after_stage("teams")

    if retrain or not desk.models.has(league, sport.model):
        sport.train(desk, league)
        after_stage("train")

    quotes = select_preferred_quotes(
        warehouse.read_batches(tables.FETCHED_QUOTES, league, [batch_id])
    )
    matchups = with_differentials(
        quotes, warehouse.read(sport.teams, league), sport.stats
    )
    ranked = rank_home_bets(
        sport.scorer(desk, league)(matchups), stake=stake, decimals=None
    )
    warehouse.append(tables.SCORED_MATCHUPS, ranked, batch_id)
    fetch_ok = parse_payload_games(col("payload_json")).isNotNull()
    warehouse.append(
        tables.FETCHES, payloads.withColumn("fetch_ok", fetch_ok), batch_id
    )
    after_stage("score")

    latest_payload_id = (
        _latest_successful_fetches(_read_league_rows(desk, tables.FETCHES, league))
        .select("payload_id")
        .scalar()
    )
    board_rows = _read_league_rows(desk, tables.SCORED_MATCHUPS, league).filter(
        "on_board"
    )
    warehouse.replace(
        tables.CURRENT_BOARD,
        board_rows.filter(col("payload_id") == latest_payload_id),
        league,
    )
    after_stage("publish")


def summarize_fetches(desk: Desk) -> DataFrame:
    """Summarize the quotes, scores and bets for each payload processed by ``run_live``."""
    fetches, quotes, scored = map(
        desk.warehouse.read,
        (tables.FETCHES, tables.FETCHED_QUOTES, tables.SCORED_MATCHUPS),
    )
    is_bet = col("on_board") & (col("edge") > 0)
    board_stats = scored.groupBy(*PAYLOAD_KEY).agg(
        count("*").alias("n_scored"),
        count_if("on_board").alias("n_on_board"),
        count_if(is_bet).alias("n_bets"),
        F.sum(when(is_bet, col("ev"))).alias("total_ev"),
        F.max("edge").alias("best_edge"),
    )
    latest_fetches = _latest_successful_fetches(fetches).select(
        *PAYLOAD_KEY, lit(True).alias("is_current")
    )
    return (
        fetches.join(latest_fetches, PAYLOAD_KEY, "left")
        .join(
            quotes.groupBy(*PAYLOAD_KEY).agg(count("*").alias("n_quotes")),
            PAYLOAD_KEY,
            "left",
        )
        .join(board_stats, PAYLOAD_KEY, "left")
        .fillna(False, "is_current")
        .fillna(0, ["n_quotes", "n_scored", "n_on_board", "n_bets", "total_ev"])
    )


def _read_league_rows(desk: Desk, table: tables.Table, league: str) -> DataFrame:
    """Read the league's rows from a table, returning an empty DataFrame if it has none yet."""
    return desk.warehouse.read(table).filter(col("league") == league)


def _latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    return get_latest_fetches(fetches.filter("fetch_ok"))


def _filter_new_payloads(
    payloads: DataFrame, processed: DataFrame, league: str
) -> DataFrame:
    """Return the league's unprocessed payloads.

    IDs are anti-joined first, so a filter on the minimum new ID can be pushed down to the scan
    to skip old payload bodies.
    """
    league_payloads = payloads.filter(col("league") == league)
    new_ids = materialize(
        league_payloads.select("payload_id").join(processed, "payload_id", "left_anti")
    )
    recent = league_payloads.filter(
        col("payload_id") >= lit(new_ids.agg(F.min("payload_id")).first()[0])
    )
    return recent.join(new_ids, "payload_id", "left_semi")
