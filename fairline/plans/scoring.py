"""Batch scoring jobs for saved models. Each job fails if a model or a stored table is missing."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairline import defaults
from fairline.desk import Desk
from fairline.models import store
from fairline.operators import value
from fairline.operators.payloads import filter_successful_fetches
from fairline.operators.quotes import select_preferred_quotes
from fairline.operators.team_stats import (
    FOOTBALL_STATS,
    BASKETBALL_STATS,
    current_stats,
    with_differentials,
)
from fairline.operators.ticks import best_american_odds
from fairline.sources import tables
from fairline.sources.scratch import materialize

log = logging.getLogger(__name__)


def score_snapshots(desk: Desk, league: str) -> DataFrame:
    """Score the league's snapshot features with the market model, adding ``p_raw`` and ``p_hat``."""
    model = desk.models.load(league, store.MARKET)
    return model.score(desk.warehouse.read(tables.SNAPSHOT_FEATURES, league))


def evaluate_quotes(desk: Desk, league: str, quotes: DataFrame) -> DataFrame:
    """Evaluate the league's ``home_price`` and ``away_price`` quotes with its market model."""
    model = desk.models.load(league, store.MARKET)
    return value.evaluate_quotes(quotes.filter(col("league") == league), model.score)


def predict_matchups(
    desk: Desk, league: str, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Predict user-entered basketball matchups from the league's stored teams, quotes and model.

    The raw ``responses`` identify which fetch was current, since an empty fetch stores no quotes.
    """
    model = desk.models.load(league, store.MATCHUP)
    league_filter = col("league") == league
    return value.predict_matchups(
        requests.filter(league_filter),
        desk.warehouse.read(tables.HOOP_TEAMS, league),
        filter_successful_fetches(responses.filter(league_filter)),
        desk.warehouse.read(tables.QUOTES, league),
        model.score,
    )


def hoop_scorer(desk: Desk, league: str) -> value.Scorer:
    """Return a scorer that applies the saved matchup model to basketball stat differentials."""
    return desk.models.load(league, store.MATCHUP).score


def grid_scorer(desk: Desk, league: str) -> value.Scorer:
    """Return a football matchup scorer that rates each team separately with the saved team model.

    Assumes that if exactly one side is a winning team it wins, and otherwise the game is 50/50.
    This simplifies to 0.5 plus half the difference between the teams' probabilities.
    """
    model = desk.models.load(league, store.TEAM)

    def score_matchups(matchups: DataFrame) -> DataFrame:
        teams = current_stats(
            desk.warehouse.read(tables.GRID_TEAMS, league), FOOTBALL_STATS
        )
        differentials = with_differentials(matchups, model.score(teams), ["p_hat"])
        return differentials.withColumn("p_hat", (1 + col("p_hat_diff")) / 2).drop(
            "p_hat_diff"
        )

    return score_matchups


def publish_hoop_board(
    desk: Desk,
    league: str,
    top: int = defaults.BOARD_SIZE,
    stake: float = defaults.FLAT_STAKE,
) -> DataFrame:
    """Write the top basketball home bets per fetch in rank order. Return all ranked matchups."""
    scorer = hoop_scorer(desk, league)
    matchups = _load_quoted_matchups(desk, league, tables.HOOP_TEAMS, BASKETBALL_STATS)
    return _publish_board(desk, league, scorer(matchups), top, stake)


def publish_grid_board(
    desk: Desk,
    league: str,
    top: int = defaults.BOARD_SIZE,
    stake: float = defaults.FLAT_STAKE,
) -> DataFrame:
    """Write the top football home bets per fetch in rank order. Return all ranked matchups."""
    scorer = grid_scorer(desk, league)
    matchups = _load_quoted_matchups(desk, league, tables.GRID_TEAMS, FOOTBALL_STATS)
    return _publish_board(desk, league, scorer(matchups), top, stake)


def rank_historical_edges(
    desk: Desk,
    league: str,
    vendor_lines: DataFrame,
    top: int = defaults.BOARD_SIZE,
    stake: float = defaults.FLAT_STAKE,
) -> DataFrame:
    """Rank the market model's edges over the American odds in vendor lines, and log the slate."""
    model = desk.models.load(league, store.MARKET)
    features = desk.warehouse.read(tables.PREGAME_FEATURES, league)
    odds = best_american_odds(vendor_lines.filter(col("league") == league))
    ranked = value.rank_historical_edges(features, odds, model.score, top, stake)
    slate = value.flat_stake_slate(ranked.filter("has_value"), [], stake).first()
    log.info(
        "%s: %d bets for %.0f: %s",
        league,
        slate.n_bets,
        slate.total_stake,
        slate.matchups,
    )
    return ranked


def _load_quoted_matchups(
    desk: Desk, league: str, teams: tables.Table, stat_columns: tuple[str, ...]
) -> DataFrame:
    quotes = select_preferred_quotes(desk.warehouse.read(tables.QUOTES, league))
    return with_differentials(quotes, desk.warehouse.read(teams, league), stat_columns)


def _publish_board(
    desk: Desk, league: str, scored: DataFrame, top: int, stake: float
) -> DataFrame:
    ranked = materialize(value.rank_home_bets(scored, top, stake, decimals=None))
    desk.warehouse.replace(tables.VALUE_BOARD, ranked.filter("on_board"), league)
    return ranked
