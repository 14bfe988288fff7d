"""Queries that train, save, reload and apply models.

Queries that only score with the market model share one saved model per session and training table.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairline.concurrency import run_concurrently
from fairline.defaults import BASKETBALL, FOOTBALL
from fairline.desk import Desk
from fairline.models import store, validation
from fairline.models.examples import content_fingerprint
from fairline.models.recipes import (
    MARKET_BOOSTING,
    MARKET_TASK,
    MATCHUP_TASK,
    TEAM_TASK,
)
from fairline.operators.backtest import compare_forecasts
from fairline.operators.inplay import inplay_features
from fairline.operators.keyed import RUNNER_KEY, union_by_name
from fairline.operators.quotes import QUOTED_MATCHUP_KEY
from fairline.plans import backtest, promotion, scoring, training
from fairline.plans.features import build_pregame_features
from fairline.queries.inputs import QueryInputs
from fairline.sources import landing, tables
from fairline.sources.scratch import create_scratch_dir

DECISION_TASK = replace(MARKET_TASK, label="y")
SMALLER_TREES = replace(MARKET_BOOSTING, max_leaves=31, min_leaf_rows=10)
BOARD_COLUMNS = (
    *QUOTED_MATCHUP_KEY,
    "matchup",
    "book",
    "home_odds",
    "plus_minus_diff",
    "implied_prob",
    "model_prob",
    "edge",
    "ev",
    "edge_rank",
    "on_board",
)

_training_lock = Lock()


def train_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the market model on the pregame features and return the scored training rows."""
    desk = _with_market_model(
        _desk_with_features(QueryInputs(spark, data_dir, BASKETBALL)), anew=True
    )
    features = desk.warehouse.read(tables.PREGAME_FEATURES, BASKETBALL)
    task = MARKET_TASK
    predictions = desk.models.load(BASKETBALL, store.MARKET).score(features)
    return predictions.select(*task.keys, *task.inputs, task.label, "p_raw", "p_hat")


def cross_validate_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market model metrics from stratified two-fold cross-validation with early stopping."""
    desk = _desk_with_features(QueryInputs(spark, data_dir, BASKETBALL))
    features = desk.warehouse.read(tables.PREGAME_FEATURES, BASKETBALL)
    return validation.cross_validate(features, MARKET_TASK, MARKET_BOOSTING).metrics


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market model's training and validation log loss after each boosting round."""
    desk = _desk_with_features(QueryInputs(spark, data_dir, BASKETBALL))
    return training.trace_market_boosting(desk, BASKETBALL)


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate default and smaller tree sizes and return the run log, retaining artifacts."""
    desk = _desk_with_features(QueryInputs(spark, data_dir, BASKETBALL), keep=True)
    training.cross_validate_market_params(
        desk, BASKETBALL, [MARKET_BOOSTING, SMALLER_TREES]
    )
    return desk.warehouse.read(tables.TRAINING_RUNS, BASKETBALL)


def model_release_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully train the market and team models and report their hyperparameters, trees and losses."""

    def build_market_record() -> DataFrame:
        desk = _desk_with_features(QueryInputs(spark, data_dir, BASKETBALL))
        training.train_market_model(desk, BASKETBALL)
        return training.describe_current_model(desk, BASKETBALL, store.MARKET)

    def build_team_record() -> DataFrame:
        inputs = QueryInputs(spark, data_dir, FOOTBALL)
        desk = inputs.desk_with({tables.GRID_TEAMS: inputs.grid_teams()})
        training.train_team_model(desk, FOOTBALL)
        return training.describe_current_model(desk, FOOTBALL, store.TEAM)

    return union_by_name(
        run_concurrently(spark, [build_market_record, build_team_record])
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest basketball games with the current market model and a retrained candidate."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    features = inputs.pregame_features()
    history = inputs.unambiguous_history()
    desk = inputs.desk_with(
        {tables.PREGAME_FEATURES: features, tables.HISTORY: history}
    )
    return promotion.retrain_and_promote(desk, BASKETBALL)


def score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every basketball market snapshot with the saved market model."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = _desk_with_market_model_and_table(
        inputs, tables.SNAPSHOT_FEATURES, inputs.snapshots
    )
    return scoring.score_snapshots(desk, BASKETBALL).select(
        "game_id", "ts_utc", "runner", *MARKET_TASK.inputs, "p_raw", "p_hat"
    )


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved market model with quarter-Kelly stakes and return the bet ledger."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = _desk_with_market_model_and_table(inputs, tables.LABELS, inputs.labels)
    signals = backtest.backtest_model(desk, BASKETBALL)
    bet_cols = ("game_id", "runner", "row_no", "decision_ts", "y", "price_best")
    return signals.select(
        *bet_cols, col("p").alias("p_hat"), "ev", "stake", "pnl", "bankroll"
    )


def evaluate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices offered to users with fair prices, each side's EV and the side to back."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = _desk_with_market_model(inputs)
    evaluated_quotes = scoring.evaluate_quotes(
        desk, BASKETBALL, inputs.raw(landing.MATCHUP_REQUESTS)
    )
    market_cols = (
        "home_price",
        "away_price",
        "vig_spread",
        "home_away_ratio",
        "home_no_vig",
    )
    evaluation_cols = ("p_hat", "fair_home", "fair_away", "ev_home", "ev_away", "side")
    return evaluated_quotes.select("request_id", *market_cols, *evaluation_cols)


def rank_historical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved market model's edges against real American odds and flat-stake the top ten."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = _desk_with_market_model(inputs)
    ranked_edges = scoring.rank_historical_edges(
        desk, BASKETBALL, inputs.raw(landing.VENDOR_ODDS)
    )
    return ranked_edges.drop("league", "ev", "has_value")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's labeled runners with a market model trained only on earlier years."""
    labels_df = QueryInputs(spark, data_dir).labels()
    predictions = validation.walk_forward_scores(
        labels_df, DECISION_TASK, MARKET_BOOSTING
    )
    return predictions.select(
        *RUNNER_KEY, "test_year", "n_train", "y", "imp_prob_vigadj", "p_hat"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the market model without the look-ahead bias of ``model_backtest``.

    Each league and year is backtested twice at the prices available at the time: with a model
    trained only on earlier years, and with the no-vig consensus as the baseline.
    """
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    predictions = validation.walk_forward_scores(
        priced_labels, DECISION_TASK, MARKET_BOOSTING
    )
    forecast_cols = {"model": "p_hat", "consensus": backtest.CONSENSUS_PROBABILITY}
    return compare_forecasts(predictions, forecast_cols, by=["league", "test_year"])


def train_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the team model on football team statistics and score each row for a winning record."""
    inputs = QueryInputs(spark, data_dir, FOOTBALL)
    desk = inputs.desk_with({tables.GRID_TEAMS: inputs.grid_teams()})
    dataset = training.train_team_model(desk, FOOTBALL)
    predictions = desk.models.load(FOOTBALL, store.TEAM).score(dataset)
    return predictions.select(
        "row_id", "team_name", *TEAM_TASK.inputs, "win", "split", "p_raw", "p_hat"
    )


def grid_value_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fetch's football matchups by the saved team model's edge on the home team."""
    inputs = QueryInputs(spark, data_dir, FOOTBALL)
    table_dfs = {tables.GRID_TEAMS: inputs.grid_teams(), tables.QUOTES: inputs.quotes()}
    desk = inputs.desk_with(table_dfs)
    training.train_team_model(desk, FOOTBALL)
    return scoring.publish_grid_board(desk, FOOTBALL).select(*BOARD_COLUMNS)


def train_matchup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the matchup model on team form and score played basketball games for a home win."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = inputs.desk_with({tables.HISTORY: inputs.unambiguous_history()})
    dataset = training.train_matchup_model(desk, BASKETBALL)
    predictions = desk.models.load(BASKETBALL, store.MATCHUP).score(dataset)
    return predictions.select(
        "game_id", *MATCHUP_TASK.inputs, "label", "split", "p_hat"
    )


def hoop_value_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fetch's basketball matchups by the saved matchup model's edge on the home team."""
    desk = _desk_with_matchup_model(QueryInputs(spark, data_dir, BASKETBALL))
    return scoring.publish_hoop_board(desk, BASKETBALL).select(*BOARD_COLUMNS)


def predict_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basketball request's quote, model probability, fair moneyline and edge."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    requests = inputs.raw(landing.MATCHUP_REQUESTS)
    responses = inputs.raw(landing.ODDS_PAYLOADS)
    desk = _desk_with_matchup_model(inputs)
    return scoring.predict_matchups(desk, BASKETBALL, requests, responses)


def train_inplay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the in-play model with a 25% holdout and score the in-play ticks of decided games."""
    desk, dataset = desk_with_inplay_model(spark, data_dir)
    predictions = desk.models.load(BASKETBALL, store.INPLAY).score(dataset)
    return predictions.select(
        "tick_seq", "game_id", "runner", "implied_p", "y", "split", "p_hat"
    )


def inplay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarter-Kelly bets on each game's first in-play signal, using out-of-fold scores."""
    desk = _desk_with_inplay_features(QueryInputs(spark, data_dir, BASKETBALL))
    return backtest.backtest_inplay(desk, BASKETBALL).drop("league")


def desk_with_inplay_model(
    spark: SparkSession, data_dir: str
) -> tuple[Desk, DataFrame]:
    """Return a temporary ``Desk`` with a saved in-play model, and the dataset used to build it."""
    desk = _desk_with_inplay_features(QueryInputs(spark, data_dir, BASKETBALL))
    return desk, training.train_inplay_model(desk, BASKETBALL)


def _desk_with_inplay_features(inputs: QueryInputs) -> Desk:
    features = inplay_features(inputs.raw(landing.INPLAY_TICKS))
    return inputs.desk_with(
        {tables.INPLAY_FEATURES: features, tables.RESULTS: inputs.results()}
    )


def _desk_with_features(inputs: QueryInputs, keep: bool = False) -> Desk:
    return inputs.desk_with({tables.PREGAME_FEATURES: inputs.pregame_features()}, keep)


@cache
def _session_models_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "models")


def _with_market_model(desk: Desk, anew: bool = False) -> Desk:
    """Return ``desk`` with a market model for its features, training one on a session cache miss.

    ``anew`` forces retraining and also runs cross-validation.
    """
    features = desk.warehouse.read(tables.PREGAME_FEATURES, BASKETBALL)
    with _training_lock:
        model_dir = f"{_session_models_dir(desk.spark)}/{content_fingerprint(features, MARKET_TASK)}"
        desk = replace(desk, models=store.ModelStore(desk.spark, model_dir))
        if anew or not desk.models.has(BASKETBALL, store.MARKET):
            training.train_market_model(desk, BASKETBALL, validate=anew)
    return desk


def _desk_with_market_model(inputs: QueryInputs) -> Desk:
    return _with_market_model(_desk_with_features(inputs))


def _desk_with_market_model_and_table(
    inputs: QueryInputs,
    table: tables.Table,
    transform_ticks: Callable[[DataFrame], DataFrame],
) -> Desk:
    """Write the ticks once, then build ``table`` from them while the market model trains."""
    history = inputs.unambiguous_history()
    desk = inputs.desk_with({tables.TICKS: inputs.ticks(), tables.HISTORY: history})

    def train_model() -> Desk:
        build_pregame_features(desk, BASKETBALL)
        return _with_market_model(desk)

    table_df = transform_ticks(desk.warehouse.read(tables.TICKS, BASKETBALL))
    write_table = partial(desk.warehouse.replace, table, table_df, BASKETBALL)
    return run_concurrently(inputs.spark, [train_model, write_table])[0]


def _desk_with_matchup_model(inputs: QueryInputs) -> Desk:
    desk = inputs.desk_with(
        {
            tables.HISTORY: inputs.unambiguous_history(),
            tables.HOOP_TEAMS: inputs.hoop_teams(),
            tables.QUOTES: inputs.quotes(),
        }
    )
    training.train_matchup_model(desk, BASKETBALL)
    return desk
