"""Retrain the market model and promote the challenger only if it outperforms the incumbent."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, when

from fairline.desk import Desk
from fairline.models import store
from fairline.models.boosting import BoostingParams, fit_with_early_stopping
from fairline.models.metrics import compute_probability_metrics
from fairline.models.recipes import MARKET_BOOSTING, MARKET_TASK
from fairline.models.validation import build_early_stopped_model
from fairline.models.win_model import FINAL, WinModel
from fairline.operators.history import filter_played_games
from fairline.operators.keyed import union_by_name
from fairline.operators.series import with_preceding_sums
from fairline.sources import tables
from fairline.sources.scratch import materialize

log = logging.getLogger(__name__)

N_PERIODS = 5
INCUMBENT, CHALLENGER = "incumbent", "challenger"
TRIAL_TABLE = tables.Table(
    "trial",
    "model string, game_id string, runner string, label int, p_raw double, best_round int, "
    "n_grown int, log_loss double, is_live boolean",
)


def retrain_and_promote(
    desk: Desk, league: str, boosting: BoostingParams = MARKET_BOOSTING
) -> DataFrame:
    """Train a challenger and promote it if it outperforms the incumbent on the latest games.

    The league's games are split chronologically into five periods. The challenger trains on the
    first three and uses the fourth for early stopping. If there is no incumbent, one is first
    trained the same way with one fewer period. The challenger is saved separately and promoted
    only if its log loss on the fifth (holdout) period is strictly lower. The comparison is biased
    toward an incumbent that was trained on the holdout games.

    The decision is appended to the promotions table. Returns both reloaded models' holdout
    predictions. With fewer than five games, skips training and returns an empty DataFrame.
    """
    features = desk.warehouse.read(tables.PREGAME_FEATURES, league)
    dataset = with_periods(features, desk.warehouse.read(tables.HISTORY, league))
    if dataset is None:
        log.warning(
            "%s has fewer than %d games; no model is retrained.", league, N_PERIODS
        )
        return desk.spark.createDataFrame([], TRIAL_TABLE.schema)
    if not desk.models.has(league, store.MARKET):
        desk.models.save(
            _fit_before_period(dataset, N_PERIODS - 2, boosting), league, store.MARKET
        )
    model_paths = {INCUMBENT: desk.models.current_folder(league, store.MARKET)}
    challenger = _fit_before_period(dataset, N_PERIODS - 1, boosting)
    model_paths[CHALLENGER] = desk.models.save(
        challenger, league, store.MARKET_CHALLENGER
    )

    holdout = dataset.filter(col("period") == N_PERIODS)
    models = {
        name: WinModel.load(desk.spark, path) for name, path in model_paths.items()
    }
    scored = materialize(
        union_by_name(
            _score_with_metadata(name, model, holdout) for name, model in models.items()
        )
    )
    metrics = compute_probability_metrics(scored, "p_hat", MARKET_TASK.label, ["model"])
    losses = dict(metrics.select("model", "log_loss").collect())
    live_model_name = (
        CHALLENGER if losses[CHALLENGER] < losses[INCUMBENT] else INCUMBENT
    )
    if live_model_name == CHALLENGER:
        desk.models.save(models[CHALLENGER], league, store.MARKET)
    _log_decision(
        desk,
        league,
        boosting,
        losses,
        model_paths,
        promoted=live_model_name == CHALLENGER,
    )

    is_challenger = col("model") == CHALLENGER
    model_loss = when(is_challenger, losses[CHALLENGER]).otherwise(losses[INCUMBENT])
    evaluated = scored.withColumns(
        {"log_loss": model_loss, "is_live": col("model") == live_model_name}
    )
    return evaluated.select(*TRIAL_TABLE.columns)


def with_periods(features: DataFrame, history: DataFrame) -> DataFrame | None:
    """Add a 1-based ``period`` that splits games evenly, ordered by date (nulls first) and ID.

    Returns None if there are fewer games than periods.
    """
    dates = filter_played_games(history).select("game_id", "game_date")
    games = materialize(
        features.select("game_id").distinct().join(dates, "game_id", "left")
    )
    n_games = games.count()
    if n_games < N_PERIODS:
        return None
    numbered = with_preceding_sums(
        games, [], ["game_date", "game_id"], {"n_earlier": lit(1)}
    )
    period = ceil(N_PERIODS * (col("n_earlier") + 1) / n_games).alias("period")
    return materialize(features.join(numbered.select("game_id", period), "game_id"))


def _fit_before_period(
    df: DataFrame, validation_period: int, boosting: BoostingParams
) -> WinModel:
    period = col("period")
    train = df.filter(period < validation_period)
    validation = df.filter(period == validation_period)
    fit_result = fit_with_early_stopping(
        train, validation, MARKET_TASK, boosting, trace=False
    )
    return build_early_stopped_model(fit_result, MARKET_TASK, boosting)


def _score_with_metadata(name: str, model: WinModel, df: DataFrame) -> DataFrame:
    n_trees = model.classifier.getNumTrees
    n_grown = model.record.get("parts", {}).get(FINAL, {}).get("n_grown", n_trees)
    metadata = {"model": name, "best_round": n_trees, "n_grown": n_grown}
    return model.score(df).withColumns(
        {key: lit(value) for key, value in metadata.items()}
    )


def _log_decision(
    desk: Desk,
    league: str,
    boosting: BoostingParams,
    losses: dict,
    model_paths: dict,
    promoted: bool,
) -> None:
    trial_no = len(desk.warehouse.batches(tables.PROMOTIONS, league)) + 1
    decision = {
        "trial_no": trial_no,
        **asdict(boosting),
        **{f"{name}_loss": loss for name, loss in losses.items()},
        **{f"{name}_path": path for name, path in model_paths.items()},
        "promoted": promoted,
    }
    log.info("%s retraining: %s", league, decision)
    types = tables.PROMOTIONS.types
    columns = [
        lit(value).cast(types[name]).alias(name) for name, value in decision.items()
    ]
    decision_df = desk.spark.range(0, 1, numPartitions=1).select(*columns)
    desk.warehouse.append(tables.PROMOTIONS, decision_df, str(trial_no), league)
