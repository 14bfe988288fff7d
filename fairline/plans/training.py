"""Jobs that train a league's models from stored tables, save them and log the runs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fairline.concurrency import run_concurrently
from fairline.desk import Desk
from fairline.models import recipes, store
from fairline.models.boosting import BoostingParams
from fairline.models.splits import stratified_folds
from fairline.models.validation import (
    MEAN,
    cross_validate,
    loss_curve,
    build_early_stopped_model,
    validate_on_fold,
)
from fairline.models.win_model import FINAL
from fairline.operators.audits import label_profile
from fairline.operators.history import filter_played_games, team_form
from fairline.sources import tables
from fairline.sources.scratch import materialize

log = logging.getLogger(__name__)

MEAN_FIGURES = {"brier": "brier_mean", "log_loss": "logloss_mean", "auc": "auc_mean"}
RECORD_SCHEMA = (
    "league string, part string, n_trees int, learning_rate double, min_leaf_rows int, "
    "row_share double, input_share double, seed int, most_leaves int, n_rows bigint, "
    "n_fitted bigint, loss_30 double, loss_all double, brier_mean double, logloss_mean double, "
    "auc_mean double"
)


def train_market_model(
    desk: Desk,
    league: str,
    boosting: BoostingParams = recipes.MARKET_BOOSTING,
    validate: bool = True,
) -> None:
    """Fit, calibrate and save the league's market model from its pregame features.

    If ``validate`` is set, two-fold cross-validation runs concurrently. It does not affect the
    fitted model, but its mean metrics are written to the model's metadata and the run log.
    """
    features = desk.warehouse.read(tables.PREGAME_FEATURES, league)
    fit_model = partial(recipes.fit_market_model, features, boosting)
    if not validate:
        desk.models.save(fit_model(), league, store.MARKET)
        return
    run_cv = partial(cross_validate, features, recipes.MARKET_TASK, boosting)
    log_balance = partial(_log_class_balance, features, league)
    model, cv_result, _ = run_concurrently(desk.spark, [fit_model, run_cv, log_balance])
    mean_metrics = (
        _mean_metrics(cv_result.metrics).select(*MEAN_FIGURES.values()).first().asDict()
    )
    validated_model = replace(model, record=model.record | {"validation": mean_metrics})
    artifact_path = desk.models.save(validated_model, league, store.MARKET)
    _log_run(desk, league, boosting, cv_result.metrics, artifact_path)


def cross_validate_market_params(
    desk: Desk, league: str, param_grid: Sequence[BoostingParams]
) -> None:
    """Cross-validate hyperparameter sets concurrently, and log each as a run with its fold models.

    The league's current market model is unchanged.
    """
    features = desk.warehouse.read(tables.PREGAME_FEATURES, league)
    cv_jobs = [
        partial(cross_validate, features, recipes.MARKET_TASK, params)
        for params in param_grid
    ]
    for boosting, cv_result in zip(param_grid, run_concurrently(desk.spark, cv_jobs)):
        artifact_path = desk.models.next_folder(league, store.MARKET_TRIALS)
        save_jobs = [
            partial(model.save, desk.spark, f"{artifact_path}/fold_{fold}")
            for fold, model in cv_result.models.items()
        ]
        run_concurrently(desk.spark, save_jobs)
        _log_run(desk, league, boosting, cv_result.metrics, artifact_path)


def trace_market_boosting(
    desk: Desk, league: str, boosting: BoostingParams = recipes.MARKET_BOOSTING
) -> DataFrame:
    """Train with early stopping on a 50/50 train/validation split, and return the loss curve.

    The model is truncated at the best iteration and saved separately from the current market model.
    """
    task = recipes.MARKET_TASK
    features = desk.warehouse.read(tables.PREGAME_FEATURES, league)
    folds = materialize(
        stratified_folds(features, [task.label], task.keys, 2, boosting.seed)
    )
    fold_result = validate_on_fold(folds, 2, task, boosting)
    desk.models.save(
        build_early_stopped_model(fold_result, task, boosting),
        league,
        store.MARKET_STOPPED,
    )
    return loss_curve(desk.spark, fold_result)


def train_team_model(
    desk: Desk, league: str, boosting: BoostingParams = recipes.TEAM_BOOSTING
) -> DataFrame:
    """Fit and save a football league's team model. Return the dataset with ``split`` added."""
    result = recipes.fit_team_model(
        desk.warehouse.read(tables.GRID_TEAMS, league), boosting
    )
    desk.models.save(result.model, league, store.TEAM)
    return result.rows


def train_matchup_model(desk: Desk, league: str) -> DataFrame:
    """Fit and save a basketball league's matchup model. Return the dataset with ``split`` added."""
    games = materialize(
        filter_played_games(desk.warehouse.read(tables.HISTORY, league))
    )
    result = recipes.fit_matchup_model(materialize(team_form(games)))
    desk.models.save(result.model, league, store.MATCHUP)
    return result.rows


def train_inplay_model(
    desk: Desk,
    league: str,
    boosting: BoostingParams = recipes.INPLAY_BOOSTING,
    features: tables.Table = tables.INPLAY_FEATURES,
) -> DataFrame:
    """Fit and save the league's in-play model. Return the dataset with ``split`` added."""
    result = recipes.fit_inplay_model(
        desk.warehouse.read(features, league),
        desk.warehouse.read(tables.RESULTS, league),
        boosting,
    )
    desk.models.save(result.model, league, store.INPLAY)
    return result.rows


def describe_current_model(desk: Desk, league: str, name: str) -> DataFrame:
    """Summarize the league's current boosted model ``name``, with one row per ensemble.

    Tree counts come from the loaded model. All other values come from its saved metadata, and any
    cross-validation metrics are reported for the final ensemble only.
    """
    model = desk.models.load(league, name)
    rows = [
        {
            **model.record["parts"][part],
            **(model.record.get("validation", {}) if part == FINAL else {}),
            "league": league,
            "part": part,
            "n_trees": classifier.getNumTrees,
            "n_rows": model.record.get("n_rows"),
        }
        for part, classifier in model.classifiers().items()
    ]
    return desk.spark.createDataFrame(rows, RECORD_SCHEMA)


def _log_class_balance(features: DataFrame, league: str) -> None:
    for row in label_profile(features, league, recipes.MARKET_TASK.label).collect():
        log.info(
            "%s: %d of %d rows have label %s",
            league,
            row.n_rows,
            row.n_total,
            row.label,
        )


def _log_run(
    desk: Desk,
    league: str,
    boosting: BoostingParams,
    metrics: DataFrame,
    artifact_path: str,
) -> None:
    """Append the run to the league's training log with the next run number."""
    for row in metrics.orderBy("fold").collect():
        log.info("%s cross-validation: %s", league, row.asDict())
    warehouse, run_no = desk.warehouse, 1
    if warehouse.has(tables.TRAINING_RUNS, league):
        run_no += (
            warehouse.read(tables.TRAINING_RUNS, league).agg(F.max("run_no")).first()[0]
        )
    run_metadata = {
        "run_no": run_no,
        "league": league,
        "run_name": f"{league}_train",
        "learning_rate": float(boosting.learning_rate),
        "max_leaves": boosting.max_leaves,
        "min_leaf_rows": boosting.min_leaf_rows,
        "seed": boosting.seed,
        "artifact_path": artifact_path,
    }
    metadata_columns = {name: lit(value) for name, value in run_metadata.items()}
    run_df = _mean_metrics(metrics).withColumns(metadata_columns)
    warehouse.append(tables.TRAINING_RUNS, run_df, batch=str(run_no))


def _mean_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.filter(col("fold") == MEAN).withColumnsRenamed(MEAN_FIGURES)
