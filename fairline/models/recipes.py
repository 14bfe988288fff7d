"""Features, hyperparameters and calibration for the market, team, matchup and in-play models.

These functions scan their input several times, so pass a stored or materialized table.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fairline.concurrency import run_concurrently
from fairline.functions.betting import AWAY, HOME, win_label
from fairline.models.boosting import (
    BoostingParams,
    Ensemble,
    fit_boosted,
    fit_with_tuned_rounds,
)
from fairline.models.calibration import fit_isotonic, fit_sigmoid
from fairline.models.examples import (
    TrainingTask,
    set_internal_columns,
    training_examples,
)
from fairline.models.splits import HOLDOUT, TRAIN, stratified_folds, stratified_holdout
from fairline.models.win_model import CalibratedFold, WinModel, component_names
from fairline.operators.inplay import INPLAY_INPUTS
from fairline.operators.keyed import GAME_KEY, join_lookup
from fairline.operators.market import MARKET_INPUTS
from fairline.operators.team_stats import FOOTBALL_STATS
from fairline.sources.scratch import materialize

MARKET_TASK = TrainingTask(MARKET_INPUTS, label="label", keys=("game_id", "runner"))
TEAM_TASK = TrainingTask(FOOTBALL_STATS, label="win", keys=("row_id",))
MATCHUP_TASK = TrainingTask(
    ("fg_pct_diff", "plus_minus_diff"), label="label", keys=("game_id",)
)
INPLAY_TASK = TrainingTask(
    INPLAY_INPUTS, label="y", keys=("game_id", "tick_seq"), weight="weight"
)

MARKET_BOOSTING = BoostingParams(
    max_rounds=300,
    learning_rate=0.05,
    max_leaves=64,
    min_leaf_rows=50,
    input_share=0.9,
    row_share=0.8,
)
TEAM_BOOSTING = BoostingParams(max_rounds=100, learning_rate=0.1, max_leaves=8)
INPLAY_BOOSTING = BoostingParams(
    max_rounds=500,
    learning_rate=0.05,
    max_leaves=63,
    min_leaf_rows=40,
    input_share=0.8,
    row_share=0.8,
)
CALIBRATION_FOLDS = 3
CALIBRATION_DECIMALS = 4


class TrainingResult(NamedTuple):
    """A fitted model and its source rows, each tagged with its ``split``."""

    model: WinModel
    rows: DataFrame


def fit_market_model(
    features: DataFrame, boosting: BoostingParams = MARKET_BOOSTING
) -> WinModel:
    """Fit boosted trees on market features, using cross-validated calibration instead of a holdout.

    Each of three folds calibrates a model trained only on the other two. The fold models and the
    full-data model are trained concurrently, without early stopping.
    """
    task = MARKET_TASK
    folds_df = materialize(
        stratified_folds(
            features, [task.label], task.keys, CALIBRATION_FOLDS, boosting.seed
        )
    )

    def calibrate_fold(ensemble: Ensemble, is_held_out: Column) -> CalibratedFold:
        scored_df = WinModel(task.inputs, ensemble.model).score(
            folds_df.filter(is_held_out)
        )
        return CalibratedFold(
            ensemble.model, fit_isotonic(scored_df, "p_raw", task.label)
        )

    spark = features.sparkSession
    fold_filters = [col("fold") == fold + 1 for fold in range(CALIBRATION_FOLDS)]
    train_dfs = [
        folds_df,
        *[folds_df.filter(~is_held_out) for is_held_out in fold_filters],
    ]
    ensembles = run_concurrently(
        spark, [partial(fit_boosted, rows, task, boosting) for rows in train_dfs]
    )
    calibration_jobs = [
        partial(calibrate_fold, *pair) for pair in zip(ensembles[1:], fold_filters)
    ]
    calibrated_folds = tuple(run_concurrently(spark, calibration_jobs))
    return replace(
        _build_model_with_metadata(ensembles, folds_df, task), folds=calibrated_folds
    )


def fit_team_model(
    teams: DataFrame, boosting: BoostingParams = TEAM_BOOSTING
) -> TrainingResult:
    """Fit holdout-calibrated boosted trees that predict a winning record from efficiency stats."""
    task = TEAM_TASK
    labelled_df = teams.filter(col(task.label).isin(0, 1))
    rows = materialize(
        stratified_holdout(labelled_df, [task.label], task.keys, seed=boosting.seed)
    )
    model = _build_model_with_metadata(
        [fit_boosted(_filter_split(rows, TRAIN), task, boosting)], rows, task
    )
    return TrainingResult(_calibrate_on_holdout(model, rows, task), rows)


def fit_matchup_model(team_form: DataFrame) -> TrainingResult:
    """Fit a home win probability model on team differentials, calibrated on a 25% holdout.

    Uses logistic regression so that a stronger home team never gets a lower probability.
    """
    task = MATCHUP_TASK
    complete_df = team_form.dropna(subset=list(task.inputs))
    rows = materialize(stratified_holdout(complete_df, [task.label], task.keys))
    with training_examples(_filter_split(rows, TRAIN), task) as examples:
        classifier = set_internal_columns(LogisticRegression()).fit(examples)
    return TrainingResult(
        _calibrate_on_holdout(WinModel(task.inputs, classifier), rows, task), rows
    )


def fit_inplay_model(
    features: DataFrame, results: DataFrame, boosting: BoostingParams = INPLAY_BOOSTING
) -> TrainingResult:
    """Fit boosted trees on one league's rolling in-play features, holding out whole games."""
    split_fn = partial(stratified_holdout, seed=boosting.seed)
    rows = _build_inplay_training_rows(features, results, split_fn)
    return TrainingResult(_fit_inplay(_filter_split(rows, TRAIN), rows, boosting), rows)


def score_inplay_out_of_fold(
    features: DataFrame, results: DataFrame, boosting: BoostingParams = INPLAY_BOOSTING
) -> DataFrame:
    """Split in-play rows into two folds by game and score each with a model fitted on the other."""
    rows = _build_inplay_training_rows(
        features, results, partial(stratified_folds, seed=boosting.seed)
    )

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return _fit_inplay(rows.filter(~is_held_out), rows, boosting).score(
            rows.filter(is_held_out)
        )

    fold1_df, fold2_df = run_concurrently(
        rows.sparkSession, [partial(score_fold, fold) for fold in (1, 2)]
    )
    return materialize(fold1_df.union(fold2_df))


def _build_inplay_training_rows(
    features: DataFrame, results: DataFrame, split_fn: Callable
) -> DataFrame:
    """Label the complete ticks of decided games and split them by game using ``split_fn``.

    A game has one outcome regardless of its tick count, so its tick weights sum to 1. Otherwise
    the most heavily quoted game would dominate training.
    """
    task = INPLAY_TASK
    complete_df = features.dropna(subset=list(task.inputs)).filter(
        col("runner").isin(HOME, AWAY)
    )
    winners_df = results.filter(col("winner").isin(HOME, AWAY)).select(
        *GAME_KEY, "winner"
    )
    weights_df = complete_df.groupBy(*GAME_KEY).agg((1 / count("*")).alias(task.weight))
    games_df = split_fn(
        materialize(weights_df.join(winners_df, list(GAME_KEY))),
        ["league"],
        ["game_id"],
    )
    label = win_label(col("runner"), col("winner"))
    labelled_df = join_lookup(complete_df, games_df, GAME_KEY).withColumn(
        task.label, label
    )
    return materialize(labelled_df.drop("winner"))


def _fit_inplay(
    train: DataFrame, rows: DataFrame, boosting: BoostingParams
) -> WinModel:
    """Fit with rounds tuned on an inner validation split, then calibrate on the same training rows.

    MLlib takes first-order gradient steps, which vanish near 0 and 1. When mid-range probabilities
    fit best, long shots are still predicted at twice their true probability and would all look
    like value bets. Isotonic calibration corrects this bias.
    """
    task = INPLAY_TASK
    model = _build_model_with_metadata(
        [fit_with_tuned_rounds(train, task, boosting)], rows, task
    )
    scored_df = model.score(train).withColumn(
        "p_raw", F.round("p_raw", CALIBRATION_DECIMALS)
    )
    return replace(
        model, isotonic=fit_isotonic(scored_df, "p_raw", task.label, task.weight)
    )


def _filter_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.filter(col("split") == split)


def _build_model_with_metadata(
    ensembles: Sequence[Ensemble], rows: DataFrame, task: TrainingTask
) -> WinModel:
    """Build a model from the first ensemble, with metadata for it and then each fold ensemble."""
    components = dict(
        zip(
            component_names(len(ensembles) - 1),
            [ensemble.record for ensemble in ensembles],
        )
    )
    metadata = {"n_rows": rows.count(), "parts": components}
    return WinModel(task.inputs, ensembles[0].model, record=metadata)


def _calibrate_on_holdout(
    model: WinModel, rows: DataFrame, task: TrainingTask
) -> WinModel:
    scored_df = materialize(
        model.score(_filter_split(rows, HOLDOUT)).select("p_raw", task.label)
    )
    return replace(model, sigmoid=fit_sigmoid(scored_df, "p_raw", task.label))
