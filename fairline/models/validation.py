"""Out-of-sample evaluation of boosted models: cross-validation and walk-forward validation."""

from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from fairline.concurrency import run_concurrently
from fairline.functions.times import utc_year
from fairline.models.boosting import (
    BoostingParams,
    EarlyStoppingResult,
    fit_boosted,
    fit_with_early_stopping,
    helpful_rounds,
)
from fairline.models.examples import TrainingTask
from fairline.models.metrics import compute_probability_metrics
from fairline.models.splits import stratified_folds
from fairline.models.win_model import FINAL, WinModel
from fairline.sources.scratch import materialize

MEAN = "mean"
METRICS = ("brier", "log_loss", "auc")


class CrossValidationResult(NamedTuple):
    """``metrics`` has a row per fold and one for their mean; ``models`` has each fold's model."""

    metrics: DataFrame
    models: dict[int, WinModel]


def cross_validate(
    rows: DataFrame, task: TrainingTask, boosting: BoostingParams, folds: int = 2
) -> CrossValidationResult:
    """Score each stratified fold with an uncalibrated model fitted on the other folds.

    The held-out fold is also that model's validation set for early stopping.
    """
    folds_df = materialize(
        stratified_folds(rows, [task.label], task.keys, folds, boosting.seed)
    )

    def fit_fold_model(fold: int) -> WinModel:
        result = validate_on_fold(folds_df, fold, task, boosting, trace=False)
        return build_early_stopped_model(result, task, boosting)

    jobs = [partial(fit_fold_model, fold + 1) for fold in range(folds)]
    models = dict(enumerate(run_concurrently(rows.sparkSession, jobs), start=1))
    fold_predictions = [
        model.score(folds_df.filter(col("fold") == fold)).withColumn(
            "best_round", lit(model.classifier.getNumTrees)
        )
        for fold, model in models.items()
    ]
    scored = reduce(DataFrame.unionByName, fold_predictions)
    fold_metrics = compute_probability_metrics(
        scored, "p_raw", task.label, ["fold", "best_round"]
    )
    fold_or_mean = explode(array(col("fold").cast("string"), lit(MEAN)))
    metrics = (
        fold_metrics.withColumn("fold", fold_or_mean)
        .groupBy("fold")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            when(col("fold") != MEAN, F.max("best_round")).alias("best_round"),
            *[avg(name).alias(name) for name in METRICS],
        )
    )
    return CrossValidationResult(materialize(metrics), models)


def validate_on_fold(
    folds_df: DataFrame,
    fold: int,
    task: TrainingTask,
    boosting: BoostingParams,
    trace: bool = True,
) -> EarlyStoppingResult:
    """Fit on all other folds, using ``fold`` as the validation set for early stopping."""
    is_held_out = col("fold") == fold
    train_df = folds_df.filter(~is_held_out)
    valid_df = folds_df.filter(is_held_out)
    return fit_with_early_stopping(train_df, valid_df, task, boosting, trace=trace)


def build_early_stopped_model(
    result: EarlyStoppingResult, task: TrainingTask, boosting: BoostingParams
) -> WinModel:
    """Build a model from the trees up to the best round, recording parameters and tree counts."""
    tree_counts = {"n_trees": result.best_round, "n_grown": result.n_grown}
    metadata = {"parts": {FINAL: asdict(boosting) | tree_counts}}
    return WinModel(task.inputs, result.model, record=metadata)


def loss_curve(spark: SparkSession, result: EarlyStoppingResult) -> DataFrame:
    """Return an early-stopped fit's training and validation log loss per boosting round."""
    round_no = col("index") + 1
    return (
        spark.range(1)
        .select(posexplode(lit(result.train_losses)).alias("index", "train_log_loss"))
        .select(
            round_no.alias("round_no"),
            "train_log_loss",
            get(lit(result.valid_losses), "index").alias("valid_log_loss"),
            (round_no == result.best_round).alias("is_best"),
        )
    )


def walk_forward_scores(
    rows: DataFrame,
    task: TrainingTask,
    boosting: BoostingParams,
    time_col: str = "decision_ts",
) -> DataFrame:
    """Score each league and year with a model trained only on that league's earlier years.

    Adds ``test_year``, ``n_train`` and ``p_hat``. Years whose training data lacks either class are
    skipped. The number of rounds is chosen by early stopping on an inner split of that data.
    """
    dated = materialize(rows.withColumn("test_year", utc_year(col(time_col))))
    label = col(task.label)
    year_window = Window.partitionBy("league").orderBy("test_year")
    prior_years = year_window.rowsBetween(Window.unboundedPreceding, -1)
    test_years = (
        dated.groupBy("league", "test_year")
        .agg(count(label).alias("n_rows"), count_if(label == 1).alias("n_won"))
        .withColumns(
            {name: F.sum(name).over(prior_years) for name in ("n_rows", "n_won")}
        )
        .filter((col("n_won") > 0) & (col("n_won") < col("n_rows")))
    )

    def score_year(league: str, year: int, n_train: int) -> DataFrame:
        league_df = dated.filter(col("league") == league)
        train_df = league_df.filter(col("test_year") < year)
        n_rounds = helpful_rounds(train_df, task, boosting)
        classifier = fit_boosted(train_df, task, boosting, n_rounds).model
        scored = WinModel(task.inputs, classifier).score(
            league_df.filter(col("test_year") == year)
        )
        return scored.select(
            *dated.columns, lit(n_train).cast("long").alias("n_train"), "p_hat"
        )

    # One distributed fit per league and year; only that list is collected to the driver.
    jobs = [partial(score_year, *row) for row in test_years.drop("n_won").collect()]
    empty_df = dated.limit(0).selectExpr("*", "0L AS n_train", "0D AS p_hat")
    return reduce(
        DataFrame.unionByName, run_concurrently(rows.sparkSession, jobs), empty_df
    )
