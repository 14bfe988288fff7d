"""Probability calibration: map model scores to observed win rates."""

import math
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    IsotonicRegression,
    IsotonicRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from fairline.concurrency import run_concurrently
from fairline.functions.probability import log_odds, sigmoid
from fairline.models.examples import FEATURES, LABEL, WEIGHT, assemble_features
from fairline.sources.scratch import materialize, scratch_scope

NEWTON_TOLERANCE = 1e-9
MAX_NEWTON_STEPS = 100


class Sigmoid(NamedTuple):
    """A calibrator that is linear in log-odds space."""

    slope: float
    intercept: float

    def of(self, p: Column) -> Column:
        return sigmoid(self.slope * log_odds(p) + self.intercept)


def fit_sigmoid(rows: DataFrame, p: str, y: str) -> Sigmoid:
    """Fit Platt scaling (Platt, 1999), or return the identity if no row has both ``p`` and ``y``.

    Labels are smoothed away from 0 and 1, which keeps the slope finite even when the scores
    separate the classes perfectly.
    """
    labelled_df = rows.dropna(subset=[p, y]).select(
        log_odds(col(p)).alias("x"), col(y).alias("y")
    )
    is_win = col("y") == 1
    n_won, n_lost, has_variance = labelled_df.agg(
        count_if(is_win), count_if(~is_win), F.min("x") < F.max("x")
    ).first()
    if n_won + n_lost == 0:
        return Sigmoid(1.0, 0.0)
    positive_target = (n_won + 1) / (n_won + 2)
    negative_target = 1 / (n_lost + 2)
    if not has_variance:
        base_rate = (n_won * positive_target + n_lost * negative_target) / (
            n_won + n_lost
        )
        return Sigmoid(0.0, math.log(base_rate / (1 - base_rate)))

    examples = labelled_df.select(
        assemble_features([col("x")]).alias(FEATURES),
        when(is_win, positive_target).otherwise(negative_target).alias(LABEL),
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        featuresCol=FEATURES,
        labelCol=LABEL,
        tol=NEWTON_TOLERANCE,
        maxIter=MAX_NEWTON_STEPS,
    ).fit(examples)
    return Sigmoid(float(model.coefficients[0]), model.intercept)


@scratch_scope()
def fit_isotonic(
    rows: DataFrame, p: str, y: str, weight: str | None = None
) -> IsotonicRegressionModel:
    """Fit an isotonic (non-decreasing, least-squares) regression of ``y`` on ``p``.

    Tree scores have low cardinality, and MLlib sends all rows with the same score to one task. To
    avoid skew, rows are pre-aggregated to a weighted win rate per score. MLlib reads its input
    twice, so the rates are materialized to avoid scoring the rows again.
    """
    row_weight = col(weight) if weight else lit(1.0)
    total_weight = F.sum(row_weight)
    win_rates_df = (
        rows.dropna(subset=[p, y])
        .groupBy(col(p).cast("double").alias("_score"))
        .agg(
            (F.sum(row_weight * col(y)) / total_weight).alias(LABEL),
            total_weight.alias(WEIGHT),
        )
    )
    return IsotonicRegression(
        featuresCol="_score", labelCol=LABEL, weightCol=WEIGHT, predictionCol="_rate"
    ).fit(materialize(win_rates_df))


def apply_isotonic(
    rows: DataFrame, calibrator: IsotonicRegressionModel, p: str, output_col: str
) -> DataFrame:
    """Add the calibrated ``p``, linearly interpolated and clamped outside the fitted range."""
    calibrated_df = calibrator.transform(
        rows.withColumn("_score", col(p).cast("double"))
    )
    return calibrated_df.withColumn(output_col, col("_rate")).drop("_score", "_rate")


def calibrate_isotonic_by_league(
    rows: DataFrame, labelled_df: DataFrame, p: str, y: str
) -> DataFrame:
    """Add ``p_hat`` using per-league isotonic regression; null if a league has no labelled rows."""
    rows = rows.withColumn("p_hat", lit(None).cast("double"))
    for league, calibrator in _fit_each_league(fit_isotonic, labelled_df, p, y).items():
        p_hat = when(col("league") == league, col("_mapped")).otherwise(col("p_hat"))
        rows = (
            apply_isotonic(rows, calibrator, p, "_mapped")
            .withColumn("p_hat", p_hat)
            .drop("_mapped")
        )
    return rows


def calibrate_sigmoid_by_league(
    rows: DataFrame, labelled_df: DataFrame, p: str, y: str
) -> DataFrame:
    """Add ``p_hat`` using per-league Platt scaling; null if a league has no labelled rows."""
    p_hat = lit(None).cast("double")
    for league, calibrator in _fit_each_league(fit_sigmoid, labelled_df, p, y).items():
        p_hat = when(col("league") == league, calibrator.of(col(p))).otherwise(p_hat)
    return rows.withColumn("p_hat", p_hat)


def _fit_each_league(
    fit_fn: Callable[[DataFrame, str, str], Any], labelled_df: DataFrame, p: str, y: str
) -> dict:
    """Run one distributed fit for each league that has labelled rows."""
    complete_df = labelled_df.dropna(subset=[p, y])
    leagues = [
        league for (league,) in complete_df.select("league").distinct().collect()
    ]
    jobs = [
        partial(fit_fn, complete_df.filter(col("league") == league), p, y)
        for league in leagues
    ]
    return dict(zip(leagues, run_concurrently(labelled_df.sparkSession, jobs)))
