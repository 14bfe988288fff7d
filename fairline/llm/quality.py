"""Document quality scoring with a model trained on labelled examples.

Text statistics are standardised and mapped to random Fourier features (Rahimi and Recht, 2007),
whose inner products approximate a Gaussian kernel. Ridge regression is solved from normal equations
aggregated per partition, so training uses all labelled rows without collecting them to the driver.
Isotonic regression, fitted on a held-out split, calibrates the ridge scores into probabilities.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_pop,
)

from fairline.llm.frames import AliasedFrame, sum_over_partitions, uniform
from fairline.llm.text_statistics import STATISTIC_NAMES, text_statistics
from fairline.sources.scratch import materialize

# A partial aggregate is larger than a few input rows, so coalesce small partitions to this size.
ROWS_PER_SUM = 25_000
# Floor the standard deviation so a near-constant statistic does not turn unseen texts into outliers.
MIN_STDDEV = 0.05
# Histogram bins for calibrating ridge scores. Out-of-range scores fall into the outermost bins.
SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1001)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters. ``bandwidth`` is the kernel width in standard deviations of the statistics."""

    n_features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.01
    calibration_share: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps text statistics to random Fourier features plus an intercept column."""

    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.directions))
        cosines = np.cos(matrix @ self.directions + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(matrix))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge model over ``features``, calibrated by interpolating ``probabilities`` at ``knots``."""

    features: FourierFeatures
    coefficients: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        def predict_proba(statistics: pa.Array) -> pa.Array:
            scores = np.zeros(len(statistics))
            raw_scores = self.features(statistics.drop_null()) @ self.coefficients
            has_words = statistics.is_valid().to_numpy(zero_copy_only=False)
            scores[has_words] = np.interp(raw_scores, self.knots, self.probabilities)
            return pa.array(scores)

        return arrow_udf(predict_proba, "double")(text_statistics(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Rows with a null id or label, and texts without words, are skipped. Multiple labels for an id are
    averaged. With no training data, the model scores every text that has words as 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    doc_stats = docs.select(
        "doc_id",
        text_statistics("text").alias("statistics"),
        (uniform(lit(config.seed), "text") < config.calibration_share).alias(
            "calibrates"
        ),
    )
    examples = materialize(doc_stats.join(mean_labels, "doc_id")).dropna(
        subset="statistics"
    )
    examples = examples.coalesce(max(math.ceil(examples.count() / ROWS_PER_SUM), 1))
    features = _sample_fourier_features(examples, config)
    coefficients = _fit_ridge(
        examples.filter(~col("calibrates")), features, config.ridge
    )
    calibration = _fit_isotonic(examples.filter("calibrates"), features, coefficients)
    return QualityModel(features, coefficients, *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text would be labelled 1.

    Null, empty or blank texts score 0, and identical texts score the same. Rows are scored
    independently, without a shuffle. Other columns pass through. Empty input gives an empty result.
    """
    aliased = AliasedFrame(docs, score=model.score("text"))
    return aliased.restore(aliased.rows, score=col("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return docs.filter(model.score("text") >= threshold)


def _sample_fourier_features(
    examples: DataFrame, config: QualityTrainingConfig
) -> FourierFeatures:
    """Sample random directions and phases. Standardisation is linear, so it is absorbed into them."""
    statistics = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    means = array(*[coalesce(avg(stat), lit(0.0)) for stat in statistics])
    stddevs = array(
        *[greatest(stddev_pop(stat), lit(MIN_STDDEV)) for stat in statistics]
    )
    means, stddevs = map(np.array, examples.agg(means, stddevs).first())
    rng = np.random.default_rng(config.seed)
    directions = rng.normal(size=(len(STATISTIC_NAMES), config.n_features))
    directions /= config.bandwidth * stddevs[:, None]
    phases = rng.uniform(0, 2 * np.pi, config.n_features)
    return FourierFeatures(directions, phases - means @ directions)


def _fit_ridge(
    examples: DataFrame, features: FourierFeatures, l2_penalty: float
) -> np.ndarray:
    """Fit ridge coefficients, shrinking scores towards 0.5 (the score when there are no examples)."""

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features(batch["statistics"])
        return design.T @ np.column_stack([design, batch["label"].to_numpy() - 0.5])

    dim = len(features.phases) + 1
    totals = sum_over_partitions(examples, compute_normal_equations, (dim, dim + 1))
    coefficients = np.linalg.solve(
        totals[:, :dim] + l2_penalty * np.eye(dim), totals[:, dim]
    )
    coefficients[-1] += 0.5
    return coefficients


def _fit_isotonic(
    examples: DataFrame, features: FourierFeatures, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators, and return its knots and values.

    Pseudo-observations at 0 and 1 make it fall back to the identity where there is no data.
    """

    def build_histogram(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(SCORE_BIN_EDGES, scores)
        sums = [
            np.bincount(bins, weights, len(SCORE_BIN_EDGES) + 1)
            for weights in (None, scores, labels)
        ]
        return np.column_stack(sums)

    def build_batch_histogram(batch: pa.RecordBatch) -> np.ndarray:
        return build_histogram(
            features(batch["statistics"]) @ coefficients, batch["label"].to_numpy()
        )

    prior = build_histogram(np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    bins = prior + sum_over_partitions(examples, build_batch_histogram, prior.shape)
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, np.clip(label_sums / counts, 0, 1)
