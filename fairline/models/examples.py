"""Build MLlib training examples from table rows and extract predicted probabilities."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, xxhash64

from fairline.functions.thresholds import DECIMALS, rounded

FEATURES = "_features"
LABEL = "_label"
WEIGHT = "_weight"
PROBABILITY = "_probability"
# In training, merging an extra partition's statistics costs about the same as scanning this many
# rows.
PARTITION_COST_ROWS = 10_000


@dataclass(frozen=True)
class TrainingTask:
    """A binary classification task: predict a 0/1 ``label`` from the ``inputs`` columns.

    ``keys`` uniquely identify a row. Rows that share the first key, such as those of one game, stay
    together in validation splits. ``weight`` is an optional sample weight column.
    """

    inputs: tuple[str, ...]
    label: str
    keys: tuple[str, ...]
    weight: str | None = None


def assemble_features(feature_cols: Sequence[Column]) -> Column:
    """Assemble a feature vector, replacing nulls with NaN so they cannot fail the job."""
    values = [
        coalesce(column.cast("double"), lit(float("nan"))) for column in feature_cols
    ]
    return array_to_vector(array(*values))


def drop_incomplete_rows(rows: DataFrame, task: TrainingTask) -> DataFrame:
    return rows.dropna(subset=[*task.inputs, task.label])


def content_fingerprint(rows: DataFrame, task: TrainingTask) -> str:
    """Return a fingerprint of the columns used in training, independent of row order."""
    hash_cols = [*task.keys, task.label, *_rounded_features(rows, task)]
    row_hash = xxhash64(*hash_cols, task.weight or lit(1.0)).cast("decimal(38, 0)")
    return "{}_{}".format(*rows.agg(count("*"), F.sum(row_hash)).first())


@contextmanager
def training_examples(rows: DataFrame, task: TrainingTask) -> Iterator[DataFrame]:
    """Yield the complete rows as training examples, cached for the duration of an iterative fit.

    Row sampling depends on partitioning and sort order, and split thresholds are sensitive to
    floating-point noise. All three are determined by the data alone here, so the model does not
    depend on session configuration.
    """
    complete_df = drop_incomplete_rows(rows, task)
    n_rows = complete_df.count()
    if n_rows == 0:
        raise ValueError(
            f"No row has all of {', '.join([*task.inputs, task.label])} to train on."
        )
    n_partitions = math.isqrt(n_rows // PARTITION_COST_ROWS) + 1
    columns = {
        FEATURES: assemble_features(_rounded_features(rows, task)),
        LABEL: col(task.label).cast("double"),
        WEIGHT: col(task.weight) if task.weight else lit(1.0),
    }
    examples = (
        complete_df.repartition(n_partitions, *task.keys)
        .sortWithinPartitions(*task.keys)
        .select(*[column.alias(name) for name, column in columns.items()])
        .persist()
    )
    try:
        yield examples
    finally:
        examples.unpersist()


def set_internal_columns(classifier):
    """Set internal column names on a classifier or model to avoid clashes with caller columns."""
    classifier.set(classifier.labelCol, LABEL)
    classifier.set(classifier.weightCol, WEIGHT)
    classifier.setFeaturesCol(FEATURES).setProbabilityCol(PROBABILITY)
    return classifier.setRawPredictionCol("").setPredictionCol("")


def with_probability(
    rows: DataFrame, classifier: Transformer, output_col: str
) -> DataFrame:
    """Add the predicted probability of class 1. ``rows`` must contain the feature vector."""
    scored_df = classifier.transform(rows)
    return scored_df.withColumn(output_col, vector_to_array(col(PROBABILITY))[1]).drop(
        PROBABILITY
    )


def _rounded_features(rows: DataFrame, task: TrainingTask) -> list[Column]:
    double_cols = {name for name, dtype in rows.dtypes if dtype == "double"}
    return [
        rounded(col(name)) if name in double_cols else F.round(name, DECIMALS)
        for name in task.inputs
    ]
