"""A fitted classifier bundled with its calibrator and input column names."""

import json
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_
from typing import NamedTuple, get_args

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when

from fairline.concurrency import run_concurrently
from fairline.models.binned_trees import BinnedTrees
from fairline.models.calibration import Sigmoid, apply_isotonic
from fairline.models.examples import FEATURES, assemble_features, with_probability
from fairline.sources import files

Classifier = BinnedTrees | GBTClassificationModel | LogisticRegressionModel

MANIFEST = "manifest.json"
FINAL = "final"
_ISOTONIC_PATH = "calibrator/isotonic"
_COMPONENT_TYPES = {
    cls.__name__: cls for cls in (*get_args(Classifier), IsotonicRegressionModel)
}


class MissingModelError(FileNotFoundError):
    """Raised when a required model, or one of its components, has not been saved."""


class CalibratedFold(NamedTuple):
    """A classifier fitted with one fold held out, and the isotonic calibrator fitted on that fold."""

    classifier: Classifier
    isotonic: IsotonicRegressionModel


@dataclass(frozen=True)
class WinModel:
    """Scores rows with the uncalibrated probability ``p_raw`` and the calibrated ``p_hat``.

    ``p_hat`` is the mean over the calibrated ``folds`` if there are any, and otherwise the
    ``sigmoid`` or ``isotonic`` calibration of ``p_raw``. A model trained without calibration has
    none of these. ``record`` holds training metadata and is saved with the model.
    """

    inputs: tuple[str, ...]
    classifier: Classifier
    folds: tuple[CalibratedFold, ...] = ()
    sigmoid: Sigmoid | None = None
    isotonic: IsotonicRegressionModel | None = None
    record: dict = field(default_factory=dict)

    def classifiers(self) -> dict[str, Classifier]:
        """Return the classifiers keyed by component name."""
        components = [self.classifier, *[fold.classifier for fold in self.folds]]
        return dict(zip(component_names(len(self.folds)), components))

    def score(self, df: DataFrame) -> DataFrame:
        """Add both scores, resolving inputs by name. Rows with a null or NaN input score null."""
        missing = [name for name in self.inputs if name not in df.columns]
        if missing:
            raise ValueError(f"The model needs the input columns {', '.join(missing)}.")
        inputs = [col(name) for name in self.inputs]

        def with_score(
            scored: DataFrame, classifier: Classifier, output_col: str
        ) -> DataFrame:
            if isinstance(classifier, BinnedTrees):
                return scored.withColumn(output_col, classifier.probability(inputs))
            return with_probability(scored, classifier, output_col)

        scored = df.withColumn(FEATURES, assemble_features(inputs))
        scored = with_score(scored, self.classifier, "_raw")
        score_cols = [f"_fold_{i}" for i in range(len(self.folds))]
        for score_col, fold in zip(score_cols, self.folds):
            scored = with_score(scored, fold.classifier, score_col)
        for score_col, fold in zip(score_cols, self.folds):
            scored = apply_isotonic(scored, fold.isotonic, score_col, score_col)
        if self.isotonic:
            score_cols = ["_mapped"]
            scored = apply_isotonic(scored, self.isotonic, "_raw", "_mapped")

        p_raw = p_hat = col("_raw")
        if score_cols:
            p_hat = sum(map(col, score_cols)) / len(score_cols)
        elif self.sigmoid:
            p_hat = self.sigmoid.of(p_raw)
        has_all_inputs = reduce(
            and_, [value.isNotNull() & ~isnan(value) for value in inputs]
        )
        scores = {
            "p_raw": when(has_all_inputs, p_raw),
            "p_hat": when(has_all_inputs, p_hat),
        }
        return scored.withColumns(scores).drop(FEATURES, "_raw", *score_cols)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save to a new directory. The manifest is written last, so a partial save never loads."""
        components = {"model": self.classifier}
        if self.isotonic:
            components[_ISOTONIC_PATH] = self.isotonic
        for i, fold in enumerate(self.folds):
            components |= dict(zip(_fold_paths(i), fold))
        run_concurrently(
            spark,
            [
                partial(model.save, f"{model_dir}/{path}")
                for path, model in components.items()
            ],
        )
        manifest = {
            "inputs": self.inputs,
            "parts": {path: type(model).__name__ for path, model in components.items()},
            "folds": len(self.folds),
            "sigmoid": self.sigmoid,
            "record": self.record,
        }
        files.write_line(spark, f"{model_dir}/{MANIFEST}", json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WinModel":
        """Load a saved model. A missing calibrator raises instead of falling back to raw scores."""

        def require_path(path: str) -> str:
            if not files.exists(spark, f"{model_dir}/{path}"):
                raise MissingModelError(f"The model in {model_dir} lacks its {path}.")
            return f"{model_dir}/{path}"

        manifest = json.loads(files.read_first_line(spark, require_path(MANIFEST)))
        types = manifest["parts"]
        jobs = [
            partial(_COMPONENT_TYPES[name].load, require_path(path))
            for path, name in types.items()
        ]
        components = dict(zip(types, run_concurrently(spark, jobs)))
        folds = [
            CalibratedFold(*map(components.get, _fold_paths(i)))
            for i in range(manifest["folds"])
        ]
        sigmoid = manifest["sigmoid"] and Sigmoid(*manifest["sigmoid"])
        calibration = tuple(folds), sigmoid, components.get(_ISOTONIC_PATH)
        metadata = manifest.get("record", {})
        return cls(
            tuple(manifest["inputs"]), components["model"], *calibration, metadata
        )


def component_names(n_folds: int) -> list[str]:
    return [FINAL, *[f"fold_{fold_no}" for fold_no in range(1, n_folds + 1)]]


def _fold_paths(index: int) -> tuple[str, str]:
    return f"calibrator/fold_{index + 1}/model", f"calibrator/fold_{index + 1}/isotonic"
