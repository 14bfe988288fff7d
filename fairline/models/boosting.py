"""Gradient-boosted tree training with early stopping."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from queue import SimpleQueue
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, max_by, min_by, pmod, struct, xxhash64

from fairline import defaults
from fairline.concurrency import run_concurrently
from fairline.models.binned_rows import MAX_BOXES
from fairline.models.binned_trees import BinnedBooster, BinnedTrees
from fairline.models.examples import (
    FEATURES,
    LABEL,
    WEIGHT,
    TrainingTask,
    drop_incomplete_rows,
    set_internal_columns,
    training_examples,
)
from fairline.sources.scratch import scratch_scope, get_checkpoint_dir

MAX_BINS = 255
# Above this row count MLlib computes bins from a sample, which incremental training would repeat
# for every tree. Larger tables are binned once instead.
BIN_ONCE_ROWS = MAX_BINS**2
# One in this many groups is held out as validation data to tune the number of rounds.
VALIDATION_ONE_IN = 5
# Training loss is also recorded at this round, to show how much later rounds improve it.
EARLY_ROUND = 30
# Incremental training caches margins at this interval and applies newer trees on read.
CACHE_ROUNDS = 10
MARGIN = "_margin"
_MLLIB = "org.apache.spark.ml"

TreeModel = GBTClassificationModel | BinnedTrees


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted model.

    Training runs for ``max_rounds`` unless early stopping is used, in which case it stops after
    ``patience`` rounds without an improvement in validation loss.
    """

    max_rounds: int
    learning_rate: float
    max_leaves: int
    min_leaf_rows: int = 1
    input_share: float = 1.0
    row_share: float = 1.0
    patience: int = 30
    seed: int = defaults.SEED

    @property
    def max_depth(self) -> int:
        """The largest depth that cannot exceed ``max_leaves``, as MLlib limits trees by depth."""
        return self.max_leaves.bit_length() - 1


class Ensemble(NamedTuple):
    """A fitted tree model and its metadata: hyperparameters, size and training loss."""

    model: TreeModel
    record: dict


class EarlyStoppingResult(NamedTuple):
    """A model truncated to its best round, with the per-round loss history."""

    model: TreeModel
    best_round: int
    n_grown: int
    train_losses: list[float]
    valid_losses: list[float]


def fit_rounds(
    examples: DataFrame, boosting: BoostingParams, rounds: int
) -> GBTClassificationModel:
    """Fit a fixed number of trees using MLlib's built-in training loop."""
    # Boosting builds a long lineage, which MLlib truncates only if a checkpoint directory is set.
    checkpoint_dir = get_checkpoint_dir(examples.sparkSession)
    sc = examples.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return _learner(boosting, rounds).fit(examples)


def fit_tree(scored_df: DataFrame, boosting: BoostingParams, n_earlier: int):
    """Fit the next tree to the pseudo-residuals of the deviance, as MLlib's boosting would.

    Uses a single-tree random forest, the public estimator that samples rows and features the same
    way as boosting.
    """
    sign = 2 * col(LABEL) - 1
    residuals_df = scored_df.withColumn(
        LABEL, 4 * sign / (1 + exp(2 * sign * col(MARGIN)))
    )
    forest = RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol=WEIGHT,
        numTrees=1,
        bootstrap=False,
        seed=boosting.seed + n_earlier,
        **_tree_params(boosting),
    )
    return forest.fit(residuals_df)._java_obj.trees()[0]


class Booster:
    """An incremental boosting trainer that can be evaluated after any round and then resumed.

    MLlib's training loop cannot be resumed, so it fits only the first batch of trees. Later trees
    are added one at a time with the same update rule and seeds. No tree is fitted twice.
    """

    def __init__(self, examples: DataFrame, boosting: BoostingParams):
        self._examples = examples
        self._boosting = boosting
        self._trees = []

    @property
    def n_grown(self) -> int:
        return len(self._trees)

    def grow_to(self, rounds: int) -> None:
        if not self._trees:
            self._trees += fit_rounds(
                self._examples, self._boosting, rounds
            )._java_obj.trees()
        while (n_cached := self.n_grown) < rounds:
            cached_df = self._add_trees(
                self._examples.withColumn(MARGIN, lit(0.0)), 0
            ).persist()
            try:
                for n_earlier in range(n_cached, min(n_cached + CACHE_ROUNDS, rounds)):
                    scored_df = self._add_trees(cached_df, n_cached)
                    self._trees.append(fit_tree(scored_df, self._boosting, n_earlier))
            finally:
                cached_df.unpersist()

    def model(self, rounds: int) -> GBTClassificationModel:
        """Return the model truncated to the first ``rounds`` trees."""
        java_model = self._ensemble(
            "classification.GBTClassificationModel", range(rounds)
        )
        java_model.set(java_model.labelCol(), LABEL).set(
            java_model.weightCol(), WEIGHT
        ).setFeaturesCol(FEATURES)
        return set_internal_columns(GBTClassificationModel(java_model))

    def condensed(self, examples: DataFrame) -> AbstractContextManager[DataFrame]:
        """Provide the examples unaggregated, since MLlib does not expose its bins."""
        return nullcontext(examples)

    def fitted_rows(self) -> DataFrame:
        """Return the training examples unchanged."""
        return self._examples

    def _add_trees(self, rows: DataFrame, first: int) -> DataFrame:
        """Add the predictions of the trees from index ``first`` onward to each row's margin."""
        if first == self.n_grown:
            return rows
        java_model = self._ensemble(
            "regression.GBTRegressionModel", range(first, self.n_grown)
        )
        java_model.setFeaturesCol(FEATURES).setPredictionCol("_step")
        scored_df = DataFrame(java_model.transform(rows._jdf), rows.sparkSession)
        return scored_df.withColumn(MARGIN, col(MARGIN) + col("_step")).drop("_step")

    def _ensemble(self, kind: str, tree_indices: range):
        """Build a JVM model from the selected trees, using a constructor PySpark does not wrap."""
        gateway = self._examples.sparkSession.sparkContext._gateway
        tree_type = getattr(
            gateway.jvm, f"{_MLLIB}.regression.DecisionTreeRegressionModel"
        )
        trees = gateway.new_array(tree_type, len(tree_indices))
        weights = gateway.new_array(gateway.jvm.double, len(tree_indices))
        for i, tree_index in enumerate(tree_indices):
            trees[i] = self._trees[tree_index]
            weights[i] = float(self._boosting.learning_rate) if tree_index else 1.0
        return getattr(gateway.jvm, f"{_MLLIB}.{kind}")("boosted", trees, weights)


@contextmanager
def open_booster(
    examples: DataFrame, boosting: BoostingParams, max_rounds: int | None = None
) -> Iterator[Booster | BinnedBooster]:
    """Yield an untrained booster. Both implementations use the same update rule and samples.

    Large tables are sampled up front for ``max_rounds`` rounds (default: ``boosting.max_rounds``).
    """
    n_rows = examples.count()
    if n_rows <= BIN_ONCE_ROWS or 2**boosting.max_depth > MAX_BOXES:
        yield Booster(examples, boosting)
        return
    estimator = _learner(boosting, max_rounds or boosting.max_rounds)
    with (
        scratch_scope(),
        closing(BinnedBooster(examples, n_rows, estimator)) as booster,
    ):
        yield booster


def fit_boosted(
    rows: DataFrame,
    task: TrainingTask,
    boosting: BoostingParams,
    rounds: int | None = None,
) -> Ensemble:
    """Fit on all rows for ``rounds`` rounds (default: ``boosting.max_rounds``)."""
    return _fit_to_round_targets(
        rows, task, boosting, [rounds or boosting.max_rounds], rounds
    )


def fit_with_tuned_rounds(
    rows: DataFrame, task: TrainingTask, boosting: BoostingParams
) -> Ensemble:
    """Fit on all rows while ``helpful_rounds`` concurrently tunes the number of rounds.

    The tuning run's best round never decreases, so trees up to it can be fitted before it ends.
    """
    round_targets = SimpleQueue()

    def tune_rounds() -> None:
        try:
            round_targets.put(
                helpful_rounds(rows, task, boosting, on_best=round_targets.put)
            )
        finally:
            round_targets.put(None)

    fit_final = partial(
        _fit_to_round_targets, rows, task, boosting, iter(round_targets.get, None)
    )
    return run_concurrently(rows.sparkSession, [tune_rounds, fit_final])[1]


def _fit_to_round_targets(
    rows: DataFrame,
    task: TrainingTask,
    boosting: BoostingParams,
    lengths: Iterable[int],
    max_rounds: int | None = None,
) -> Ensemble:
    """Fit up to the last of the non-decreasing round counts in ``lengths``.

    MLlib's training loop is fastest uninterrupted, so the MLlib booster waits for the final count.
    """
    with (
        training_examples(rows, task) as examples,
        open_booster(examples, boosting, max_rounds) as booster,
    ):
        rounds = 1
        for rounds in lengths:
            if isinstance(booster, BinnedBooster):
                booster.grow_to(rounds)
        booster.grow_to(rounds)
        model = booster.model(rounds)
        eval_rounds = [min(EARLY_ROUND, rounds), rounds]
        early_loss, final_loss = _log_losses(model, booster.fitted_rows(), eval_rounds)
        metrics = {
            "n_trees": model.getNumTrees,
            "most_leaves": _max_leaf_count(model),
            "n_fitted": examples.count(),
            f"loss_{EARLY_ROUND}": early_loss,
            "loss_all": final_loss,
        }
    return Ensemble(model, asdict(boosting) | metrics)


def helpful_rounds(
    rows: DataFrame,
    task: TrainingTask,
    boosting: BoostingParams,
    on_best: Callable[[int], None] = lambda round_no: None,
) -> int:
    """Return the best number of rounds, found by early stopping on a grouped validation split.

    The training and validation sets each get at least one group. A single group cannot be split,
    so in that case ``max_rounds`` is returned.
    """
    group_hash = xxhash64(task.keys[0], lit(boosting.seed))
    sort_key = struct(pmod(group_hash, lit(VALIDATION_ONE_IN)), group_hash)
    complete_df = drop_incomplete_rows(rows, task)
    first_hash, last_hash = complete_df.agg(
        min_by(group_hash, sort_key), max_by(group_hash, sort_key)
    ).first()
    if first_hash == last_hash:
        return boosting.max_rounds
    is_sampled = pmod(group_hash, lit(VALIDATION_ONE_IN)) == 0
    is_validation = (is_sampled | (group_hash == first_hash)) & (
        group_hash != last_hash
    )
    train = complete_df.filter(~is_validation)
    valid = complete_df.filter(is_validation)
    return fit_with_early_stopping(
        train, valid, task, boosting, on_best, trace=False
    ).best_round


def fit_with_early_stopping(
    train: DataFrame,
    valid: DataFrame,
    task: TrainingTask,
    boosting: BoostingParams,
    on_best: Callable[[int], None] = lambda round_no: None,
    trace: bool = True,
) -> EarlyStoppingResult:
    """Train incrementally until validation loss has not improved for ``patience`` rounds.

    The ``patience`` rounds after the current best are always needed, so validation is deferred
    until they are fitted, without wasting any trees. ``on_best`` is called with the best round so
    far after each evaluation. Training losses cost an extra pass over the training data and are
    left empty unless ``trace`` is set.
    """
    with (
        training_examples(train, task) as train_examples,
        training_examples(valid, task) as valid_examples,
        open_booster(train_examples, boosting) as booster,
        booster.condensed(valid_examples) as eval_examples,
    ):
        best, valid_losses = 1, []
        while booster.n_grown < (
            target_round := min(best + boosting.patience, boosting.max_rounds)
        ):
            booster.grow_to(target_round)
            valid_losses = log_loss_by_round(
                booster.model(target_round), eval_examples, valid_losses
            )
            best = best_round(valid_losses, boosting.patience)
            on_best(best)
        train_losses = (
            log_loss_by_round(booster.model(target_round), booster.fitted_rows())
            if trace
            else []
        )
    return EarlyStoppingResult(
        booster.model(best), best, booster.n_grown, train_losses, valid_losses
    )


def best_round(losses: list[float], patience: int) -> int:
    """Return the earliest round (1-based) with the lowest loss before early stopping triggers."""
    best = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best - 1]:
            best = round_no
        elif round_no - best >= patience:
            break
    return best


def log_loss_by_round(
    model: TreeModel, examples: DataFrame, known: Sequence = ()
) -> list[float]:
    """Compute per-round log loss in one pass, reusing ``known`` losses for the initial rounds."""
    return [
        *known,
        *_log_losses(model, examples, range(len(known) + 1, model.getNumTrees + 1)),
    ]


def _log_losses(
    model: TreeModel, examples: DataFrame, rounds: Sequence[int]
) -> list[float]:
    if isinstance(model, BinnedTrees):
        return model.log_losses(examples, rounds)
    # MLlib reports the deviance, which is twice the log loss.
    deviances = model.evaluateEachIteration(examples)
    return [deviances[round_no - 1] / 2 for round_no in rounds]


def _max_leaf_count(model: TreeModel) -> int:
    if isinstance(model, BinnedTrees):
        return max(len(leaf_boxes) for leaf_boxes, _ in model.trees)
    return max((tree.numNodes() + 1) // 2 for tree in model._java_obj.trees())


def _learner(boosting: BoostingParams, rounds: int) -> GBTClassifier:
    gbt_params = {
        "maxIter": rounds,
        "stepSize": boosting.learning_rate,
        "seed": boosting.seed,
    }
    return set_internal_columns(GBTClassifier(**gbt_params, **_tree_params(boosting)))


def _tree_params(boosting: BoostingParams) -> dict:
    return {
        "maxDepth": boosting.max_depth,
        "minInstancesPerNode": boosting.min_leaf_rows,
        "featureSubsetStrategy": str(float(boosting.input_share)),
        "subsamplingRate": boosting.row_share,
        "maxBins": MAX_BINS,
    }
