from pytest import approx

from fairline.models import boosting
from fairline.models.binned_trees import BinnedTrees
from fairline.models.boosting import BoostingParams
from fairline.models.examples import TrainingTask, training_examples
from fairline.models.validation import validate_on_fold

TASK = TrainingTask(("a", "b"), label="y", keys=("id",))
FAST_BOOSTING = BoostingParams(
    max_rounds=4, learning_rate=0.3, max_leaves=4, patience=2
)


def test_validation_rows_with_same_bins_are_aggregated_before_scoring(
    spark, monkeypatch
):
    calls = []
    original_log_losses = BinnedTrees.log_losses

    def log_losses_spy(model, examples, rounds):
        calls.append((model, examples.count()))
        return original_log_losses(model, examples, rounds)

    monkeypatch.setattr(BinnedTrees, "log_losses", log_losses_spy)
    monkeypatch.setattr(boosting, "BIN_ONCE_ROWS", 100)
    feature_exprs = "id % 5 + id % 2 * randn(2) AS a", "id % 3 AS b"
    label_expr = "int(rand(1) < 0.2 + id % 5 / 8) AS y"
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "id % 2 AS fold", *feature_exprs, label_expr
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit = validate_on_fold(df, 1, TASK, FAST_BOOSTING, trace=False)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    assert {n_rows for _, n_rows in calls} == {5 * 3 * 2}
    with training_examples(df.filter("fold = 1"), TASK) as validation_examples:
        row_level_losses = boosting.log_loss_by_round(calls[-1][0], validation_examples)
    assert fit.valid_losses == approx(row_level_losses, rel=1e-12)
