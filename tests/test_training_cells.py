from pytest import approx

from fairline.models import boosting, cell_counts
from fairline.models.binned_trees import BinnedTrees
from fairline.models.boosting import BoostingParams, fit_boosted
from fairline.models.examples import TrainingTask, training_examples

TASK = TrainingTask(("a", "b"), label="y", keys=("id",))
FAST_BOOSTING = BoostingParams(
    max_rounds=4, learning_rate=0.3, max_leaves=8, row_share=0.8
)


def test_training_loss_uses_cell_counts_and_matches_row_level_loss(spark, monkeypatch):
    scored_row_counts = []
    original_log_losses = BinnedTrees.log_losses

    def log_losses_spy(model, examples, rounds):
        scored_row_counts.append(examples.count())
        return original_log_losses(model, examples, rounds)

    monkeypatch.setattr(BinnedTrees, "log_losses", log_losses_spy)
    monkeypatch.setattr(boosting, "BIN_ONCE_ROWS", 100)
    monkeypatch.setattr(boosting, "EARLY_ROUND", 2)
    monkeypatch.setattr(cell_counts, "PART_ROWS", 1700)
    label_expr = "int(rand(1) < 0.2 + id % 5 / 8 + id % 3 / 20) AS y"
    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "id % 5 AS a", "id % 3 AS b", label_expr
    )
    model, metrics = fit_boosted(df, TASK, FAST_BOOSTING)
    # One cell spans both partitions, hence the + 1.
    assert scored_row_counts == [(5 * 3 + 1) * 2]
    with training_examples(df, TASK) as examples:
        row_level_losses = original_log_losses(model, examples, [2, 4])
    assert [metrics["loss_2"], metrics["loss_all"]] == approx(
        row_level_losses, rel=1e-12
    )
