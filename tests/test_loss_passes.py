from fairline.models import boosting
from fairline.models.binned_trees import BinnedTrees
from fairline.models.boosting import BoostingParams, fit_with_tuned_rounds
from fairline.models.examples import TrainingTask


def test_tuning_and_final_fit_compute_only_required_losses(spark, monkeypatch):
    recorded_losses = []
    original_log_losses = BinnedTrees.log_losses

    def spy_log_losses(*args):
        recorded_losses.append(original_log_losses(*args))
        return recorded_losses[-1]

    monkeypatch.setattr(BinnedTrees, "log_losses", spy_log_losses)
    monkeypatch.setattr(boosting, "BIN_ONCE_ROWS", 100)
    monkeypatch.setattr(boosting, "EARLY_ROUND", 2)
    columns = "id", "id % 10 AS a", "int(id % 10 > 4) AS y", "0.5D AS w"
    df = spark.range(0, 1000, 1, 1).selectExpr(*columns)
    task = TrainingTask(("a",), label="y", keys=("id",), weight="w")
    _, record = fit_with_tuned_rounds(
        df, task, BoostingParams(4, learning_rate=0.1, max_leaves=2)
    )
    validation_losses, training_losses = recorded_losses
    assert len(validation_losses) == record["n_trees"] == 4
    assert training_losses == [record["loss_2"], record["loss_all"]]
    assert record["loss_all"] < record["loss_2"]
