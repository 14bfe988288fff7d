import pytest

from fairline.models import binned_trees, boosting
from fairline.models.boosting import BoostingParams, fit_boosted
from fairline.models.examples import TrainingTask

TASK = TrainingTask(("a", "b"), label="y", keys=("id",))
FAST_BOOSTING = BoostingParams(
    max_rounds=24, learning_rate=0.3, max_leaves=4, row_share=0.8
)


@pytest.fixture
def rows(spark):
    columns = (
        "id",
        "id % 7 AS a",
        "id % 11 AS b",
        "int(rand(1) < 0.2 + id % 7 / 10) AS y",
    )
    return spark.range(0, 2000, 1, 1).selectExpr(*columns).localCheckpoint()


@pytest.fixture
def n_draws(monkeypatch):
    """Record the number of random values generated per row in each fit."""
    draw_counts = []
    original_with_draws = binned_trees._with_draws

    def spy_with_draws(*args):
        draws_df = original_with_draws(*args)
        draw_counts.append(
            draws_df._jdf.queryExecution()
            .analyzed()
            .toJSON()
            .count('expressions.Rand"')
        )
        return draws_df

    monkeypatch.setattr(binned_trees, "_with_draws", spy_with_draws)
    monkeypatch.setattr(boosting, "BIN_ONCE_ROWS", 100)
    return draw_counts


def extract_trees(ensemble):
    return [
        (leaf_bounds.tolist(), leaf_values.tolist())
        for leaf_bounds, leaf_values in ensemble.model.trees
    ]


def test_fit_with_fewer_rounds_draws_fewer_samples_and_builds_same_trees(rows, n_draws):
    short_fit = fit_boosted(rows, TASK, FAST_BOOSTING, rounds=5)
    full_fit = fit_boosted(rows, TASK, FAST_BOOSTING)
    assert n_draws == [8, 24]
    assert extract_trees(short_fit) == extract_trees(full_fit)[:5]
    assert short_fit.record["max_rounds"] == FAST_BOOSTING.max_rounds
