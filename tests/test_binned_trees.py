from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fairline.models import binned_rows, binned_trees, boosting, cell_counts, recipes
from fairline.models.binned_trees import BinnedTrees
from fairline.models.boosting import (
    BoostingParams,
    fit_boosted,
    fit_rounds,
    fit_with_early_stopping,
)
from fairline.models.examples import FEATURES, WEIGHT, TrainingTask, training_examples
from fairline.models.win_model import WinModel
from fairline.sources.scratch import materialize

TASK = TrainingTask(("a", "b", "c", "d"), label="y", keys=("id",))
FAST_BOOSTING = BoostingParams(
    max_rounds=5, learning_rate=0.3, max_leaves=64, min_leaf_rows=50, row_share=0.8
)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "rand(1) AS a",
        "rand(20) AS b",
        "floor(rand(40) * 5) AS c",
        "randn(60) AS d",
    )
    features_df = spark.range(0, 80_000, 1, 2).selectExpr(
        "id", *feature_exprs, "rand(80) + 0.1 AS w"
    )
    return materialize(
        features_df.selectExpr(
            "*", "int(rand(100) < 0.2 + 0.4 * a + 0.05 * b * c) AS y"
        )
    )


def predict_raw_scores(model, df):
    return (
        model.score(df)
        .select("id", "p_raw")
        .toArrow()
        .sort_by("id")["p_raw"]
        .to_numpy()
    )


@pytest.mark.parametrize(
    ("task", "settings"),
    [
        (TASK, FAST_BOOSTING),
        (
            replace(TASK, weight="w"),
            replace(FAST_BOOSTING, max_leaves=31, input_share=0.5),
        ),
    ],
)
def test_large_dataset_uses_binned_trees_and_matches_mllib(
    rows, desk, task, settings, monkeypatch
):
    monkeypatch.setattr(binned_trees, "MARGIN_ROUNDS", 2)
    trees, fit_summary = fit_boosted(rows, task, settings)
    assert isinstance(trees, BinnedTrees)
    with training_examples(rows, task) as examples:
        mllib_model = fit_rounds(examples, settings, settings.max_rounds)
        assert fit_summary["loss_all"] == approx(
            boosting.log_loss_by_round(mllib_model, examples)[-1]
        )
    assert fit_summary["most_leaves"] == max(
        (tree.numNodes + 1) // 2 for tree in mllib_model.trees
    )
    desk.models.save(WinModel(task.inputs, trees), "L", "market")
    unseen_df = rows.selectExpr(
        "id", "b AS a", "a AS b", "c", "if(id = 7, NULL, d) AS d"
    )
    actual = predict_raw_scores(desk.models.load("L", "market"), unseen_df)
    np.testing.assert_allclose(
        actual,
        predict_raw_scores(WinModel(task.inputs, mllib_model), unseen_df),
        atol=1e-12,
    )


def test_early_stopping_on_large_dataset_matches_single_fit_losses_and_unpersists_rdds(
    rows, spark
):
    settings = replace(FAST_BOOSTING, max_rounds=8, max_leaves=2, patience=2)
    train_df = rows.where("id < 70000")
    validation_df = rows.where("id >= 70000")
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit = fit_with_early_stopping(train_df, validation_df, TASK, settings)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    with training_examples(train_df, TASK) as train_examples, training_examples(
        validation_df, TASK
    ) as validation_examples:
        expected_losses = boosting.log_loss_by_round(
            fit_rounds(train_examples, settings, fit.n_grown), validation_examples
        )
    assert fit.n_grown > 1 + settings.patience
    assert fit.valid_losses == approx(expected_losses, rel=1e-10)
    assert fit.model.getNumTrees == fit.best_round


def test_bin_indices_above_255_do_not_overflow():
    bins = binned_rows.bin_features(
        pa.array([[0.0], [255.5], [999.0]]), [np.arange(258.0)]
    )
    assert bins.tolist() == [[0, 256, 258]]


def test_large_market_model_scores_all_submodels_in_one_arrow_eval(
    rows, desk, monkeypatch
):
    monkeypatch.setattr(boosting, "BIN_ONCE_ROWS", 100)
    columns = (*recipes.MARKET_TASK.keys, *recipes.MARKET_TASK.inputs, "label")
    features_df = (
        rows.where("id < 3000")
        .selectExpr("id", "'HOME'", "a", "b", "c", "y")
        .toDF(*columns)
    )
    model = recipes.fit_market_model(
        features_df, replace(FAST_BOOSTING, max_rounds=2, max_leaves=4)
    )
    desk.models.save(model, "L", "market")
    scored_df = desk.models.load("L", "market").score(features_df)
    assert (
        scored_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    predictions = scored_df.toPandas()
    assert predictions.p_hat.mean() == approx(predictions.label.mean(), abs=0.01)
    assert predictions.p_hat.corr(predictions.imp_prob_mean) > 0.7


def test_final_fit_tracks_tuning_progress_and_stops_at_best_round(rows, monkeypatch):
    requested_rounds = []
    original_grow_to = binned_trees.BinnedBooster.grow_to

    def fake_round_selection(*_, on_best):
        on_best(1)
        return 3

    def spy_grow_to(booster, rounds):
        requested_rounds.append(rounds)
        original_grow_to(booster, rounds)

    monkeypatch.setattr(boosting, "helpful_rounds", fake_round_selection)
    monkeypatch.setattr(binned_trees.BinnedBooster, "grow_to", spy_grow_to)
    trees, fit_summary = boosting.fit_with_tuned_rounds(
        rows, TASK, replace(FAST_BOOSTING, max_leaves=2)
    )
    assert (
        requested_rounds[0] == 1
        and max(requested_rounds) == trees.getNumTrees == fit_summary["n_trees"] == 3
    )


def discretize_features(df):
    """Round features to a few hundred distinct combinations, with a third of the rows in one."""
    feature_exprs = [f"if(id % 3 = 0, 0, round({name}, 1)) AS {name}" for name in "abc"]
    return df.selectExpr("id", "y", "w", *feature_exprs, "1.0 AS d")


def test_low_cardinality_fit_matches_mllib_without_a_job_per_tree_level(
    rows, spark, monkeypatch
):
    monkeypatch.setattr(cell_counts, "PART_ROWS", 15_000)
    settings = replace(FAST_BOOSTING, max_rounds=10, max_leaves=16, input_share=0.5)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    with training_examples(discretize_features(rows), TASK) as examples:
        with boosting.open_booster(examples, settings) as booster:
            n_jobs_before = scheduler.numTotalJobs()
            booster.grow_to(settings.max_rounds)
            assert scheduler.numTotalJobs() - n_jobs_before < settings.max_rounds
        mllib_model = fit_rounds(examples, settings, settings.max_rounds)
    actual = predict_raw_scores(
        WinModel(TASK.inputs, booster.model(settings.max_rounds)), rows
    )
    np.testing.assert_allclose(
        actual, predict_raw_scores(WinModel(TASK.inputs, mllib_model), rows), atol=1e-12
    )


def test_cell_counts_are_collected_only_for_unweighted_low_cardinality_data(
    spark, monkeypatch
):
    def collect_cell_counts(n_cells, weight="1D"):
        features_expr = f"array(double(id % {n_cells})) AS {FEATURES}"
        df = spark.range(0, 100, 1, 1).selectExpr(
            features_expr, f"{weight} AS {WEIGHT}"
        )
        cell_summary = cell_counts.count_rows_per_cell(df, 100, [np.arange(100.0)])
        return cell_summary and cell_summary[1].tolist()

    assert collect_cell_counts(50) == [2] * 50
    assert collect_cell_counts(51) is None
    assert collect_cell_counts(50, weight="id / 7") is None
    monkeypatch.setattr(cell_counts, "MAX_CELLS", 49)
    assert collect_cell_counts(50) is None


def test_cache_size_and_lineage_stay_bounded_across_rounds(rows, monkeypatch):
    monkeypatch.setattr(binned_trees, "STRETCH_ROUNDS", 3)
    monkeypatch.setattr(binned_trees, "MARGIN_ROUNDS", 2)
    settings = replace(FAST_BOOSTING, max_rounds=9, max_leaves=2)
    lineage_depths = []
    with training_examples(rows, TASK) as examples:
        with boosting.open_booster(examples, settings) as booster:
            for rounds in (2, 5, 8):
                booster.grow_to(rounds)
                [cached_rdd] = booster._residuals._cached
                assert set(
                    cached_rdd.map(lambda block: len(block["drawn"])).collect()
                ) == {3}
                lineage_depths.append(cached_rdd.toDebugString().count(b"PythonRDD["))
        mllib_model = fit_rounds(examples, settings, rounds)
    assert len(set(lineage_depths)) == 1
    actual = predict_raw_scores(WinModel(TASK.inputs, booster.model(rounds)), rows)
    np.testing.assert_allclose(
        actual, predict_raw_scores(WinModel(TASK.inputs, mllib_model), rows), atol=1e-12
    )


@pytest.mark.parametrize(
    ("n_inputs", "room", "n_walked"), [(1, 10, 3), (1, 0, 5), (40, 10, 8)]
)
def test_scorer_deduplicates_rows_with_identical_bins(
    n_inputs, room, n_walked, monkeypatch
):
    scored_row_counts = []
    original_margins = binned_rows.margins

    def spy_margins(bins, tables):
        scored_row_counts.append(bins.shape[1])
        return original_margins(bins, tables)

    monkeypatch.setattr(binned_rows, "margins", spy_margins)
    monkeypatch.setattr(binned_rows, "REMEMBERED_CELLS", room)
    leaf_bounds = np.array(
        [
            [[bin_index, bin_index]] + [[0, 2]] * (n_inputs - 1)
            for bin_index in range(3)
        ],
        np.uint16,
    )
    leaf_values = np.array([-1.0, 0.25, 2.0])
    score = binned_rows.scorer(
        [np.array([0.5, 1.5])] * n_inputs, [(leaf_bounds, leaf_values)]
    )
    for values in ([2, 0, 2, 2], [], [0, 1, 2, 1]):
        actual = score(
            pa.array([[value] * n_inputs for value in values], pa.list_(pa.float64()))
        )
        assert actual.to_pylist() == approx(
            (1 / (1 + np.exp(-2 * leaf_values[values]))).tolist()
        )
    assert sum(scored_row_counts) == n_walked
