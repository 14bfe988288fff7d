from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit, nullif

from fairline.models.splits import group_holdout, stratified_folds, stratified_holdout
from tests.helpers import collect_sorted_tuples

KEYS = ["game_id", "runner"]


@pytest.fixture
def runners(frame):
    """Return HOME and AWAY rows for 301 games, with the home team winning two out of three."""
    rows = [
        (
            f"g{game:03d}",
            runner,
            int((game % 3 > 0) == (runner == "HOME")),
            game % 3 > 0,
        )
        for game in range(301)
        for runner in ("HOME", "AWAY")
    ]
    return frame("game_id string, runner string, label int, home_won boolean", rows)


def test_folds_are_balanced_shuffled_and_keep_game_rows_together(
    runners, short_segments
):
    assignments = collect_sorted_tuples(
        stratified_folds(runners, ["label"], KEYS, folds=3), "game_id", "label", "fold"
    )
    sizes = Counter((label, fold) for _, label, fold in assignments)
    assert sorted(sizes.values()) == [100, 100, 100, 100, 101, 101]
    assert len({(game, fold) for game, _, fold in assignments}) == 301
    assert all(
        70 < size < 130
        for size in Counter(fold for *_, fold in assignments[:300]).values()
    )


def test_folds_depend_on_seed_but_not_row_order_or_partitioning(runners):
    def collect_folds(df, seed):
        return collect_sorted_tuples(stratified_folds(df, ["label"], KEYS, seed=seed))

    assert collect_folds(runners, 42) == collect_folds(
        runners.orderBy(desc("game_id")).repartition(7), 42
    )
    assert collect_folds(runners, 42) != collect_folds(runners, 43)


def test_holds_out_quarter_of_each_stratum_including_null(runners, short_segments):
    home_df = runners.filter("runner = 'HOME'").withColumn(
        "label", nullif("label", lit(0))
    )
    split_counts = Counter(
        collect_sorted_tuples(
            stratified_holdout(home_df, ["label"], KEYS), "label", "split"
        )
    )
    assert split_counts == {
        (1, "holdout"): 50,
        (1, "train"): 150,
        (None, "holdout"): 25,
        (None, "train"): 76,
    }


def test_group_holdout_keeps_each_group_in_one_split(runners):
    assignments = collect_sorted_tuples(
        group_holdout(runners, ["home_won"], ["game_id"]),
        "game_id",
        "home_won",
        "split",
    )
    assert (len(assignments), len(set(assignments))) == (602, 301)
    assert Counter(
        home_won for _, home_won, split in set(assignments) if split == "holdout"
    ) == {True: 50, False: 25}
