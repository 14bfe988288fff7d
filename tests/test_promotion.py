from datetime import date, timedelta

import pytest

from fairline.models import boosting, store
from fairline.models.boosting import BoostingParams
from fairline.plans.promotion import retrain_and_promote, with_periods
from fairline.sources import tables
from tests.helpers import collect_records, collect_sorted_tuples

STUMPS = BoostingParams(max_rounds=2, learning_rate=0.3, max_leaves=2, patience=1)


@pytest.fixture
def store_games(desk, frame):
    """Return a function that writes one game per (date, probability, label) tuple."""

    def write_games(games):
        rows = [
            {
                "game_id": f"g{n:03d}",
                "era": "modern",
                "game_date": game_date,
                "margin": 1.0,
                "label": y,
            }
            | {
                "runner": "HOME",
                "imp_prob_mean": p,
                "vig_spread": 0.0,
                "home_away_ratio": 0.0,
            }
            for n, (game_date, p, y) in enumerate(games)
        ]
        target_tables = (tables.PREGAME_FEATURES, tables.HISTORY)
        return [
            desk.warehouse.replace(table, frame(table.schema, rows), "L")
            for table in target_tables
        ]

    return write_games


def test_periods_are_game_date_quintiles_with_nulls_first(store_games):
    game_dates = [date(2024, 1, day) if day else None for day in (9, 3, 3, 0, 5, 1, 7)]
    periods_df = with_periods(
        *store_games([(game_date, 0.5, 1) for game_date in game_dates])
    )
    assert [
        period for _, period in collect_sorted_tuples(periods_df, "game_id", "period")
    ] == [5, 3, 3, 1, 4, 2, 5]


def test_challenger_is_promoted_only_when_strictly_better(desk, store_games):
    # Prices are uncorrelated with labels in the first 40% of games and predict them perfectly after.
    game_dates = [date(2020, 1, 1) + timedelta(n) for n in range(100)]
    store_games(zip(game_dates, [0.3, 0.7] * 50, [0, 0, 1, 1] * 10 + [0, 1] * 30))
    for expected_live_model in ("challenger", "incumbent"):
        trial_df = retrain_and_promote(desk, "L", STUMPS)
        assert (
            collect_sorted_tuples(trial_df.filter("is_live"), "model")
            == [(expected_live_model,)] * 20
        )
        assert desk.models.current_folder("L", store.MARKET).endswith("000002")
    first_trial, second_trial = collect_records(
        desk.warehouse.read(tables.PROMOTIONS).orderBy("trial_no")
    )
    assert (
        first_trial["promoted"],
        second_trial["promoted"],
        first_trial["patience"],
    ) == (True, False, 1)
    assert (
        first_trial["incumbent_loss"]
        > first_trial["challenger_loss"]
        == second_trial["incumbent_loss"]
    )
    assert first_trial["incumbent_path"].endswith("market/000001")
    assert second_trial["challenger_path"].endswith("market_challenger/000002")


def test_retraining_raises_on_missing_tables_and_is_noop_with_too_few_games(
    desk, store_games
):
    with pytest.raises(FileNotFoundError):
        retrain_and_promote(desk, "L")
    store_games([(None, 0.5, 1)] * 4)
    assert retrain_and_promote(desk, "L").isEmpty() and not desk.models.has(
        "L", store.MARKET
    )


def test_retraining_computes_per_round_losses_only_on_early_stopping_periods(
    desk, store_games, monkeypatch
):
    row_counts = []
    original_log_loss_by_round = boosting.log_loss_by_round

    def spy_log_loss_by_round(model, examples_df, *args):
        row_counts.append(examples_df.count())
        return original_log_loss_by_round(model, examples_df, *args)

    monkeypatch.setattr(boosting, "log_loss_by_round", spy_log_loss_by_round)
    store_games([(None, 0.3, 0), (None, 0.7, 1)] * 10)
    retrain_and_promote(desk, "L", STUMPS)
    assert row_counts == [4, 4]
