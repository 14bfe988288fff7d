import pytest
from pytest import approx

from fairline.operators import market
from fairline.operators.games import final_results
from fairline.operators.labels import (
    build_decision_labels,
    select_decision_snapshots,
    sweep_offsets,
)
from fairline.operators.prices import with_best_price_as_of, with_best_price_ever
from fairline.sources import landing, tables
from tests.helpers import (
    START_TIME,
    START_TIMES_SCHEMA,
    TICKS_SCHEMA,
    at,
    collect_by_key,
    collect_sorted_tuples,
)


def make_quote_ticks(game_id, home_price, away_price, minutes_before=60, book="b"):
    timestamp = at(minutes=-minutes_before)
    return [
        ("L", game_id, timestamp, book, "HOME", home_price),
        ("L", game_id, timestamp, book, "AWAY", away_price),
    ]


@pytest.fixture
def snapshots(frame):
    def build_snapshots(ticks):
        schedule_df = frame(
            START_TIMES_SCHEMA,
            [("L", game, START_TIME) for game in {tick[1] for tick in ticks}],
        )
        return market.compute_snapshot_features(frame(TICKS_SCHEMA, ticks), schedule_df)

    return build_snapshots


@pytest.fixture
def results(frame):
    return lambda *reports: final_results(frame(landing.GAME_RESULTS.schema, reports))


def test_market_features_match_hand_computed_values(snapshots):
    rows_by_runner = collect_by_key(
        snapshots(
            make_quote_ticks("g", 1.85, 2.10)
            + make_quote_ticks("g", 1.88, 2.05, book="c")
        ),
        "runner",
    )
    home_values, away_values = (
        [rows_by_runner[runner][column] for column in market.SNAPSHOT_VALUES]
        for runner in ("HOME", "AWAY")
    )
    assert home_values == approx(
        [0.536227717, 0.526629684, 0.018225394, 0.112510999, 60], abs=1e-9
    )
    assert away_values == approx(
        [0.481997677, 0.473370316, 0.018225394, 0.112510999, 60], abs=1e-9
    )


def test_drops_invalid_markets_but_keeps_negative_vig(snapshots):
    ticks = make_quote_ticks("arbitrage", 2.2, 2.2) + make_quote_ticks(
        "vig of 0.3", 1.25, 2.0
    )
    ticks += make_quote_ticks("one-sided", 2.0, 0.0) + make_quote_ticks(
        "below evens", 0.95, 20.0
    )
    expected = [("arbitrage", "AWAY"), ("arbitrage", "HOME"), ("below evens", "AWAY")]
    assert collect_sorted_tuples(snapshots(ticks), "game_id", "runner") == expected


def test_postponed_game_uses_latest_start_time(frame):
    start_times = [
        ("L", "g", START_TIME),
        ("L", "g", at(seconds=90)),
        ("L", "g", None),
        ("L", "h", None),
    ]
    ticks_df = frame(
        TICKS_SCHEMA, make_quote_ticks("g", 2.0, 2.0) + make_quote_ticks("h", 2.0, 2.0)
    )
    features_df = market.compute_snapshot_features(
        ticks_df, frame(START_TIMES_SCHEMA, start_times)
    )
    assert set(collect_sorted_tuples(features_df, "game_id", "mins_to_start")) == {
        ("g", 61.5)
    }


def test_consensus_averages_probabilities_and_keeps_one_sided_markets(frame):
    rows = [
        ("L", "g", None, None, "HOME", 2.0),
        ("L", "g", START_TIME, "b", "HOME", 4.0),
    ]
    ticks_df = frame(
        TICKS_SCHEMA,
        [
            *rows,
            ("L", "g", START_TIME, "b", "AWAY", 0.0),
            *make_quote_ticks(None, 2.0, 2.0),
        ],
    )
    assert collect_sorted_tuples(market.market_consensus(ticks_df)) == [
        ("L", "g", "HOME", 2, 0.375, 4.0)
    ]
    assert market.fair_lines(ticks_df).count() == 0


def test_away_row_inverts_margin_and_label_for_unambiguous_games(frame):
    def make_history_row(game_id, margin, era="modern"):
        return {"era": era, "game_id": game_id, "margin": margin}

    games = [
        make_history_row("won", 7.0),
        make_history_row("won", 7.0),
        make_history_row("tied", 0.0),
        make_history_row("old", 1.0, "legacy"),
    ]
    games += [
        make_history_row("disputed", 1.0),
        make_history_row("disputed", None),
        make_history_row("unplayed", None),
    ]
    ticks = [
        tick
        for game_id in {game["game_id"] for game in games}
        for tick in make_quote_ticks(game_id, 1.9, 1.9)
    ]
    features_df = market.pregame_features(
        frame(TICKS_SCHEMA, ticks), frame(tables.HISTORY.schema, games)
    )
    assert collect_sorted_tuples(
        features_df, "game_id", "runner", "margin", "label"
    ) == [
        ("tied", "AWAY", 0.0, 1),
        ("tied", "HOME", 0.0, 0),
        ("won", "AWAY", -7.0, 0),
        ("won", "HOME", 7.0, 1),
    ]


def test_decision_snapshot_is_latest_by_cutoff_or_falls_back_to_earliest(snapshots):
    minutes_by_game = {
        "a": (90, 45, 10),
        "b": (31, 30, 29),
        "c": (20, 0, -3),
        "d": (-2, -9),
    }
    ticks = [
        t
        for game, minutes in minutes_by_game.items()
        for m in minutes
        for t in make_quote_ticks(game, 2.0, 2.0, m)
    ]
    home_df = snapshots(ticks).filter("runner = 'HOME'")

    def collect_decisions(offset):
        rows = collect_sorted_tuples(
            select_decision_snapshots(home_df, offset),
            "game_id",
            "mins_to_start",
            "source",
        )
        return [row[1:] for row in rows]

    assert collect_decisions(30) == [
        (45, "primary"),
        (30, "primary"),
        (20, "fallback"),
        (-2, "fallback"),
    ]
    assert collect_decisions(0) == [
        (10, "primary"),
        (29, "primary"),
        (0, "primary"),
        (-2, "fallback"),
    ]


def test_labels_use_latest_result_as_reported(snapshots, results):
    games = ("corrected", "draw", "tie", "voided", "unreported")
    results_df = results(
        (1, "L", "corrected", 1, 2, None),
        (2, "L", "corrected", 3, 2, ""),
        (3, "L", "draw", 3, 2, "DRAW"),
        (4, "L", "tie", 2, 2, None),
        (5, "L", "voided", 3, 2, "HOME"),
        (6, "L", "voided", None, 2, None),
        (7, "other league", "unreported", 3, 2, None),
    )
    features_df = snapshots(
        [tick for game in games for tick in make_quote_ticks(game, 2.0, 2.0)]
    )
    labels = collect_sorted_tuples(
        build_decision_labels(features_df, results_df), "game_id", "runner", "y"
    )
    assert [y for _, _, y in labels] == [0, 1, 0, 0, 1, 0, None, None]
    assert collect_sorted_tuples(sweep_offsets(features_df, results_df, [60, 61])) == [
        ("L", 60, 8, 8, 60.0, 0.25),
        ("L", 61, 8, 0, None, None),
    ]


def test_best_price_as_of_ignores_superseded_and_future_quotes(frame):
    labels_df = frame(
        "league string, game_id string, runner string, decision_ts timestamp",
        [("L", "g", "HOME", START_TIME), ("L", "g", "AWAY", START_TIME)],
    )
    quotes = [
        ("a", -900, 5.0),
        ("a", -800, 2.1),
        ("a", 1, 6.0),
        ("b", 0, 2.1),
        ("c", 0, 9.0),
    ]
    ticks_df = frame(
        TICKS_SCHEMA,
        [("L", "g", at(minutes=m), book, "HOME", p) for book, m, p in quotes],
    )
    as_of_df = with_best_price_as_of(labels_df, ticks_df, ["a", "b"])
    assert collect_sorted_tuples(
        as_of_df, "runner", "price_best", "best_book", "quoted_at"
    ) == [
        ("AWAY", None, None, None),
        ("HOME", 2.1, "a", at(minutes=-800)),
    ]
    assert collect_sorted_tuples(
        with_best_price_ever(labels_df, ticks_df, ["a", "b"]), "price_best"
    ) == [(None,), (6.0,)]
