import random
from collections import defaultdict
from itertools import pairwise
from statistics import stdev

from pyspark.sql.functions import col, floor, lit, timestamp_seconds
from pytest import approx

from fairline.operators import books
from fairline.sources.scratch import materialize
from tests.helpers import (
    START_TIME,
    START_TIMES_SCHEMA,
    TICKS_SCHEMA,
    at,
    collect_by_key,
    collect_sorted_tuples,
)


def make_skewed_ticks():
    """Generate ticks skewed toward one game, with many tied prices and a book that quotes once."""
    rng = random.Random(2)
    prices = {("hot", at(minutes=-200), "once", "AWAY"): 2.15}
    for _ in range(700):
        game = rng.choice(["hot", "hot", "hot", f"g{rng.randrange(30)}"])
        timestamp = at(minutes=rng.randrange(-150, 20))
        key = (game, timestamp, rng.choice("abcdÖ"), rng.choice(["HOME", "AWAY"]))
        prices[key] = rng.choice([1.7, 1.8, 1.9, 2.0, 2.2])
    return sorted(("L", *key, price) for key, price in prices.items())


INVALID_TICKS = [
    ("L", "hot", None, "a", "HOME", 9.0),
    ("L", "hot", at(seconds=-1), None, "HOME", 9.0),
    ("L", "hot", at(seconds=-2), "a", "HOME", 0.0),
]


def test_best_price_timeline_matches_tick_replay(frame, short_segments):
    ticks = make_skewed_ticks()
    latest_prices = defaultdict(dict)
    expected = {}
    for _, game, timestamp, book, runner, price in ticks:
        latest_prices[game, runner][book] = price
        expected[game, timestamp] = [
            min(
                latest_prices[game, side].items(),
                key=lambda quote: (-quote[1], quote[0]),
                default=(None, None),
            )
            for side in ("HOME", "AWAY")
        ]
    actual = collect_by_key(
        books.best_price_timeline(frame(TICKS_SCHEMA, ticks + INVALID_TICKS)),
        "game_id",
        "ts_utc",
    )
    assert actual.keys() == expected.keys()
    for key, (home, away) in expected.items():
        row = actual[key]
        assert (row["home_book"], row["home_best"]) == home
        assert (row["away_book"], row["away_best"]) == away
        is_arbitrage = (
            None not in (*home, *away) and round(1 / home[1] + 1 / away[1] - 1, 9) < 0
        )
        assert row["is_negative_vig"] == is_arbitrage


def test_line_movement_matches_tick_replay(frame, short_segments):
    ticks = make_skewed_ticks()
    price_history = defaultdict(list)
    for _, game, timestamp, book, runner, price in ticks:
        if timestamp <= START_TIME and game != "g0":
            price_history[game, book, runner].append(price)
    schedule_df = frame(
        START_TIMES_SCHEMA, [("L", game, START_TIME) for game, _, _ in price_history]
    )
    movement_df = books.line_movement(
        frame(TICKS_SCHEMA, ticks + INVALID_TICKS), schedule_df
    )
    actual = collect_by_key(movement_df, "game_id", "book", "runner")
    assert actual.keys() == price_history.keys()
    for key, prices in price_history.items():
        deltas = [later - earlier for earlier, later in pairwise(prices)]
        assert list(actual[key].values())[4:] == approx(
            [
                len(prices),
                prices[0],
                prices[-1],
                1 / prices[-1] - 1 / prices[0],
                sum(delta != 0 for delta in deltas),
                stdev(deltas) if deltas[1:] else None,
            ]
        )


def test_book_margins_use_two_way_quotes_from_the_same_book(frame):
    quotes = [
        ("g", 0, 2.5, 2.5),
        ("g", 1, 2.0, 2.0),
        ("h", 0, 1.25, 2.0),
        ("i", 0, 2.0, None),
    ]
    ticks = [
        ("L", game, at(minutes=minute), "b", runner, price)
        for game, minute, *prices in quotes
        for runner, price in zip(("HOME", "AWAY"), prices)
    ]
    [row] = collect_sorted_tuples(books.book_margins(frame(TICKS_SCHEMA, ticks)))
    assert row == ("L", "b", START_TIME.date(), 3, 2, approx(0.1 / 3), 1, 1)


def test_approx_coverage_is_within_tolerance_and_deduplicates_games_across_years(spark):
    row_id = col("id")
    epoch_seconds = (
        1_700_000_000 + floor(row_id / 2) % 3 + (row_id >= 60_000).cast("long") * 10**7
    )
    ticks_df = spark.range(120_000).select(
        lit("L").alias("league"),
        (floor(row_id / 6) % 15_000).cast("string").alias("game_id"),
        timestamp_seconds(epoch_seconds).alias("ts_utc"),
        lit("b").alias("book"),
        lit(2.0).alias("price_decimal"),
    )
    actual = collect_sorted_tuples(
        books.approx_book_coverage(ticks_df).drop("league", "book")
    )
    assert actual == [
        (period, n_ticks, approx(n_games, rel=0.03), approx(n_ticks / 2, rel=0.03))
        for period, n_ticks, n_games in (
            ("2023", 60_000, 10_000),
            ("2024", 60_000, 10_000),
            ("all", 120_000, 15_000),
        )
    ]


def test_negative_vig_interval_ends_at_next_non_negative_timestamp(
    frame, short_segments
):
    home_prices = [1.9, *[2.1] * 40, 2.5, 2.5, *[2.2] * 40, 2.0, 1.9, 4.0]
    ticks = [
        ("L", "g", at(seconds=n), "a", "HOME", price)
        for n, price in enumerate(home_prices)
    ]
    ticks.append(("L", "g", START_TIME, "b", "AWAY", 2.0))
    timeline_df = materialize(books.best_price_timeline(frame(TICKS_SCHEMA, ticks)))
    first, second = collect_sorted_tuples(
        books.find_negative_vig_intervals(timeline_df).drop("league", "game_id")
    )
    timestamps = [at(seconds=n) for n in range(len(home_prices))]
    assert first == (
        timestamps[1],
        timestamps[82],
        timestamps[83],
        82,
        82,
        timestamps[41],
        approx(-0.1),
        "a",
        "b",
    )
    assert second == (
        timestamps[85],
        timestamps[85],
        None,
        1,
        0,
        timestamps[85],
        -0.25,
        "a",
        "b",
    )
