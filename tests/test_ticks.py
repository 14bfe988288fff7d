from datetime import date, datetime, timezone

import pytest

from fairline.operators.ticks import (
    best_american_odds,
    clean_ticks,
    count_rejects,
    filter_books,
    price_from_margin,
    usable_ticks,
)
from fairline.sources.landing import VENDOR_ODDS
from tests.helpers import NAN, START_TIME, collect_sorted_tuples

AMERICAN_ODDS_HEADER = "ts_utc,game_id,book,runner,price_american"
ALL_COLUMNS_HEADER = "game_id,ts_utc,market,book,runner,price_american,price_decimal"
VALID_RECORD = {
    "league": "L",
    "file_name": "odds.csv",
    "file_header": "ts_utc,game_id,book,runner,price_decimal",
    "game_id": "g",
    "ts_utc": "2024-03-01 23:00:00Z",
    "book": "b",
    "runner": "HOME",
    "price_decimal": 2.0,
}


@pytest.fixture
def lines(frame):
    return lambda *overrides: frame(
        VENDOR_ODDS.schema, [VALID_RECORD | override for override in overrides]
    )


def test_file_header_determines_price_and_market_source(lines):
    full_record = {
        "file_header": ALL_COLUMNS_HEADER,
        "market": "moneyline",
        "price_american": 150.0,
    }
    ticks_df = clean_ticks(
        lines(
            {
                "game_id": "derived",
                "file_header": AMERICAN_ODDS_HEADER,
                "price_american": -200.0,
            },
            full_record | {"game_id": "given"},
            full_record | {"game_id": "left empty", "price_decimal": None},
            full_record | {"game_id": "no market", "market": None},
            full_record | {"game_id": "other case", "market": "Moneyline"},
        )
    )
    expected = [("derived", 1.5), ("given", 2.0), ("left empty", None)]
    assert collect_sorted_tuples(ticks_df, "game_id", "price_decimal") == expected


def test_deduplication_keeps_highest_price_without_trimming_whitespace(lines):
    ticks_df = clean_ticks(
        lines(
            {"book": "ÖVRE", "runner": "home"},
            {
                "book": "övre",
                "ts_utc": "2024-03-01T18:00:00-05:00",
                "price_decimal": 2.1,
            },
            {"book": "övre", "price_decimal": NAN},
            {"book": "övre "},
            {"runner": " HOME"},
            {"runner": "DRAW"},
            {"book": "", "ts_utc": "pending", "price_decimal": 0.0},
            {"book": None, "ts_utc": None, "price_decimal": -1.0},
        )
    )
    assert collect_sorted_tuples(ticks_df, "book", "ts_utc", "price_decimal") == [
        (None, None, 0.0),
        ("övre", START_TIME, 2.1),
        ("övre ", START_TIME, 2.0),
    ]
    assert usable_ticks(ticks_df).count() == 2
    assert collect_sorted_tuples(filter_books(ticks_df, ["övre"]), "book") == [
        ("övre",)
    ]


def test_count_rejects_assigns_first_matching_verdict_per_row(lines):
    counts_df = count_rejects(
        lines(
            {"file_header": ALL_COLUMNS_HEADER, "runner": None},
            {"runner": None, "game_id": None},
            {"game_id": "", "book": None},
            {"book": "", "ts_utc": None},
            {"ts_utc": "n/a", "price_decimal": NAN},
            {"price_decimal": NAN},
            {},
            {},
        )
    )
    reject_reasons = (
        "bad_price",
        "bad_time",
        "no_book",
        "no_game",
        "other_market",
        "other_runner",
    )
    expected = [
        *[(verdict, 1, 0.125) for verdict in reject_reasons],
        ("usable", 2, 0.25),
    ]
    assert collect_sorted_tuples(counts_df, "verdict", "n_rows", "share") == expected


def test_best_american_odds_ignores_zero_and_nan_but_allows_invalid_timestamps(lines):
    quotes = [{"price_american": odds} for odds in (-150.0, 0.0, NAN)]
    quotes.append({"price_american": -120.0, "ts_utc": None})
    best_odds_df = best_american_odds(
        lines(*[quote | {"file_header": AMERICAN_ODDS_HEADER} for quote in quotes])
    )
    assert collect_sorted_tuples(best_odds_df) == [("L", "g", "HOME", -120.0)]


def test_price_from_margin_returns_vig_free_prices_at_midnight(frame):
    games_df = frame(
        "game_id string, game_date date, margin double, home_team_id bigint, away_team_id bigint",
        [
            ("even", date(2024, 3, 1), 0.0, 1, 2),
            ("rout", None, 900.0, 1, 2),
            ("unknown",),
        ],
    )
    midnight = datetime(2024, 3, 1, tzinfo=timezone.utc)
    assert collect_sorted_tuples(
        price_from_margin(games_df), "game_id", "runner", "ts_utc", "price_decimal"
    ) == [
        ("even", "AWAY", midnight, 2.0),
        ("even", "HOME", midnight, 2.0),
        ("rout", "AWAY", None, None),
        ("rout", "HOME", None, 1.0),
        ("unknown", "AWAY", None, None),
        ("unknown", "HOME", None, None),
    ]
