import json
import os

import pytest

from fairline.operators.payloads import (
    extract_live_quotes,
    prices_by_position,
    filter_successful_fetches,
)
from fairline.operators.quotes import (
    distinct_matchups,
    lookup_quotes,
    select_preferred_quotes,
)
from fairline.sources import landing
from tests.helpers import at, collect_sorted_tuples
from tests.odds_service import (
    make_bookmaker_entry,
    make_game,
    make_payload,
    make_quoted_game,
)

PRICE_COLUMNS = ("book_pos", "home_odds", "away_odds")
EDGE_CASE_GAME = make_game(
    "A",
    "B",
    make_bookmaker_entry("dunlark", ("B", 3), ("A", 1.5)),
    make_bookmaker_entry("unlisted", ("A", 1.5), ("B", 3)),
    make_bookmaker_entry("fenwyx", ("A", 1.5), ("B", 3), ("Draw", 9)),
    make_bookmaker_entry("fenwyx", ("a", 1.5), ("B", 3)),
    make_bookmaker_entry("fenwyx", ("A", None), ("B", 3)),
    {"key": "fenwyx", "markets": []},
    {"key": "fenwyx"},
    None,
    make_bookmaker_entry("fenwyx", ("A", 1.6), ("B", 2.5)),
)


@pytest.fixture
def landed(frame):
    return lambda *rows: frame(landing.ODDS_PAYLOADS.schema, rows)


def test_only_valid_json_arrays_count_as_successful_fetches(landed):
    valid_json = json.dumps([make_quoted_game("A", "B")])
    # Intentionally malformed payload bodies.
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        valid_json[1:-1],
        valid_json[:-1],
        valid_json[:-9],
        valid_json + "]",
        valid_json + " x",
    ]
    malformed_bodies += [
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        valid_json + ',"more":[]',
        valid_json[:-1] + ",]",
    ]
    bodies = [valid_json, f" \n{valid_json}\n", "[]", *malformed_bodies]
    payloads_df = landed(
        *[make_payload(payload_id, body) for payload_id, body in enumerate(bodies)]
    )
    assert collect_sorted_tuples(
        filter_successful_fetches(payloads_df), "payload_id"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(extract_live_quotes(payloads_df), "payload_id") == [
        (0,),
        (1,),
    ]


def test_invalid_games_are_skipped_without_shifting_positions(landed):
    games = [
        None,
        7,
        "text",
        [],
        make_quoted_game("", "B"),
        make_quoted_game("A", None),
        make_game("A", "B"),
    ]
    games += [
        {"home_team": "A", "away_team": "B", "bookmakers": 3},
        make_quoted_game("Zevívar", "B"),
    ]
    quotes_df = extract_live_quotes(landed(make_payload(1, games)))
    assert collect_sorted_tuples(quotes_df, "game_pos", "home_team", "home_odds") == [
        (8, "Zevívar", 2.0)
    ]


def test_pricing_by_name_requires_both_names_and_prices(landed):
    quotes_df = extract_live_quotes(landed(make_payload(1, [EDGE_CASE_GAME])))
    assert collect_sorted_tuples(quotes_df, *PRICE_COLUMNS) == [
        (0, 1.5, 3.0),
        (8, 1.6, 2.5),
    ]


def test_pricing_by_position_keeps_misspelled_and_unpriced_outcomes(landed):
    quotes_df = extract_live_quotes(
        landed(make_payload(1, [EDGE_CASE_GAME])), pricing=prices_by_position
    )
    assert collect_sorted_tuples(quotes_df, *PRICE_COLUMNS) == [
        (0, 1.5, 3.0),
        (3, 3.0, 1.5),
        (4, None, 3.0),
        (8, 1.6, 2.5),
    ]


def test_team_aliases_resolve_to_canonical_names(landed, frame):
    roster_df = frame(
        landing.TEAM_ROSTER.schema, [("A", "L"), ("B", "L"), ("C", "other")]
    )
    aliases_df = frame(landing.TEAM_ALIASES.schema, [("Ays", "A")])
    payloads_df = landed(
        make_payload(1, [make_quoted_game("Ays", "B"), make_quoted_game("A", "C")])
    )
    assert collect_sorted_tuples(
        extract_live_quotes(payloads_df, roster_df, aliases_df),
        "home_team",
        "away_team",
    ) == [("A", "B")]


def test_preferred_book_is_selected_regardless_of_price(landed):
    quote_specs = [
        ("A", 9.0, "fenwyx"),
        ("A", 2.0, "dunlark"),
        ("A", 3.0, "dunlark"),
        ("C", 4.0, "fenwyx"),
    ]
    games = [
        make_quoted_game(home_team, "B", price, book)
        for home_team, price, book in quote_specs
    ]
    quotes_df = extract_live_quotes(landed(make_payload(1, games)))
    assert collect_sorted_tuples(select_preferred_quotes(quotes_df), "home_odds") == [
        (2.0,),
        (4.0,),
    ]
    assert collect_sorted_tuples(
        select_preferred_quotes(quotes_df, ["fenwyx"]), "home_odds"
    ) == [(4.0,), (9.0,)]


def test_lookup_uses_latest_successful_payload_as_of_request_time(
    landed, frame, short_segments
):
    payloads_df = landed(
        make_payload(1, [make_quoted_game("A", "B", 1.1)], minute=10),
        make_payload(2, [make_quoted_game("A", "B", 1.2)], minute=10),
        make_payload(3, '{"message": "try later"}', minute=20),
        make_payload(4, [], minute=30),
        make_payload(5, [make_quoted_game("A", "B", 1.5)], minute=5),
    )
    request_specs = [
        (0, "A", "B"),
        (5, "A", "B"),
        (10, "A", "B"),
        (25, "A", "B"),
        (30, "A", "B"),
    ]
    request_specs += [(25, "B", "A"), (25, None, "B")]
    requests_df = frame(
        landing.MATCHUP_REQUESTS.schema,
        [
            (i, at(minutes=minute), "L", *teams)
            for i, (minute, *teams) in enumerate(request_specs)
        ],
    )
    responses_df = lookup_quotes(
        requests_df,
        filter_successful_fetches(payloads_df),
        extract_live_quotes(payloads_df),
    )
    assert collect_sorted_tuples(
        responses_df, "request_id", "payload_id", "status", "home_odds"
    ) == [
        (0, None, "no_odds", None),
        (1, 5, "ok", 1.5),
        (2, 2, "ok", 1.2),
        (3, 2, "ok", 1.2),
        (4, 4, "no_odds", None),
        (5, 2, "no_odds", None),
        (6, 2, "no_odds", None),
    ]


def test_matchups_count_distinct_payloads_and_books_per_home_away_pair(frame):
    rows = [
        (1, "A", "B", "x"),
        (1, "A", "B", "x"),
        (1, "A", "B", "y"),
        (5, "A", "B", "x"),
    ]
    quotes_df = frame(
        "league string, fetched_at timestamp, payload_id long, home_team string, "
        "away_team string, book string",
        [("L", at(minutes=row[0]), *row) for row in [*rows, (2, "B", "A", "x")]],
    )
    assert collect_sorted_tuples(distinct_matchups(quotes_df)) == [
        ("L", "A", "B", 2, 2, at(minutes=1), at(minutes=5)),
        ("L", "B", "A", 1, 1, at(minutes=2), at(minutes=2)),
    ]
