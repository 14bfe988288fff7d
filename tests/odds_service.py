"""Builders for synthetic odds service responses used in tests."""

import json

from tests.helpers import at


def make_bookmaker_entry(bookmaker, *outcomes) -> dict:
    outcome_records = [{"name": name, "price": price} for name, price in outcomes]
    return {
        "key": bookmaker,
        "title": "ignored",
        "markets": [{"key": "h2h", "outcomes": outcome_records}],
    }


def make_game(home, away, *bookmaker_entries) -> dict:
    return {"home_team": home, "away_team": away, "bookmakers": list(bookmaker_entries)}


def make_quoted_game(home, away, home_price=2.0, bookmaker="dunlark") -> dict:
    return make_game(
        home, away, make_bookmaker_entry(bookmaker, (home, home_price), (away, 1.8))
    )


def make_payload(payload_id, body, minute=0, league="L") -> tuple:
    """Build a raw response row. List bodies are serialized as JSON; others pass through unchanged."""
    text = json.dumps(body) if isinstance(body, list) else body
    return (payload_id, league, at(minutes=minute), text)
