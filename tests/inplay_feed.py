"""A synthetic in-play feed with data quality issues, and pure-Python reference implementations."""

import math
import random
from collections import defaultdict
from statistics import mean, stdev

from pytest import approx

from tests.helpers import NAN, at


def generate_dirty_feed(n_ticks: int = 700) -> list[tuple]:
    """Generate (tick_seq, ts, game_id, market_id, runner, odds) rows in arrival order."""
    rng = random.Random(4)
    elapsed_seconds = defaultdict(int)
    ticks = []
    for index in range(n_ticks):
        series_key = (
            rng.choice(["hot", "hot", "hot", "b", f"g{index % 40}"]),
            rng.choice("HA"),
        )
        elapsed_seconds[series_key] += rng.choices(
            [0, 3, 120, 121, 200], [8, 86, 3, 1, 2]
        )[0]
        lateness = rng.choices([0, 5, 100], [92, 4, 4])[0]
        odds = rng.choices(
            [round(rng.uniform(1.1, 4), 2), None, NAN, 0.0], [97, 1, 1, 1]
        )[0]
        event_time = at(seconds=elapsed_seconds[series_key] - lateness)
        ticks.append((index * 3, event_time, series_key[0], "ML", series_key[1], odds))
    return ticks


def sessionize_ticks(
    ticks: list[tuple], idle_seconds: float = math.inf
) -> list[list[tuple]]:
    """Sort each series by event time and split it into sessions at gaps over idle_seconds."""
    sessions, open_sessions = [], {}
    for tick in sorted(ticks, key=lambda tick: (tick[1], tick[0])):
        session = open_sessions.get((tick[2], tick[4]))
        if not session or (tick[1] - session[-1][1]).total_seconds() > idle_seconds:
            session = open_sessions[tick[2], tick[4]] = []
            sessions.append(session)
        session.append(tick)
    return sessions


def filter_in_order_ticks(ticks: list[tuple]) -> list[tuple]:
    """Drop ticks that arrive out of order within their series, by timestamp or sequence number."""
    accepted, latest_by_series = [], {}
    for tick in ticks:
        previous = latest_by_series.get((tick[2], tick[4]), tick)
        if tick[0] >= previous[0] and tick[1] >= previous[1]:
            latest_by_series[tick[2], tick[4]] = tick
            accepted.append(tick)
    return accepted


def assert_ticks_match_expected(
    actual: list[dict], ticks: list, accepted: list, history_game_ids: set
) -> None:
    """Assert that every tick appears once, with the expected status, features and signal."""
    features = expected_features(accepted, idle_seconds=120)
    assert sorted(row["tick_seq"] for row in actual) == sorted(
        tick[0] for tick in ticks
    )
    for row in actual:
        expected = features.get(row["tick_seq"], [None] * 7)
        if row["tick_seq"] not in features:
            assert row["status"] == "quarantined"
        elif row["game_id"] in history_game_ids:
            assert row["status"] == "history"
        else:
            assert row["status"] == (
                "unscorable" if None in expected or expected[0] <= 1 else "scored"
            )
        actual_features = [row["odds"], row["odds_ma_20"], row["odds_vol_10"]]
        assert actual_features == approx([expected[0], *expected[5:]], abs=1e-9)
        if row["status"] == "scored":
            assert row["ev"] == approx(row["p_hat"] * row["odds"] - 1)
            assert row["is_signal"] == (row["ev"] >= 0.01)
        else:
            assert row["p_hat"] is row["ev"] is row["is_signal"] is None


def expected_features(
    ticks: list[tuple], idle_seconds: float = math.inf
) -> dict[int, list]:
    """Compute the seven numeric features of each tick, keyed by tick_seq."""
    features = {}
    for session in sessionize_ticks(ticks, idle_seconds):
        prices, changes = [], []
        for tick_seq, *_, odds in session:
            prices.append(None if odds is None or math.isnan(odds) else odds)
            changes.append(
                prices[-1] - prices[-2] if _has_full_window(prices, 2) else 0.0
            )
            features[tick_seq] = [
                prices[-1],
                changes[-1],
                1 / prices[-1] if prices[-1] else None,
                *[
                    mean(prices[-size:]) if _has_full_window(prices, size) else None
                    for size in (5, 10, 20)
                ],
                stdev(changes[-10:]) if _has_full_window(changes, 10) else None,
            ]
    return features


def expected_sessions(ticks: list[tuple]) -> list[tuple]:
    sessions = []
    for session in sessionize_ticks(ticks, 120):
        prices = [tick[5] for tick in session if tick[5] is not None and tick[5] > 0]
        price_stats = (
            (prices[0], prices[-1], min(prices), max(prices)) if prices else (None,) * 4
        )
        sessions.append(
            (
                session[0][2],
                session[0][4],
                session[0][1],
                session[-1][1],
                len(session),
                *price_stats,
            )
        )
    return sorted(sessions)


SESSION_COLUMNS = (
    "game_id",
    "runner",
    "first_ts",
    "last_ts",
    "n_ticks",
    "open_odds",
    "close_odds",
    "low_odds",
    "high_odds",
)


def _has_full_window(values: list, size: int) -> bool:
    return len(values) >= size and None not in values[-size:]
