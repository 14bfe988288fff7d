import json
import os
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pytest import approx
from fairline.sources import landing, tables
from fairline.streaming import labels, odds, ticks
from tests import inplay_feed
from tests.helpers import START_TIME, at, collect_sorted_tuples
from tests.odds_service import make_payload, make_quoted_game

FEED = inplay_feed.generate_dirty_feed()


@pytest.fixture
def land_files(frame, tmp_path):
    """Return a function that appends rows to a feed and backdates the new files by `days_old`."""

    def append_to_feed(feed, rows, days_old=0):
        feed_dir = Path(feed.path(f"{tmp_path}/landed"))
        existing_files = set(feed_dir.glob("*.parquet"))
        frame(feed.schema, rows).coalesce(2).write.parquet(str(feed_dir), mode="append")
        for file in set(feed_dir.glob("*.parquet")) - existing_files:
            backdate_file(file, days_old)

    return append_to_feed


@pytest.fixture
def deliver(spark, land_files, tmp_path):
    """Return a function that appends rows to a feed and runs a streaming query on it to completion."""

    def append_and_process(feed, start_query, rows, days_old=0):
        land_files(feed, rows, days_old)
        start_query(feed.stream(spark, f"{tmp_path}/landed")).awaitTermination()

    return append_and_process


@pytest.fixture
def naming(frame):
    teams = [("A", "L"), ("B", "L"), ("C", "M"), ("D", "M")]
    return {
        "roster": frame(landing.TEAM_ROSTER.schema, teams),
        "aliases": frame(landing.TEAM_ALIASES.schema, [("Ays", "A")]),
    }


def backdate_file(file, days_old):
    timestamp = time.time() - days_old * 86_400
    os.utime(file, (timestamp, timestamp))


def delete_last_commit(desk):
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    [commits_dir] = Path(desk.warehouse.root).rglob("commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_payloads_are_appended_exactly_once(desk, deliver, naming):
    ingest_payloads = partial(
        deliver,
        landing.ODDS_PAYLOADS,
        partial(odds.stream_quote_history, desk, **naming),
    )
    body = [make_quoted_game("Ays", "B")]
    ingest_payloads([make_payload(1, body, minute=9), make_payload(2, "[{")])
    delete_last_commit(desk)
    ingest_payloads([make_payload(3, body, minute=1)])
    history_df = desk.warehouse.read(tables.QUOTE_HISTORY)
    assert collect_sorted_tuples(history_df, "payload_id", "league", "home_team") == [
        (1, "L", "A"),
        (3, "L", "A"),
    ]


def test_month_old_file_is_still_ingested(desk, deliver, naming):
    start_query = partial(odds.stream_quote_history, desk, **naming)
    for payload_id, days_old in ((1, 0), (2, 30)):
        deliver(
            landing.ODDS_PAYLOADS,
            start_query,
            [make_payload(payload_id, [make_quoted_game("A", "B")])],
            days_old,
        )
    assert collect_sorted_tuples(
        desk.warehouse.read(tables.QUOTE_HISTORY), "payload_id"
    ) == [(1,), (2,)]


def test_only_newer_successful_fetch_overwrites_league_quotes(desk, deliver, naming):
    def ingest_and_read_quotes(*payloads):
        deliver(
            landing.ODDS_PAYLOADS,
            partial(odds.stream_current_quotes, desk, **naming),
            payloads,
        )
        return collect_sorted_tuples(
            desk.warehouse.read(tables.CURRENT_QUOTES), "league", "payload_id"
        )

    body = [make_quoted_game("A", "B")]
    other_league_body = [make_quoted_game("C", "D")]
    expected = [("L", 2), ("M", 3)]
    assert (
        ingest_and_read_quotes(
            make_payload(1, body, 5),
            make_payload(2, body, 5),
            make_payload(3, other_league_body, 0, "M"),
        )
        == expected
    )
    assert (
        ingest_and_read_quotes(
            make_payload(4, body, 4), make_payload(5, '{"code": 429}', 6)
        )
        == expected
    )
    assert ingest_and_read_quotes(make_payload(6, [], 8)) == [("M", 3)]
    assert ingest_and_read_quotes(make_payload(7, body, 7)) == [("M", 3)]


def test_value_board_is_overwritten_per_league_and_supports_model_scoring(
    desk, deliver, naming, frame
):
    teams_df = frame(
        "league string, team_name string, row_id bigint, plus_minus double",
        [(league, team, 0, 1.0) for league, team in ("LA", "LB", "MC", "MD")],
    )
    scorers = {"M": lambda df: df.withColumn("p_hat", lit(0.75))}
    start_query = partial(
        odds.stream_value_board,
        desk,
        teams=teams_df,
        scorers=scorers,
        every=None,
        **naming,
    )
    home_and_away_games = [make_quoted_game("A", "B"), make_quoted_game("B", "A")]
    initial_payloads = [
        make_payload(1, home_and_away_games),
        make_payload(2, [make_quoted_game("C", "D")], league="M"),
    ]
    deliver(landing.ODDS_PAYLOADS, start_query, initial_payloads)
    deliver(
        landing.ODDS_PAYLOADS,
        start_query,
        [make_payload(3, home_and_away_games[1:], minute=1)],
    )
    board_df = desk.warehouse.read(tables.CURRENT_BOARD)
    expected = [("B vs A", 1, 0.5), ("C vs D", 1, 0.75)]
    assert (
        collect_sorted_tuples(board_df, "matchup", "edge_rank", "model_prob")
        == expected
    )


def test_corrected_result_updates_label_and_stale_result_is_ignored(
    desk, deliver, frame
):
    snapshots = [
        ("L", game, START_TIME, "HOME", 0.5, 0.5, 0.0, 0.0, 60.0) for game in "abc"
    ]
    desk.warehouse.replace(
        tables.SNAPSHOT_FEATURES, frame(tables.SNAPSHOT_FEATURES.schema, snapshots)
    )

    def ingest_and_read_labels(*reports):
        deliver(landing.GAME_RESULTS, partial(labels.stream_labels, desk), reports)
        return collect_sorted_tuples(
            desk.warehouse.read(tables.LABELS), "game_id", "y", "result_id"
        )

    initial_labels = ingest_and_read_labels(
        (1, "L", "a", 2, 1), (5, "L", "b", 1, 2), (6, "L", "unquoted", 1, 2)
    )
    assert initial_labels == [("a", 1, 1), ("b", 0, 5)]
    assert ingest_and_read_labels((7, "L", "a"), (4, "L", "b", 9, 2)) == [
        ("a", None, 7),
        ("b", 0, 5),
    ]


def test_labels_game_first_quoted_after_stream_starts(
    desk, land_files, frame, tmp_path
):
    def write_snapshots(games):
        rows = [
            ("L", game, START_TIME, "HOME", 0.5, 0.5, 0.0, 0.0, 60.0) for game in games
        ]
        table = tables.SNAPSHOT_FEATURES
        desk.warehouse.replace(table, frame(table.schema, rows))

    write_snapshots("a")
    land_files(landing.GAME_RESULTS, [(1, "L", "a", 2, 1)])
    reports_df = landing.GAME_RESULTS.stream(desk.spark, f"{tmp_path}/landed")
    query = labels.stream_labels(desk, reports_df, every="0 seconds")
    try:
        query.processAllAvailable()
        write_snapshots("ab")
        land_files(landing.GAME_RESULTS, [(2, "L", "b", 1, 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        desk.warehouse.read(tables.LABELS), "game_id", "y"
    ) == [("a", 1), ("b", 0)]
