"""Incrementally refresh a league with late-arriving odds, rescheduled games and corrected results.

Only unprocessed files are read, and only the games they reference are recomputed. The resulting
tables match those of a full load of all the files.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from fairline import defaults
from fairline.concurrency import run_concurrently
from fairline.desk import Desk
from fairline.operators.backtest import Staking
from fairline.operators.games import final_results
from fairline.operators.keyed import GAME_KEY, union_by_name
from fairline.operators.labels import build_decision_labels
from fairline.operators.market import compute_snapshot_features
from fairline.operators.prices import with_best_price_as_of
from fairline.plans import backtest, intake
from fairline.plans.deliveries import upsert_ticks
from fairline.sources import files, tables, vendor
from fairline.sources.scratch import materialize, scratch_scope
from fairline.streaming.runner import for_each_batch


@scratch_scope()
def refresh_league(
    desk: Desk,
    league: str,
    offset_min: float = defaults.DECISION_OFFSET_MIN,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
    staking: Staking = Staking(),
    after_stage: Callable[[str], None] = lambda name: None,
) -> DataFrame:
    """Process the league's new odds, schedule and results files, and return its signals.

    The signals come from backtesting the no-vig consensus. Correcting an old game changes every
    later bankroll, so the signals and report are fully rebuilt from two stored rows per game.
    Changing ``offset_min`` or ``books`` between runs recomputes all games.

    An interrupted refresh is safe to rerun, and no table is written if nothing has changed.
    ``after_stage`` is called with the name of each stage as it completes.
    """
    warehouse = desk.warehouse
    progress = _Progress(desk, league)
    warehouse.create(tables.PRICED_LABELS, league)
    rebuild = partial(_rebuild_games, desk, league, offset_min, books)
    label_settings = {
        "offset_min": offset_min,
        "books": None if books is None else sorted(books),
    }
    if progress.get("labelling") != label_settings:
        progress.set(labelling=None, staking=None)
        if warehouse.has(tables.SCHEDULE, league):
            rebuild(warehouse.read(tables.SCHEDULE, league))
        progress.set(labelling=label_settings)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        progress.set(staking=None)
        paths = [path for (path,) in batch.collect()]
        merge_tasks = [
            partial(_merge_files, desk, league, kind, paths, batch_id)
            for kind in _MERGES
        ]
        affected_games = [
            games
            for games in run_concurrently(desk.spark, merge_tasks)
            if games is not None
        ]
        after_stage("deliveries")
        if affected_games:
            rebuild(union_by_name(affected_games))
            after_stage("labels")

    [folder] = files.escape_globs([desk.vendor_folder(league)])
    file_stream = vendor.landing_files(desk.spark, folder, _MERGES)
    for_each_batch(
        desk, f"refresh/{league}", file_stream, None, process_batch
    ).awaitTermination()

    if progress.get("staking") != asdict(staking):
        progress.set(staking=None)
        priced_labels = warehouse.read(tables.PRICED_LABELS, league)
        backtest.store_signals(
            desk, league, priced_labels, backtest.CONSENSUS_PROBABILITY, staking
        )
        backtest.report_backtest(desk, league, staking)
        progress.set(staking=asdict(staking))
        after_stage("backtest")
    return warehouse.read(tables.SIGNALS, league)


class _Progress:
    """Checkpoint of the settings used to build a league's labels and signals; None means stale."""

    def __init__(self, desk: Desk, league: str):
        self._spark = desk.spark
        self._path = f"{desk.warehouse.root}/_refresh/{league}.json"
        settings_json = files.exists(self._spark, self._path) and files.read_first_line(
            self._spark, self._path
        )
        self._settings = json.loads(settings_json or "{}")

    def get(self, name: str) -> dict | None:
        return self._settings.get(name)

    def set(self, **settings: dict | None) -> None:
        self._settings |= settings
        files.write_line(self._spark, self._path, json.dumps(self._settings))


def _upsert_schedule(desk: Desk, schedule: DataFrame, league: str) -> DataFrame:
    """Insert schedule rows that are not stored yet. A rescheduled game keeps its old row too."""
    table = tables.SCHEDULE
    incoming = materialize(schedule.select(*table.columns))
    existing = desk.warehouse.read_near(table, incoming, league)
    new_rows = materialize(incoming.exceptAll(existing))
    desk.warehouse.upsert(table, new_rows, GAME_KEY, merge=lambda df: df, league=league)
    return incoming


def _upsert_results(desk: Desk, reports: DataFrame, league: str) -> DataFrame:
    incoming = materialize(final_results(reports))
    desk.warehouse.upsert(
        tables.RESULTS, incoming, GAME_KEY, final_results, league=league
    )
    return incoming


# These merges are idempotent, so a batch can safely be replayed.
_MERGES = {
    vendor.ODDS: upsert_ticks,
    vendor.SCHEDULE: _upsert_schedule,
    vendor.RESULTS: _upsert_results,
}


def _merge_files(
    desk: Desk, league: str, kind: vendor.VendorFiles, paths: list[str], batch_id: str
) -> DataFrame | None:
    """Merge the files that match ``kind`` and return the affected game keys."""
    records = intake.receive_files(
        desk, league, kind, list(filter(kind.covers, paths)), batch_id
    )
    return (
        None
        if records is None
        else _MERGES[kind](desk, records, league).select(*GAME_KEY)
    )


def _rebuild_games(
    desk: Desk,
    league: str,
    offset_min: float,
    books: Sequence[str] | None,
    named: DataFrame,
) -> None:
    """Recompute snapshots, labels and prices for the games in ``named``.

    Stale rows are deleted, which may leave a game with no rows in these tables.
    """
    warehouse = desk.warehouse
    game_keys = materialize(named.select(*GAME_KEY).dropna().distinct())
    input_tables = (tables.TICKS, tables.SCHEDULE, tables.RESULTS)
    ticks, schedule, results = (
        warehouse.read_keys(table, game_keys, league) for table in input_tables
    )
    snapshots = materialize(compute_snapshot_features(ticks, schedule))
    labels = materialize(build_decision_labels(snapshots, results, offset_min))
    # The join with the labels already filters the ticks to these games, so skip the extra shuffle.
    candidate_ticks = warehouse.read_near(tables.TICKS, game_keys, league)
    updates = {
        tables.SNAPSHOT_FEATURES: snapshots,
        tables.LABELS: labels,
        tables.PRICED_LABELS: materialize(
            with_best_price_as_of(labels, candidate_ticks, books)
        ),
    }
    upsert = partial(warehouse.upsert, keys=GAME_KEY, league=league, outdated=game_keys)
    run_concurrently(
        desk.spark, [partial(upsert, table, df) for table, df in updates.items()]
    )
