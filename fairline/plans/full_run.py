"""End-to-end batch pipeline from a league's vendor files to its backtest report."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairline import defaults
from fairline.desk import Desk
from fairline.operators.backtest import Staking
from fairline.plans import backtest, features, ingest, training
from fairline.sources import files, tables
from fairline.sources.reports import read_reports

log = logging.getLogger(__name__)

COUNTED_TABLES = {
    "n_ticks": tables.TICKS,
    "n_history": tables.HISTORY,
    "n_features": tables.PREGAME_FEATURES,
    "n_labels": tables.LABELS,
    "n_signals": tables.SIGNALS,
}


def run_league(
    desk: Desk,
    league: str,
    run_id: str,
    offset_min: float = defaults.DECISION_OFFSET_MIN,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
    staking: Staking = Staking(),
    after_stage: Callable[[str], None] = lambda name: None,
) -> DataFrame:
    """Ingest, build features, label, train and backtest; return one row of counts and results.

    The run aborts on the first stage failure. Rerunning with the same ``run_id`` resumes from
    the first stage that has not completed with the current settings. ``after_stage`` is called
    with the name of each stage as it completes.
    """
    stages = {
        "ingest": partial(ingest.ingest_league),
        "history": partial(ingest.build_history),
        "pregame_features": partial(features.build_pregame_features),
        "snapshot_features": partial(features.build_snapshot_features),
        "labels": partial(features.build_labels, offset_min=offset_min),
        "train": partial(training.train_market_model),
        "backtest": partial(backtest.backtest_model, books=books, staking=staking),
    }
    progress_path = f"{desk.warehouse.root}/_runs/{league}/{run_id}.json"
    previously_completed = _read_progress(desk, progress_path)
    completed = []
    for name, stage in stages.items():
        completed.append(f"{name} {stage.keywords}")
        if completed == previously_completed[: len(completed)]:
            log.info("%s run %s: %s is already done", league, run_id, name)
            continue
        files.write_line(desk.spark, progress_path, json.dumps(completed[:-1]))
        stage(desk, league)
        files.write_line(desk.spark, progress_path, json.dumps(completed))
        after_stage(name)
    return summarize_run(desk, league)


def summarize_run(desk: Desk, league: str) -> DataFrame:
    """Return the league's backtest report with the row counts of its upstream tables."""
    report = read_reports(desk.spark, desk.reports).filter(col("league") == league)
    counts = [
        lit(desk.warehouse.read(table, league).count()).cast("long").alias(name)
        for name, table in COUNTED_TABLES.items()
    ]
    return report.select(
        "league", *counts, "start_bankroll", "n_bets", "avg_ev", "final_bankroll", "roi"
    )


def _read_progress(desk: Desk, path: str) -> list[str]:
    progress_json = files.exists(desk.spark, path) and files.read_first_line(
        desk.spark, path
    )
    return json.loads(progress_json) if progress_json else []
