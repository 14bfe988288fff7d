"""Streaming job that ingests odds files from the vendor folders."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from fairline.concurrency import run_concurrently
from fairline.desk import Desk
from fairline.plans.deliveries import upsert_ticks
from fairline.plans.intake import receive_files
from fairline.sources import tables, vendor
from fairline.streaming.runner import for_each_batch

# Captures the league: the parent folder of the odds file, or of its folder of part files.
_LEAGUE_PATH_PATTERN = r"([^/]+)/odds[^/]*\.csv(?:/[^/]+)?\z"


def stream_ticks(
    desk: Desk, every: str | None = None, max_files: int = vendor.MAX_FILES_PER_BATCH
) -> StreamingQuery:
    """Upsert ticks from each new odds file in any league's folder, including late arrivals."""
    desk.warehouse.create(tables.TICKS)
    source_df = vendor.landing_files(
        desk.spark, f"{desk.vendors}/*", [vendor.ODDS], max_files
    )
    files_df = source_df.select(
        regexp_extract("path", _LEAGUE_PATH_PATTERN, 1).alias("league"), "path"
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        paths_by_league: dict[str, list[str]] = {}
        for league, path in batch_df.collect():
            paths_by_league.setdefault(league, []).append(path)
        ingest_tasks = [
            partial(receive_files, desk, league, vendor.ODDS, paths, batch_id)
            for league, paths in paths_by_league.items()
        ]
        odds_dfs = [
            df for df in run_concurrently(desk.spark, ingest_tasks) if df is not None
        ]
        if odds_dfs:
            upsert_ticks(desk, reduce(DataFrame.unionByName, odds_dfs))

    return for_each_batch(desk, tables.TICKS.name, files_df, every, process_batch)
