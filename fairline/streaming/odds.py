"""Streaming jobs that maintain the quote history, current quotes and value board from live odds."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fairline import defaults
from fairline.concurrency import run_concurrently
from fairline.desk import Desk
from fairline.operators.payloads import extract_live_quotes, filter_successful_fetches
from fairline.operators.quotes import (
    FETCH_KEY,
    get_latest_fetches,
    select_preferred_quotes,
)
from fairline.operators.team_stats import ALL_STATS, with_differentials
from fairline.operators.value import Scorer, baseline_scorer, rank_home_bets
from fairline.sources import tables
from fairline.sources.scratch import materialize
from fairline.streaming.runner import checkpointed, for_each_batch


def stream_quote_history(
    desk: Desk,
    payloads: DataFrame,
    roster: DataFrame,
    aliases: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each payload's quotes to the history table exactly once, including late arrivals."""
    table = tables.QUOTE_HISTORY
    desk.warehouse.create(table)
    writer = checkpointed(
        desk, table.name, extract_live_quotes(payloads, roster, aliases), every
    )
    return writer.start(
        desk.warehouse.path(table), format="parquet", partitionBy=table.partitions
    )


def stream_current_quotes(
    desk: Desk,
    payloads: DataFrame,
    roster: DataFrame,
    aliases: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table with only the quotes from each league's latest successful fetch."""

    def extract_quotes(payload_df: DataFrame, league: str) -> DataFrame:
        return extract_live_quotes(payload_df, roster, aliases)

    return _stream_latest_payload(
        desk, tables.CURRENT_QUOTES, payloads, extract_quotes, every
    )


def stream_value_board(
    desk: Desk,
    payloads: DataFrame,
    teams: DataFrame,
    roster: DataFrame,
    aliases: DataFrame,
    scorers: Mapping[str, Scorer] | None = None,
    every: str | None = defaults.BOARD_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the top-ranked home bets from each league's latest successful fetch.

    ``scorers`` maps a league to a saved model's scorer, which overrides the baseline probability.
    """
    stats = [stat for stat in ALL_STATS if stat in teams.columns]

    def build_board(payload_df: DataFrame, league: str) -> DataFrame:
        matchups = select_preferred_quotes(
            extract_live_quotes(payload_df, roster, aliases)
        )
        scorer = (scorers or {}).get(league, baseline_scorer)
        return rank_home_bets(
            scorer(with_differentials(matchups, teams, stats))
        ).filter("on_board")

    return _stream_latest_payload(
        desk, tables.CURRENT_BOARD, payloads, build_board, every
    )


def _stream_latest_payload(
    desk: Desk,
    table: tables.Table,
    payloads: DataFrame,
    transform: Callable[[DataFrame, str], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Overwrite a league's rows with ``transform(payload_df, league)`` when a newer payload lands.

    The current payload is tracked in a separate state table, since the transform may return no
    rows. The state is written last, so an interrupted batch is simply reprocessed.
    """
    warehouse = desk.warehouse
    state_table = tables.get_payload_state_table(table)
    warehouse.create(table)
    warehouse.create(state_table)

    def publish(latest_df: DataFrame, league: str) -> None:
        payload_df = latest_df.filter(col("league") == league)
        warehouse.replace(table, transform(payload_df, league), league)
        warehouse.replace(state_table, payload_df, league)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_df = filter_successful_fetches(batch_df).select(
            *FETCH_KEY, lit(True).alias("is_new")
        )
        state_df = warehouse.read(state_table).withColumn("is_new", lit(False))
        updates_df = get_latest_fetches(new_df.unionByName(state_df)).filter("is_new")
        # Safe to collect: there is at most one payload ID per league.
        latest_ids = dict(updates_df.select("league", "payload_id").collect())
        if latest_ids:
            latest_df = materialize(
                batch_df.filter(col("payload_id").isin(list(latest_ids.values())))
            )
            run_concurrently(
                desk.spark,
                [partial(publish, latest_df, league) for league in latest_ids],
            )

    return for_each_batch(desk, table.name, payloads, every, process_batch)
