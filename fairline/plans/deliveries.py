"""Incrementally upsert new vendor odds into the ticks table, without a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairline.desk import Desk
from fairline.operators.keyed import RUNNER_KEY
from fairline.operators.market import consensus_aggregates
from fairline.operators.ticks import QUOTE_KEY, clean_ticks, dedupe_ticks
from fairline.sources import tables
from fairline.sources.scratch import materialize, scratch_scope


def upsert_ticks(
    desk: Desk, raw_odds: DataFrame, league: str | None = None
) -> DataFrame:
    """Upsert vendor odds for one or more leagues, and return the cleaned incoming ticks.

    On a key conflict the higher price is kept, so the upsert is idempotent.
    """
    incoming_ticks = materialize(clean_ticks(raw_odds))
    desk.warehouse.upsert(
        tables.TICKS, incoming_ticks, QUOTE_KEY, merge=dedupe_ticks, league=league
    )
    return incoming_ticks


@scratch_scope()
def merge_delivery(desk: Desk, raw_odds: DataFrame) -> None:
    """Upsert a delivery into the ticks table and refresh the consensus for affected runners.

    Only the tick ranges containing the affected games are re-read. A runner without a positive
    price keeps a row with ``n_ticks`` of 0 to track its ``last_landed_at``. To recover from an
    interruption, rerun with the same delivery.
    """
    incoming_ticks = upsert_ticks(desk, raw_odds).filter(col("game_id").isNotNull())
    affected_runners = materialize(incoming_ticks.select(*RUNNER_KEY).distinct())
    updated_consensus = (
        desk.warehouse.read_near(tables.TICKS, affected_runners)
        .groupBy(*RUNNER_KEY)
        .agg(*consensus_aggregates(), F.max("landed_at").alias("last_landed_at"))
        .join(affected_runners, list(RUNNER_KEY), "left_semi")
    )
    desk.warehouse.upsert(tables.CONSENSUS, materialize(updated_consensus), RUNNER_KEY)


def read_consensus(desk: Desk, league: str | None = None) -> DataFrame:
    """Read the consensus maintained by ``merge_delivery``, excluding runners without a price."""
    consensus = desk.warehouse.read(tables.CONSENSUS, league)
    return consensus.filter(col("n_ticks") > 0)
