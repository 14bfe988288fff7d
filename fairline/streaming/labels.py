"""Streaming job that labels games as their results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fairline import defaults
from fairline.desk import Desk
from fairline.operators.games import final_results
from fairline.operators.keyed import GAME_KEY, RUNNER_KEY, last_per_key
from fairline.operators.labels import build_decision_labels
from fairline.sources import tables
from fairline.sources.scratch import materialize
from fairline.streaming.runner import for_each_batch


def stream_labels(
    desk: Desk,
    reports: DataFrame,
    offset_min: float = defaults.DECISION_OFFSET_MIN,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a game's labels whenever a result arrives for it.

    Each micro-batch reads the currently stored snapshots for its games. The label with the highest
    ``result_id`` is kept, so replayed batches and stale reports cannot overwrite a correction.
    """
    warehouse = desk.warehouse
    warehouse.require(tables.SNAPSHOT_FEATURES)
    warehouse.create(tables.LABELS)

    def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
        return last_per_key(labels_df, RUNNER_KEY, ["result_id"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        results_df = materialize(final_results(batch_df))
        snapshots_df = warehouse.read_keys(
            tables.SNAPSHOT_FEATURES, results_df.select(*GAME_KEY)
        )
        labels_df = materialize(
            build_decision_labels(snapshots_df, results_df, offset_min)
        )
        warehouse.upsert(tables.LABELS, labels_df, RUNNER_KEY, merge=deduplicate_labels)

    return for_each_batch(desk, tables.LABELS.name, reports, every, process_batch)
