"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fairline.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A row group is the smallest unit that a task can read. Odds compress so well that a row group
# of the default byte size would hold tens of millions of rows.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str, keep: bool = False) -> str:
    """Create a scratch folder on shared storage and return its path.

    Unless ``keep`` is set, it is deleted when the enclosing ``scratch_scope`` exits, or at
    application exit if there is no active scope.
    """
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"fairline-{label}")
    scope = _scoped_folders.get()
    if not keep and scope is not None:
        scope.append(folder)
    elif not keep:
        folder.remove_at_exit()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Use this when an expensive result is read several times. Unlike caching, it pins no memory and
    survives executor loss, and downstream steps get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
