"""Partitioned Parquet tables under one root folder, written so that jobs are safe to rerun.

Every write uses Spark's dynamic partition overwrite, which commits partitions only after all
tasks have succeeded. A failed job therefore leaves the stored table unchanged. A table supports
one writer per league at a time.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairline.concurrency import run_concurrently
from fairline.sources import files
from fairline.sources.ranges import FIRST_RANGE_START, KeyRange, Ranges
from fairline.sources.scratch import PARQUET_OPTIONS, materialize, scratch_scope
from fairline.sources.tables import BATCH_COLUMN, RANGE_COLUMN, Table

# The name of the single batch that supersedes all others when a batched table is replaced.
UNPARTITIONED = "whole"
# The characters that Spark percent-encodes in the name of a partition folder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


class MissingTableError(FileNotFoundError):
    """Raised when a required table has not been written by an upstream job."""


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``.

    An upsert rewrites the affected range partitions, which hold ``range_size`` keys on average.
    Smaller ranges make corrections cheaper, while larger ones reduce the partition count. The size
    can be changed at any time, since it only determines which new keys become split points.
    """

    spark: SparkSession
    root: str
    range_size: int = 25_000

    def __post_init__(self):
        if self.range_size < 1:
            raise ValueError(
                f"A range must hold at least one key, not {self.range_size}."
            )

    def path(self, table: Table, league: str | None = None) -> str:
        table_path = f"{self.root}/{table.name}"
        return (
            table_path
            if league is None
            else f"{table_path}/{_league_partition_dir(league)}"
        )

    def has(self, table: Table, league: str | None = None) -> bool:
        required_paths = (self.path(table, league), f"{self.path(table)}/_CREATED")
        return all(files.exists(self.spark, path) for path in required_paths)

    def require(self, table: Table, league: str | None = None) -> None:
        if not self.has(table, league):
            suffix = f" of league {league}" if league else ""
            raise MissingTableError(
                f"The {table.name} table{suffix} is not in {self.root}; run the job that writes it."
            )

    def create(self, table: Table, league: str | None = None) -> None:
        """Mark the table, and the league partition if given, as existing even without rows."""
        files.make_folder(self.spark, self.path(table, league))
        files.make_folder(self.spark, f"{self.path(table)}/_CREATED")

    def read(self, table: Table, league: str | None = None) -> DataFrame:
        """Read the whole table, or a single league by listing only that league's partition."""
        return self._scan_stored(table, league).select(*table.columns)

    def read_or_empty(self, table: Table, league: str | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table has not been created yet."""
        if self.has(table, league):
            return self.read(table, league)
        return self._scan(table, []).select(*table.columns)

    def batches(self, table: Table, league: str) -> list[str]:
        """List a league's batch names in a batched table."""
        return self._values(self.path(table, league), BATCH_COLUMN)

    def read_batches(
        self, table: Table, league: str, batch_names: Iterable[str]
    ) -> DataFrame:
        """Read the named batches, skipping missing ones. No other partitions are listed."""
        paths = [self._partition(table, league, name) for name in batch_names]
        return self._scan(table, paths).select(*table.columns)

    def ranges(self, table: Table, league: str | None = None) -> Ranges:
        """Return the existing range partitions of one league, or of all leagues."""
        leagues = (
            self._values(self.path(table), "league") if league is None else [league]
        )
        starts = {
            name: self._values(self.path(table, name), RANGE_COLUMN) for name in leagues
        }
        return Ranges(
            table, [KeyRange(name, start) for name in leagues for start in starts[name]]
        )

    def read_placed(self, table: Table, league: str | None = None) -> DataFrame:
        """Like ``read``, but include each row's range partition, ``file`` and ``row_in_file``."""
        if not table.ranged_by:
            raise ValueError(f"The {table.name} table is not stored in ranges.")
        metadata = "_metadata.file_path AS file", "_metadata.row_index AS row_in_file"
        return self._scan_stored(table, league).selectExpr(
            *table.columns, RANGE_COLUMN, *metadata
        )

    def read_near(
        self, table: Table, keys: DataFrame, league: str | None = None
    ) -> DataFrame:
        """Recover interrupted upserts, then read the range partitions that may contain ``keys``."""
        self.recover(table, league)
        paths = self._folders_holding(table, keys, self.ranges(table, league), league)
        return self._scan(table, paths).select(*table.columns)

    def read_keys(
        self, table: Table, keys: DataFrame, league: str | None = None
    ) -> DataFrame:
        """Read the rows that match ``keys``, pruning partitions that cannot contain them."""
        candidates_df = self.read_near(table, keys, league)
        return candidates_df.join(keys, keys.columns, "left_semi").select(
            *table.columns
        )

    @scratch_scope()
    def replace(
        self, table: Table, df: DataFrame, league: str | None = None
    ) -> DataFrame:
        """Overwrite one league, or the whole table, with ``df`` and read the result back.

        Range boundaries are computed from the keys before rows are assigned to partitions, so the
        input of a range-partitioned table is materialized first to avoid computing it twice.
        """
        self.recover(table, league)
        df = _with_league(df, league).select(*table.columns)
        if table.ranged_by:
            df = materialize(df)
            ranges = self.ranges(table, league).split_by(df, self.range_size)
            df = _repartition_and_sort(table, ranges.assign(df))
        elif table.batched:
            df = df.withColumn(BATCH_COLUMN, lit(UNPARTITIONED))
        elif table.order:
            df = df.orderBy(*table.sort_key)
        self._overwrite(table, df, [self.path(table, league)])
        if not self.has(table, league):
            partition_value = UNPARTITIONED if table.batched else FIRST_RANGE_START
            subpath = "".join(
                f"/{column}={partition_value}" for column in table.partitions[1:]
            )
            self._write_empty(table, self.path(table, league) + subpath)
        return self.read(table, league)

    def append(
        self, table: Table, df: DataFrame, batch: str, league: str | None = None
    ) -> None:
        """Append ``df`` as the named batch. Appending the same batch again is idempotent.

        If ``league`` is given, its batch partition is created even when ``df`` is empty.
        """
        df = _with_league(df, league).select(
            *table.columns, lit(batch).alias(BATCH_COLUMN)
        )
        self._overwrite(table, df, [])
        if league is not None:
            files.make_folder(self.spark, self._partition(table, league, batch))

    def upsert(
        self,
        table: Table,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        change_id: str | None = None,
        league: str | None = None,
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df`` into the table, rewriting only the affected range partitions.

        ``keys`` must include the league and the table's first range column. If all updates belong
        to one ``league``, passing it allows concurrent writes to other leagues.

        By default the updates replace existing rows with the same keys, or with the keys in
        ``outdated``, which must include every updated key. If given, ``merge`` instead receives the
        union of the affected partitions and the updates, and returns the rows to write; it must
        not modify keys. Each ``change_id`` is applied at most once. ``updates_df`` is evaluated
        several times.

        The new partitions are fully staged before any existing file is modified. If the job is
        interrupted during the commit, the table's next writer completes it.
        """
        if not table.ranged_by or not {"league", table.order[0]} <= set(keys):
            raise ValueError(
                f"The keys {keys} do not tell a row's partition of {table.name}."
            )
        change_id = change_id or uuid.uuid4().hex
        self.recover(table, league)
        if files.exists(self.spark, self._receipt(table, change_id)):
            return
        updates_df = updates_df.select(*table.columns)
        ranges = self.ranges(table, league)
        outdated = (updates_df if outdated is None else outdated).select(*keys)
        find_partitions = partial(
            self._folders_holding, table, outdated, ranges, league
        )
        split_ranges = partial(ranges.split_by, updates_df, self.range_size)
        paths, ranges = run_concurrently(self.spark, [find_partitions, split_ranges])
        existing_df = self._scan(table, paths).select(*table.columns)
        if merge is None:
            merged_df = existing_df.join(outdated, list(keys), "left_anti").unionByName(
                updates_df
            )
        else:
            merged_df = merge(existing_df.unionByName(updates_df))
        self._swap(
            table,
            ranges.assign(merged_df.select(*table.columns)),
            paths,
            change_id,
            league,
        )

    def rewrite(self, table: Table, league: str) -> None:
        """Repartition and sort all of a league's rows. The write is staged like an upsert."""
        self.recover(table, league)
        df = self.read(table, league)
        ranges = self.ranges(table, league)
        paths = [self._partition(table, *key_range) for key_range in ranges.all]
        assigned_df = ranges.split_by(df, self.range_size).assign(df)
        self._swap(table, assigned_df, paths, uuid.uuid4().hex, league)

    def recover(self, table: Table, league: str | None = None) -> None:
        """Complete any upsert that was fully staged but interrupted before it was committed."""
        if league is None:
            entries = files.list_folder(self.spark, f"{self.path(table)}/_staged")
            staging_paths = [entry.path for entry in entries]
        else:
            staging_paths = [self._staging(table, None), self._staging(table, league)]
        for staging_path in staging_paths:
            for stage in files.list_folder(self.spark, staging_path):
                if files.exists(self.spark, f"{stage.path}/_READY"):
                    self._publish(table, stage.path)

    def _swap(
        self,
        table: Table,
        df: DataFrame,
        paths: list[str],
        change_id: str,
        league: str | None,
    ) -> None:
        """Stage rows already assigned to ranges, then commit them in place of ``paths``."""
        stage = files.ManagedFolder(self.spark, self._staging(table, league), "change")
        df.write.options(**PARQUET_OPTIONS).parquet(f"{stage.path}/rows")
        manifest = {"change_id": change_id, "folders": paths}
        files.write_line(self.spark, f"{stage.path}/plan.json", json.dumps(manifest))
        files.write_line(self.spark, f"{stage.path}/_READY")
        self._publish(table, stage.path)
        self.create(table, league)
        stage.remove()

    def _publish(self, table: Table, stage_path: str) -> None:
        manifest = json.loads(
            files.read_first_line(self.spark, f"{stage_path}/plan.json")
        )
        commit_marker = self._receipt(table, manifest["change_id"])
        if not files.exists(self.spark, commit_marker):
            reader = self.spark.read.schema(f"{table.schema}, {RANGE_COLUMN} string")
            staged_df = _repartition_and_sort(
                table, reader.parquet(f"{stage_path}/rows")
            )
            self._overwrite(table, staged_df, manifest["folders"])
            files.write_line(self.spark, commit_marker)

    def _staging(self, table: Table, league: str | None) -> str:
        subfolder = "all" if league is None else f"of-{league.encode().hex()}"
        return f"{self.path(table)}/_staged/{subfolder}"

    def _receipt(self, table: Table, change_id: str) -> str:
        return f"{self.path(table)}/_applied/{change_id}"

    def _partition(self, table: Table, league: str, partition_value: str) -> str:
        return f"{self.path(table, league)}/{table.partitions[-1]}={partition_value}"

    def _values(self, path: str, column: str) -> list[str]:
        name_parts = (
            entry.name.partition("=") for entry in files.list_folder(self.spark, path)
        )
        return [unquote(value) for name, _, value in name_parts if name == column]

    def _folders_holding(
        self, table: Table, keys: DataFrame, ranges: Ranges, league: str | None
    ) -> list[str]:
        skip_pruning = len(ranges.all) <= (0 if league is None else 1)
        candidates = ranges.all if skip_pruning else ranges.holding(keys)
        return [self._partition(table, *key_range) for key_range in candidates]

    def _overwrite(self, table: Table, df: DataFrame, paths: list[str]) -> None:
        """Overwrite the partitions in ``df`` and truncate any others under ``paths``."""
        old_files = self._files(table, paths)
        writer = df.write.options(partitionOverwriteMode="dynamic", **PARQUET_OPTIONS)
        writer.parquet(self.path(table), mode="overwrite", partitionBy=table.partitions)
        stale_files = old_files and old_files & self._files(table, paths)
        for partition_path in {posixpath.dirname(file) for file in stale_files}:
            if posixpath.basename(partition_path).startswith(
                f"{table.partitions[-1]}="
            ):
                self._write_empty(table, partition_path)
        self.create(table)

    def _files(self, table: Table, paths: list[str]) -> set[str]:
        return {unquote(uri) for uri in self._scan(table, paths).inputFiles()}

    def _write_empty(self, table: Table, path: str) -> None:
        self._scan(table, []).drop(*table.partitions).write.parquet(
            path, mode="overwrite"
        )

    def _scan_stored(self, table: Table, league: str | None = None) -> DataFrame:
        self.require(table, league)
        if league and files.exists(self.spark, f"{self.path(table)}/_spark_metadata"):
            # A streaming sink's commit log is at the root; partitions may hold uncommitted files.
            return self._scan(table, [self.path(table)]).filter(col("league") == league)
        return self._scan(table, [self.path(table, league)])

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        schema = ", ".join(
            [table.schema, *[f"{name} string" for name in table.partitions[1:]]]
        )
        if not existing_paths:
            null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
            return self.spark.range(1).limit(0).select(null_struct).select("row.*")
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        return reader.parquet(*existing_paths)


def _league_partition_dir(league: str) -> str:
    return "league=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", league
    )


def _with_league(df: DataFrame, league: str | None) -> DataFrame:
    return df if league is None else df.withColumn("league", lit(league))


def _repartition_and_sort(table: Table, df: DataFrame) -> DataFrame:
    return df.repartition(*table.partitions).sortWithinPartitions(*table.sort_key)
