import random
import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fairline.concurrency import run_concurrently
from fairline.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from fairline.sources.tables import Table
from fairline.sources.warehouse import MissingTableError, Warehouse
from tests.helpers import at, get_input_files, collect_sorted_tuples, unreadable

SCHEMA = "league string, key string, ts timestamp, n bigint"
PLAIN_TABLE = Table("plain", SCHEMA)
KEY_TS_RANGE_TABLE = Table("timed", SCHEMA, order=("key", "ts"), ranged_by=2)
KEY_RANGE_TABLE = Table("keyed", SCHEMA, order=("key", "ts"), ranged_by=1)
BATCHED_TABLE = Table("batched", SCHEMA, batched=True)
KEY_COLUMNS = ["league", "key"]
SPRING, AUTUMN = at(), at(days=240)


def add_up(rows):
    return rows.groupBy(*KEY_COLUMNS).agg(
        F.min("ts").alias("ts"), F.sum("n").alias("n")
    )


def read_keys_per_file(warehouse, table):
    """Map each of league A's Parquet files to its (key, ts) tuples, ordered by file path."""
    files = sorted(Path(warehouse.path(table, "A")).glob("*=*/*.parquet"))
    schema = pa.schema({"key": pa.string(), "ts": pa.timestamp("us", "UTC")})
    key_tables = {
        file: pq.ParquetFile(file).read(schema.names).cast(schema) for file in files
    }
    return {
        file: [tuple(row.values()) for row in keys.to_pylist()]
        for file, keys in key_tables.items()
    }


def nulls_first(key):
    return [(value is not None, value) for value in key]


@pytest.fixture
def warehouse(desk):
    return replace(desk.warehouse, range_size=1)


@pytest.fixture
def rows(frame):
    return lambda *values: frame(SCHEMA, values)


def test_read_error_names_missing_table_or_league(warehouse, rows):
    with pytest.raises(MissingTableError, match="plain table"):
        warehouse.read(PLAIN_TABLE)
    warehouse.replace(PLAIN_TABLE, rows(("A", "x", None, 1)), "A")
    with pytest.raises(MissingTableError, match="of league B"):
        warehouse.read(PLAIN_TABLE, "B")


@pytest.mark.parametrize(
    "table",
    [PLAIN_TABLE, KEY_TS_RANGE_TABLE, KEY_RANGE_TABLE, BATCHED_TABLE],
    ids=lambda table: table.name,
)
def test_replace_overwrites_target_league_and_preserves_others(warehouse, rows, table):
    league = "007 a/b=c%"
    initial_rows = [
        (league, "x", SPRING, 1),
        (league, "y", AUTUMN, 2),
        (league, "z", None, 3),
    ]
    warehouse.replace(table, rows(*initial_rows, ("B", "x", SPRING, 4)))
    warehouse.replace(table, rows((league, "new", SPRING, 5)), league)
    assert collect_sorted_tuples(warehouse.read(table), "league", "n") == [
        (league, 5),
        ("B", 4),
    ]
    assert warehouse.replace(table, rows(), league).count() == 0
    assert warehouse.replace(table, rows(), "C").count() == 0
    assert collect_sorted_tuples(warehouse.read(table), "league", "n") == [("B", 4)]


def test_failed_job_leaves_table_unchanged(warehouse, rows, spark):
    warehouse.replace(PLAIN_TABLE, rows(("A", "x", None, 1)), "A")
    failing_df = spark.range(2).selectExpr(
        "'x' key", "now() ts", "if(id = 1, raise_error('no'), id) n"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(PLAIN_TABLE, failing_df, "A")
    assert collect_sorted_tuples(warehouse.read(PLAIN_TABLE)) == [("A", "x", None, 1)]


@pytest.mark.parametrize(
    "table", [KEY_TS_RANGE_TABLE, KEY_RANGE_TABLE], ids=lambda table: table.name
)
def test_range_partitions_are_globally_sorted_after_replace_and_upsert(
    warehouse, rows, table
):
    warehouse, rng = replace(warehouse, range_size=8), random.Random(0)
    names = [
        None,
        "",
        " ",
        "é",
        "🙂",
        "￮",
        "a/b=c",
        "x" * 300,
        "x" * 301,
        *map(str, range(40)),
    ]
    keys = [(name, ts) for name in names for ts in (None, at(days=-30_000), SPRING)]
    shuffled = [("A", *key, 0) for key in rng.sample(keys, len(keys))]

    def assert_globally_sorted(expected):
        keys_per_file = read_keys_per_file(warehouse, table)
        assert len(keys_per_file) > 2
        assert sum(keys_per_file.values(), []) == sorted(
            [row[1:3] for row in expected], key=nulls_first
        )

    warehouse.replace(table, rows(*shuffled[:90], ("B", "1", None, 0)).repartition(4))
    assert_globally_sorted(shuffled[:90])
    warehouse.upsert(
        table, rows(*shuffled[60:]), KEY_COLUMNS, merge=lambda df: df.distinct()
    )
    assert_globally_sorted(shuffled)


def test_growing_range_partitions_split_even_within_a_hot_key(warehouse, rows, frame):
    warehouse = replace(warehouse, range_size=100)
    ticks = [("A", "hot" if n % 2 else f"k{n}", at(seconds=n), n) for n in range(1500)]
    for start in range(0, 1500, 500):
        warehouse.upsert(
            KEY_TS_RANGE_TABLE,
            rows(*ticks[start : start + 500]),
            [*KEY_COLUMNS, "ts"],
            league="A",
        )
    keys_per_file = read_keys_per_file(warehouse, KEY_TS_RANGE_TABLE)
    assert len(keys_per_file) > 8 and max(map(len, keys_per_file.values())) < 500

    full_load_warehouse = replace(warehouse, root=f"{warehouse.root}-at-once")
    full_load_warehouse.replace(KEY_TS_RANGE_TABLE, rows(*ticks), "A")
    assert list(
        read_keys_per_file(full_load_warehouse, KEY_TS_RANGE_TABLE).values()
    ) == list(keys_per_file.values())
    with unreadable(
        [file for file, keys in keys_per_file.items() if keys and keys[0][0] > "hot"]
    ):
        lookup_keys_df = frame("league string, key string", [("A", "hot")])
        assert warehouse.read_keys(KEY_TS_RANGE_TABLE, lookup_keys_df).count() == 750


def test_upsert_write_amplification_does_not_grow_with_table_size(warehouse, spark):
    def make_games(start, stop):
        key_expr = "format_string('g%06d', id + 500000) key"
        return spark.range(start, stop).selectExpr(
            "'A' league", key_expr, "now() ts", "id n"
        )

    def count_rewritten_rows(history_size):
        isolated_warehouse = replace(
            warehouse, root=f"{warehouse.root}/{history_size}", range_size=500
        )
        isolated_warehouse.replace(KEY_RANGE_TABLE, make_games(-history_size, 0), "A")
        before = read_keys_per_file(isolated_warehouse, KEY_RANGE_TABLE)
        isolated_warehouse.upsert(
            KEY_RANGE_TABLE,
            make_games(0, 300).union(make_games(-1500, -1499)),
            KEY_COLUMNS,
            league="A",
        )
        after = read_keys_per_file(isolated_warehouse, KEY_RANGE_TABLE)
        return sum(len(after[file]) for file in after.keys() - before.keys())

    assert 300 < count_rewritten_rows(30_000) == count_rewritten_rows(3000) < 3000


def test_range_partitioned_write_evaluates_input_once(warehouse, rows, spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    input_df = rows(*[("A", key, SPRING, 1) for key in "abc"])
    assert (
        warehouse.replace(
            KEY_RANGE_TABLE, input_df.mapInArrow(count_rows, input_df.schema), "A"
        ).count()
        == 3
    )
    assert n_computed.value == 3


def test_upsert_deletes_outdated_keys_even_if_absent_from_changes(warehouse, rows):
    existing_df = rows(
        ("A", "gone", SPRING, 1), ("A", "redone", SPRING, 2), ("A", "stays", SPRING, 3)
    )
    warehouse.replace(KEY_TS_RANGE_TABLE, existing_df)
    warehouse.upsert(
        KEY_TS_RANGE_TABLE,
        rows(("A", "redone", AUTUMN, 9)),
        KEY_COLUMNS,
        outdated=existing_df.filter("n < 3"),
    )
    assert collect_sorted_tuples(warehouse.read(KEY_TS_RANGE_TABLE), "key", "n") == [
        ("redone", 9),
        ("stays", 3),
    ]


def test_append_is_idempotent_per_batch(warehouse, rows):
    for batch_id, n in (("1", 1), ("2", 2), ("2", 2)):
        warehouse.append(BATCHED_TABLE, rows(("A", "x", None, n)), batch_id)
    assert collect_sorted_tuples(warehouse.read(BATCHED_TABLE), "n") == [(1,), (2,)]


def test_upsert_reads_and_rewrites_only_affected_partitions(warehouse, rows):
    existing_df = rows(
        ("A", "moves", SPRING, 1), ("A", "stays", None, 2), ("B", "moves", SPRING, 3)
    )
    unaffected_files = get_input_files(
        warehouse.replace(KEY_RANGE_TABLE, existing_df).filter("n > 1")
    )
    with unreadable(unaffected_files):
        warehouse.upsert(KEY_RANGE_TABLE, rows(("A", "moves", AUTUMN, 9)), KEY_COLUMNS)
    result_df = warehouse.read(KEY_RANGE_TABLE)
    assert collect_sorted_tuples(result_df, *KEY_COLUMNS, "n") == [
        ("A", "moves", 9),
        ("A", "stays", 2),
        ("B", "moves", 3),
    ]
    with pytest.raises(ValueError, match="do not tell a row's partition"):
        warehouse.upsert(KEY_TS_RANGE_TABLE, existing_df, ["league", "ts"])


def test_upsert_recovers_from_crash_during_overwrite_without_loss_or_duplicates(
    warehouse, rows, monkeypatch
):
    warehouse = replace(warehouse, range_size=1000)
    warehouse.upsert(
        KEY_RANGE_TABLE,
        rows(("A", "x", SPRING, 1), ("A", "y", SPRING, 5)),
        KEY_COLUMNS,
        add_up,
        "first",
    )

    def delete_partition_and_fail(self, table, *_):
        shutil.rmtree(self.path(table, "A"))
        raise ConnectionError

    changes_df = rows(("A", "x", SPRING, 10))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_overwrite", delete_partition_and_fail)
        warehouse.upsert(KEY_RANGE_TABLE, changes_df, KEY_COLUMNS, add_up, "second")
    warehouse.upsert(KEY_RANGE_TABLE, changes_df, KEY_COLUMNS, add_up, "second")
    warehouse.upsert(
        KEY_RANGE_TABLE, rows(("A", "x", SPRING, 100)), KEY_COLUMNS, add_up, "third"
    )
    warehouse.upsert(KEY_RANGE_TABLE, rows(), KEY_COLUMNS, add_up, "empty")
    assert collect_sorted_tuples(warehouse.read(KEY_RANGE_TABLE), "key", "n") == [
        ("x", 111),
        ("y", 5),
    ]


def test_upsert_with_different_range_size_merges_existing_rows(warehouse, rows):
    warehouse.replace(KEY_RANGE_TABLE, rows(*[("A", key, SPRING, 1) for key in "bdf"]))
    changes_df = rows(*[("A", key, SPRING, 10) for key in "adg"])
    replace(warehouse, range_size=1000).upsert(
        KEY_RANGE_TABLE, changes_df, KEY_COLUMNS, add_up
    )
    assert dict(
        collect_sorted_tuples(warehouse.read(KEY_RANGE_TABLE), "key", "n")
    ) == dict(a=10, b=1, d=11, f=1, g=10)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(outer_df)])
        scratch_dir = Path(urlparse(scoped_df.inputFiles()[0]).path).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert outer_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_local_session_creates_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
