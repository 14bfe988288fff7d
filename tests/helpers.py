"""Helpers for building test data and collecting results."""

import os
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame

START_TIME = datetime(2024, 3, 1, 23, 0, tzinfo=timezone.utc)
NAN = float("nan")
INF = float("inf")
TICKS_SCHEMA = (
    "league string, game_id string, ts_utc timestamp, book string, runner string, "
    "price_decimal double"
)
START_TIMES_SCHEMA = "league string, game_id string, start_time_utc timestamp"


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset) -> datetime:
    """Return a timestamp offset from the start time of the test games."""
    return START_TIME + timedelta(**offset)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_records(df)
    rows_by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def write_file(directory, name: str, text: str) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    (Path(directory) / name).write_bytes(text.encode())


def get_input_files(df: DataFrame) -> list[Path]:
    uris = {uri for (uri,) in df.selectExpr("input_file_name()").collect()}
    return [Path(unquote(urlparse(uri).path)) for uri in uris]


@contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt the files to verify that nothing reads or replaces them."""
    contents = {file: file.read_bytes() for file in files}
    mtimes = {file: file.stat().st_mtime_ns for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)
        os.utime(file, ns=(mtimes[file], mtimes[file]))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
