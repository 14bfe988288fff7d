"""Helpers for running queries end to end and comparing their results with DuckDB SQL."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

MAX_CONCURRENT_QUERIES = 6


def run_queries(
    spark,
    queries: Iterable[Callable],
    input_dir: str,
    at_once: int = MAX_CONCURRENT_QUERIES,
) -> dict[Callable, Future]:
    """Return a future Arrow table per query. Runs concurrently, as most wait on small jobs."""
    with ThreadPoolExecutor(at_once) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, input_dir).toArrow())
            for query in queries
        }


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_comparable_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas with timestamps as epoch microseconds, so comparisons ignore time zones."""
    fields = [
        field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""

    def normalize(table: pa.Table) -> pd.DataFrame:
        pdf = to_comparable_pandas(table)
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sorted_index = (
            pdf.round(7).sort_values([field.name for field in sort_fields]).index
        )
        return pdf.loc[sorted_index].reset_index(drop=True)

    assert actual.column_names == expected.column_names
    pd.testing.assert_frame_equal(
        normalize(actual), normalize(expected), rtol=1e-9, atol=1e-11
    )
