"""Check that every query with a reference SQL definition returns the same rows as that SQL."""

import inspect

import pytest

from fairline.operators.series import MIN_SEGMENT_ROWS_SETTING
from fairline.queries import backtests, features, history, live, ticks
from tests.comparison import assert_same_rows, run_queries, run_sql
from tests.helpers import data_dir, settings

SQL_BY_QUERY = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in (ticks, history, features, backtests, live)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
} | {live.ingest_live_odds: live.LIVE_QUOTES_SQL}


@pytest.fixture(scope="module")
def results(spark):
    with settings(spark, {MIN_SEGMENT_ROWS_SETTING: "100"}):
        return run_queries(spark, SQL_BY_QUERY, data_dir("sf0.01"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir("sf0.01"))
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
