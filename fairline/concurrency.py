"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run the jobs concurrently and return their results in order.

    Iterative fits leave most executors idle between their short stages, so several can share a
    cluster at little cost. The jobs inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
