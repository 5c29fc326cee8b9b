"""Submit independent Spark jobs concurrently so small jobs do not underutilize the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run independent callables in a thread pool and return their results in input order.

    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently."""
    return run_concurrently(spark, *[lambda item=item: func(item) for item in items])
