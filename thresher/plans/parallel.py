"""Submit independent Spark jobs concurrently from a thread pool."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENCY = 3


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run up to ``MAX_CONCURRENCY`` of ``funcs`` at a time and return their results in input order.

    Overlapping them keeps executors busy between jobs. They inherit the caller's job group, so cancelling the group
    also cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        return list(
            pool.map(
                lambda func: func(),
                [inheritable_thread_target(spark)(func) for func in funcs],
            )
        )
