"""Helpers to run independent Spark actions concurrently, so that short stages do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item using up to ``max_workers`` threads and return the results in input order.

    The threads inherit the caller's job group, tags and scratch scope, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        # Wrap the action once per item so each thread gets its own copy of the inherited local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
