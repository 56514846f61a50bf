"""Submit independent Spark actions concurrently, so that small tables don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions in the caller's job group and return their results. Errors are raised after all actions finish."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession, table_names: Iterable[str], action: Callable[[str], T]
) -> dict[str, T]:
    """Run an action on several tables concurrently and return the results keyed by table name."""
    table_names = list(table_names)
    return dict(
        zip(
            table_names,
            run_concurrently(spark, *(partial(action, name) for name in table_names)),
        )
    )
