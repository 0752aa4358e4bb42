"""Spark session creation, required configuration and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16

_override_lock = Lock()
_replaced_values: dict[tuple[SparkSession, str], list[str | None]] = {}

# By default Spark does not split a skewed join partition if the next step groups by the same key,
# which would put every vote on a popular post into one task.
SPLIT_SKEWED_JOINS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SETTINGS = {
    **SPLIT_SKEWED_JOINS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings`` merged over the recommended ``SETTINGS``."""
    builder = SparkSession.builder.appName("threadmill")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to an existing session, skipping any that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring each when the last context overriding it exits."""
    with _override_lock:
        for name, value in settings.items():
            _replaced_values.setdefault((spark, name), []).append(
                spark.conf.get(name, None)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            for name in settings:
                if (value := _replaced_values[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that they share the executors."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each of ``items`` concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
