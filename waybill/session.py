"""SparkSession configuration and helpers for running concurrent actions."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 16

# Number of active contexts using each default setting applied to a session.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = threading.Lock()

# These settings only improve performance and output readability; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single validation run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "waybill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the user has set explicitly.

    When contexts overlap, the first one's value stays in effect until the last one exits.
    """
    acquired_keys = []
    try:
        with _default_ref_counts_lock:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _default_ref_counts[spark, key]:
                    continue
                _default_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _default_ref_counts_lock:
            for key in acquired_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits Spark actions asynchronously. Waits for all of them on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], T], items: Iterable[K]
) -> dict[K, T]:
    """Apply ``action`` to each item with :func:`run_concurrently`; return results keyed by item."""
    items = list(items)
    results = run_concurrently(spark, [partial(action, item) for item in items])
    return dict(zip(items, results, strict=True))
