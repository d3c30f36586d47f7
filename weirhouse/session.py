"""Spark sessions and temporary session settings."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Many date partitions are small; a lower open cost balances scan tasks by size, not file count.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth an extra downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Both thresholds apply to post-shuffle sizes. A dimension below the first is broadcast. If all its
    # partitions are below the second, a shuffled hash join avoids sorting the fact table.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
STARTUP_SETTINGS = {
    # Recording a Python call site per column makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share generated code across sessions, including the one cloned for each streaming query.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    app_name: str = "weirhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session, using the recommended settings as defaults for any the cluster leaves unset.

    This is optional: the jobs run on any Spark session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(QUERY_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    apply_default_settings(spark, defaults)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings for the rest of the session, skipping any that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily apply a session setting, unless the user has already set it.

    Contexts may overlap across threads; the setting is reference-counted and unset when the last exits.
    """
    ref_key = (id(spark), key)
    with _ref_counts_lock:
        is_managed = ref_key in _ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[ref_key] += 1
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if is_managed:
            with _ref_counts_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_bytes_per_core(df: DataFrame) -> int:
    """Return the DataFrame's estimated size divided by the default parallelism."""
    return estimate_size_bytes(df) // df.sparkSession.sparkContext.defaultParallelism


def compute_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses all cores with at most ``rows_per_task`` rows per task."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions, up to ``max_workers`` at a time (default: all), and return results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max_workers or len(actions) or 1) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
