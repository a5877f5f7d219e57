"""Recommended Spark configuration and session helpers for the jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM won't JIT-compile larger methods, so wide stages run faster without whole-stage codegen.
WIDE_STAGE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_STAGE_SETTINGS,
    # One job generates several hundred classes, many of which are reused by the next stage.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # File listing would otherwise launch one task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording the Python call site of every expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = RLock()
# Number of active default_settings contexts using each (session, config key) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already set.

    Contexts may run concurrently; a setting is unset when the last context using it exits.
    """
    with _settings_lock:
        managed_keys = [
            k
            for k in settings
            if _setting_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], limit: int = 8
) -> list[Any]:
    """Run independent steps on up to ``limit`` threads and return their results in input order.

    Their Spark jobs share the cluster, so one job's small stages don't leave executors idle.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(limit) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
