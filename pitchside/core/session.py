"""Utilities for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and cleanup settings. None of them affects results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Polls and running totals are repetitive and compress well, so small inputs can be expensive.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streams checkpoint a few DataFrames per micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM needs many seconds to optimise one method that handles all 55 columns of a stats row.
    "spark.sql.codegen.hugeMethodLimit": "2500",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using `DEFAULT_SPARK_CONF`, overridden by `settings`.

    Omit `master` when running under spark-submit.
    """
    builder = SparkSession.builder.appName("pitchside").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions before returning or raising, so no write continues after a job fails.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
