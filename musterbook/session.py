"""Spark session settings that the jobs depend on."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Days, hours and weeks are UTC everywhere.
    "spark.sql.session.timeZone": "UTC",
    # A single server or account can dominate a table, so split skewed join partitions
    # even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A channel with a duplicate key is still valid JSON and must not invalidate the whole list.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs rerun plans with more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state has one row per user, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

MIN_LISTING_TASKS = 32
MAX_CONCURRENT_ACTIONS = 8


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, Spark starts one task per path just to list a micro-batch's thousands of files.
    listing_tasks = max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    options = {**PREFERRED_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName("musterbook").config(map=options).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def execute_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle.

    All actions run to completion before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
