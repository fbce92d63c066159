"""Spark session configuration and helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

RUNTIME_DEFAULTS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when no build-side partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write accepted and quarantined rows with concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Data may arrive arbitrarily late, so streaming state never expires and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Partitions, including skewed ones, are much smaller in local mode than on a cluster.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred classes, and its three fact loads share many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for the warehouse jobs. The master defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("wardstar")
    if master:
        builder = builder.master(master)
    return apply_defaults(
        builder.config(map=STARTUP_DEFAULTS | (settings or {})).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding any that are already set."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> dict[T, R]:
    """Run an action on independent items concurrently, so small jobs don't underuse the cluster.

    Waits for all actions to finish before returning or raising. Job groups and tags are inherited.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Wrap the action once per item, otherwise the threads would share Spark local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run independent steps with :func:`map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
