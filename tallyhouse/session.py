"""Spark session setup."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates hundreds of classes, and streaming reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Partitioned writes keep a file open for each partition instead of sorting very wide rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Stored tables are read by explicit partition paths; list a few hundred without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL setting for the duration of a `with` block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def running_ahead(
    spark: SparkSession, actions: Sequence[Callable[[], object]], at_once: int
) -> Iterator[list[Future]]:
    """Submit independent Spark actions in order to `at_once` threads and yield their futures.

    On exit, cancel pending actions and wait for running ones to finish.
    """
    executor = ThreadPoolExecutor(at_once)
    inherit_properties = inheritable_thread_target(spark)
    try:
        yield [
            executor.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    finally:
        executor.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with running_ahead(spark, actions, len(actions)) as futures:
        return [future.result() for future in futures]
