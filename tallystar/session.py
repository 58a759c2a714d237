"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed product, customer or rep join keys across tasks, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # XML files are small, and the default open cost would limit each task to 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # A single load runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A partitioned write buffers and sorts all rows of a task, even if they belong to one partition.
# Concurrent writers write rows directly and fall back to sorting only at this many open files.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept your own session."""
    builder = SparkSession.builder.appName("tallystar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with this one's config plus ``settings``, leaving the original unchanged."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited_settings, **settings}.items():
        session.conf.set(name, value)
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, for DataFrames already bound to this session.

    Other threads on the session also see the overrides, so use this only to tune partitioning.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small jobs can use cores left idle by large ones.

    Returns results in submission order. If a job fails, its error is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
