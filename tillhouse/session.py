"""Helpers for configuring Spark sessions and running independent jobs concurrently in one session."""

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Dimensions have no broadcast hints. Adaptive query execution (AQE) broadcasts those that are small
    # at runtime, and otherwise splits partitions skewed by a hot customer or product key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load or a micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_PARTITION = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for steps that do far more work than their input size suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count where AQE can't: at least one per core, capped at `spark.sql.shuffle.partitions`."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(spark))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit."""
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


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent Spark jobs concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Returns the results keyed by job name. A failure is raised only after all jobs have finished.
    """
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}

    def run_in_session(job: Callable[[], Any]) -> Any:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return job()

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(run_in_session),
                job,
            )
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
