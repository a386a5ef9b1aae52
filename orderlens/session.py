"""Helpers for creating a Spark session and running independent steps on it concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_STEPS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many similar query plans. These two settings let them share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

CASE_SENSITIVE_SETTING = "spark.sql.caseSensitive"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("orderlens").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    This lets one step's final stages overlap with another's scan instead of leaving the cluster idle.
    If a step fails, its exception is raised after the other steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def with_case_sensitivity(spark: SparkSession) -> SparkSession:
    """Return a session with case-sensitive column names, so indicators for `Toys` and `TOYS` do not collide.

    The caller's session is not modified; it is cloned if the setting is disabled.
    """
    return _with_setting_enabled(spark, CASE_SENSITIVE_SETTING)


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a session, cloned if necessary, that deletes shuffle files as soon as each action completes.

    Spark otherwise keeps them until their query plan is garbage collected.
    """
    return _with_setting_enabled(spark, SHUFFLE_CLEANUP_SETTING)


def _with_setting_enabled(spark: SparkSession, setting: str) -> SparkSession:
    if spark.conf.get(setting) == "true":
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(setting, "true")
    return cloned_session
