"""SparkSession setup for the CLI and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions, Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Enlarge the codegen cache: a run compiles several hundred stages, many of which repeat.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("somasift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def map_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item in a thread pool and return the results in input order.

    The threads only submit Spark jobs. They inherit the caller's job group, scheduler pool and
    scratch context.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_jobs(spark, lambda job: job(), jobs)
