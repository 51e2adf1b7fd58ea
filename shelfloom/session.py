"""Spark session setup for the CLI, and helpers for running steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

WaitForPrevious = Callable[[], Any]

# allowDuplicateKeys keeps the last value of a duplicate key; without it, Spark rejects the JSON as invalid.
# The other settings are only tuning, so the library also works with a user-provided session.
DEFAULT_SPARK_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. The master and cluster size come from spark-submit."""
    return (
        SparkSession.builder.appName("shelfloom")
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small step does not leave executors idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [_submit_step(pool, spark, step) for step in steps]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, *steps: Callable[[WaitForPrevious], Any]
) -> None:
    """Run steps in order, overlapping each step's preparation with the previous step.

    Each step receives a callback to invoke before accessing shared state. The callback blocks until the previous
    step finishes and re-raises its error if it failed. At most two steps run at a time.
    """
    with ThreadPoolExecutor(2) as pool:
        wait_for_previous = no_wait
        for step in steps:
            future = _submit_step(pool, spark, step, wait_for_previous)
            wait_for_previous()
            wait_for_previous = future.result
        wait_for_previous()


def no_wait() -> None:
    """Return immediately. Used as the wait callback for a step with no predecessor."""


def _submit_step(
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[..., Any], *args: Any
) -> Future:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(step), *args
    )
