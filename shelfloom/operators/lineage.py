"""Avoid recomputation by materializing DataFrames in the checkpoint directory or blocking filter pushdown.

Intermediate results are Parquet tables on shared storage. They survive executor loss, support column
pruning, and let Spark plan the next join from their actual size instead of an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_OWN_FOLDER_NAME = f"shelfloom-{uuid.uuid4().hex}"
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_MATERIALIZED_AT: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_SCOPE_FOLDER.get() or _get_process_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    _delete_scratch_path(spark, _get_process_scratch_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context in a new directory that is deleted on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCOPE_FOLDER.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE_FOLDER.reset(token)
        _delete_scratch_path(spark, scope_dir)


def release_materialized(rows: DataFrame) -> None:
    """Delete the table backing a `materialize` result that is no longer needed. No-op for other DataFrames."""
    if path := _MATERIALIZED_AT.pop(rows, None):
        _delete_scratch_path(rows.sparkSession, path)


def write_measured(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows and a success marker to a new path. Return a scan of the output and the observed metrics."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, mode="errorifexists"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and observe metrics during the write, so loops can check convergence without a second job."""
    path = new_scratch_path(rows.sparkSession, "step")
    materialized, observed_metrics = write_measured(rows, path, **metrics)
    _MATERIALIZED_AT[materialized] = path
    return materialized, observed_metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write rows to scratch storage and return a DataFrame with truncated lineage."""
    return materialize_measured(rows)[0]


def materialize_steps(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of `build_result`, then delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, "step")
    with scratch_scope(spark):
        materialized, _ = write_measured(build_result(), path)
    _MATERIALIZED_AT[materialized] = path
    return materialized


def with_column_no_pushdown(
    rows: DataFrame, name: str, expression: Column | str
) -> DataFrame:
    """Add an expensive expression as a column, blocking filter pushdown so that it is not re-evaluated.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a JSON body once per reference. Filters on a generator's output are not pushed down.
    """
    computed = rows.select(
        "*",
        (expr(expression) if isinstance(expression, str) else expression).alias(
            "_once"
        ),
    )
    return computed.selectExpr("* EXCEPT (_once)", f"explode(array(_once)) AS {name}")


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _get_process_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_OWN_FOLDER_NAME}"
