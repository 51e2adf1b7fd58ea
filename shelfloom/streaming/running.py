"""Run a streaming query until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfloom.operators.lineage import scratch_scope
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.schemas import REJECTS
from shelfloom.sources.tables import KeyedTable
from shelfloom.sources.warehouse import Warehouse


def drain(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], int],
    output_mode: str = "append",
) -> int:
    """Call `process_batch` with each unprocessed micro-batch and its id, and return the sum of the results."""
    counts = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            counts.append(process_batch(batch_df, batch_id))

    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(job_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sum(counts)


def write_streaming_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], warehouse: Warehouse, table_name: str
) -> JobResult:
    """Upsert a streaming aggregate into the named table. Each micro-batch writes only the keys it updated."""
    table = warehouse.keyed_table(table_name, dict(aggregate_df.dtypes), key)
    updated_count = drain(
        aggregate_df,
        warehouse,
        f"stream_{table_name}",
        lambda batch_df, _: table.replace(batch_df).count,
        "update",
    )
    return finish_job(f"stream_{table_name}", table.read(), rows_updated=updated_count)


def get_stream_rejects_table(warehouse: Warehouse, job_name: str) -> KeyedTable:
    """Return a stream's rejects table. Rejects accumulate across runs, with one row per input even if redelivered."""
    return warehouse.keyed_table(f"rejects/{job_name}", REJECTS, ["stage", "source_id"])
