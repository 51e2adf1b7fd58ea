"""Incrementally load staged files from `stream_table` or a `WatchedFolder`.

The target table is the only state. It is not expired by a watermark, so an id that reappears years later is
still deduplicated.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfloom.catalog.records import FILE_ORDER
from shelfloom.plans.loading import CATEGORY_LOAD, PRODUCT_LOAD, FileLoadConfig
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.session import run_concurrently
from shelfloom.sources.warehouse import Warehouse
from shelfloom.streaming.running import drain, get_stream_rejects_table
from shelfloom.streaming.watching import WatchedFolder

FileStreamSource = DataFrame | WatchedFolder


def stream_load_categories(
    files: FileStreamSource, warehouse: Warehouse, seed_df: DataFrame | None = None
) -> JobResult:
    """Load a stream of taxonomy files into `dim_category`, atomically per file. Returns the full table."""
    return _stream_load(
        "stream_load_categories", CATEGORY_LOAD, files, warehouse, seed_df
    )


def stream_load_products(
    files: FileStreamSource, warehouse: Warehouse, seed_df: DataFrame | None = None
) -> JobResult:
    """Load a stream of product files into `products`. Returns the full table.

    Loads are atomic per file, because a stream cannot detect when a folder is complete.
    """
    per_file_config = replace(PRODUCT_LOAD, unit="file_id", order=FILE_ORDER)
    return _stream_load(
        "stream_load_products", per_file_config, files, warehouse, seed_df
    )


def _stream_load(
    job_name: str,
    config: FileLoadConfig,
    files: FileStreamSource,
    warehouse: Warehouse,
    seed_df: DataFrame | None,
) -> JobResult:
    target = warehouse.target(config.schema)
    target.create_if_absent(seed_df)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> int:
        records_df = config.check(batch_df)
        insert_result, _ = run_concurrently(
            warehouse.spark,
            lambda: config.insert(records_df, warehouse),
            lambda: get_stream_rejects_table(warehouse, job_name).replace(
                config.rejects(records_df)
            ),
        )
        return insert_result.count

    is_watched_folder = isinstance(files, WatchedFolder)
    inserted_count = (
        files.drain(warehouse, job_name, process_batch)
        if is_watched_folder
        else drain(files, warehouse, job_name, process_batch)
    )
    return finish_job(job_name, target.read(), inserted=inserted_count)
