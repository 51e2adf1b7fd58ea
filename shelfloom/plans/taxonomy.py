"""Jobs that build category datasets: the crawl snapshot and the flat feed index."""

from pyspark.sql import DataFrame

from shelfloom.catalog.crawl import MAX_LEVEL, CrawlResult, crawl_taxonomy
from shelfloom.catalog.flat_feed import flat_categories, parse_flat_files
from shelfloom.catalog.rejects import build_file_rejects
from shelfloom.catalog.snapshots import SNAPSHOT_FILE_NAME, build_snapshot_files
from shelfloom.errors import MalformedResponseError
from shelfloom.functions.text import CATEGORY_LINK, excerpt
from shelfloom.operators.lineage import materialize
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.session import run_concurrently
from shelfloom.sources.files import list_files, write_files
from shelfloom.sources.filesystem import exists
from shelfloom.sources.warehouse import Warehouse


def build_taxonomy(
    pages: DataFrame,
    category_responses: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    link_pattern: str = CATEGORY_LINK,
    max_level: int = MAX_LEVEL,
) -> JobResult:
    """Crawl the category tree, overwrite the snapshot with the resulting visits and return them.

    The snapshot is written only after the traversal completes, so an interruption preserves the previous one.
    """
    return write_snapshot(
        crawl_taxonomy(pages, category_responses, link_pattern, max_level),
        warehouse,
        strict,
    )


def write_snapshot(
    crawl: CrawlResult, warehouse: Warehouse, strict: bool = False
) -> JobResult:
    """Write a completed crawl's visits and rejects.

    With `strict`, raise before writing if the crawl encountered valid JSON with an unexpected schema. That
    suggests an API change, whereas failed fetches are routine.
    """
    if strict and (
        malformed := crawl.rejects.filter("reason IN ('bad_data', 'bad_item')").first()
    ):
        raise MalformedResponseError(
            f"response {malformed.source_id} for category {malformed.source_key} is {malformed.reason}: "
            f"{malformed.excerpt}"
        )
    snapshot, rejects = run_concurrently(
        warehouse.spark,
        lambda: warehouse.snapshot.overwrite(crawl.visits.orderBy("visit_order")),
        lambda: warehouse.rejects("build_taxonomy").overwrite(crawl.rejects),
    )
    return finish_job(
        "build_taxonomy", snapshot.rows, visits=snapshot.count, rejects=rejects.count
    )


def export_taxonomy_files(
    visits: DataFrame, warehouse: Warehouse, folder: str | None = None
) -> JobResult:
    """Publish a snapshot as JSON text keyed by file name, and return those rows.

    If `folder` is given, each row is also written there as a separate file. Stale files from a larger previous
    snapshot are overwritten with empty arrays, so loading the folder reads only the current snapshot.
    """
    files = warehouse.publish("taxonomy_files", build_snapshot_files(visits))
    if folder:
        contents = files.rows.select("file_name", "content")
        if exists(warehouse.spark, folder):
            existing_files = list_files(warehouse.spark, folder).filter(
                f"file_name RLIKE r'{SNAPSHOT_FILE_NAME}'"
            )
            stale_files = materialize(
                existing_files.join(contents, "file_name", "left_anti")
            )
            contents = contents.union(stale_files.selectExpr("file_name", "'[]'"))
        write_files(contents, folder)
    return finish_job("export_taxonomy_files", files.rows, files=files.count)


def index_flat_categories(files: DataFrame, warehouse: Warehouse) -> JobResult:
    """Publish the records from usable flat feed files as a table and report unusable files."""
    unusable = (
        parse_flat_files(files)
        .filter("outcome NOT IN ('ok', 'empty')")
        .withColumn("excerpt", excerpt("content"))
    )
    records, rejects = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "flat_categories", flat_categories(files).drop("written_at")
        ),
        lambda: warehouse.rejects("index_flat_categories").overwrite(
            build_file_rejects(unusable, "flat_category_file")
        ),
    )
    return finish_job(
        "index_flat_categories",
        records.rows,
        records=records.count,
        unusable_files=rejects.count,
    )
