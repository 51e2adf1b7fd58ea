"""Jobs that stage products as one JSON file per listing category.

Each category's file is replaced atomically. Existing files are left unchanged for categories whose
listing failed, was empty or was not requested.
"""

from pyspark.sql import DataFrame

from shelfloom.catalog.crawl import ListingsResult, fetch_listings
from shelfloom.catalog.listings import (
    get_latest_ok_first_pages,
    listing_files,
    explode_products,
    build_staged_files,
)
from shelfloom.catalog.records import UNREADABLE, get_latest_category_files, parse_files
from shelfloom.catalog.rejects import build_file_rejects
from shelfloom.catalog.snapshots import (
    DEFAULT_LEAF_LIMIT,
    IS_LEAF_VISIT,
    parse_snapshot_visits,
    select_first_leaves,
)
from shelfloom.operators.lineage import materialize
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.schemas import STAGED_PRODUCTS
from shelfloom.session import run_concurrently
from shelfloom.sources.files import write_files
from shelfloom.sources.warehouse import Warehouse


def stage_products(
    visits: DataFrame,
    listing_responses: DataFrame,
    warehouse: Warehouse,
    limit: int | None = DEFAULT_LEAF_LIMIT,
    ranked: bool = False,
    folder: str | None = None,
) -> JobResult:
    """Stage the first listing page of a snapshot's leaf categories and return the rows staged by this run.

    See `select_first_leaves` for `limit`. With `ranked`, the returned rows include their leaf's `leaf_rank`.
    Staging all leaves unranked avoids sorting the visits. If `folder` is given, each staged category is also
    written there as `<id>.json`.
    """
    leaf_visits = visits.filter(IS_LEAF_VISIT)
    leaves = (
        leaf_visits
        if limit is None and not ranked
        else materialize(select_first_leaves(visits, limit))
    )
    visit_count, staged = run_concurrently(
        warehouse.spark,
        leaf_visits.count,
        lambda: write_listings(fetch_listings(leaves, listing_responses), warehouse),
    )
    rows = staged.rows
    if folder:
        write_files(build_staged_files(rows), folder)
    if ranked:
        rows = rows.join(
            leaves.withColumnRenamed("id", "listing_category_id"), "listing_category_id"
        )
    return finish_job("stage_products", rows, leaf_visits=visit_count, **staged.counts)


def stage_products_from_files(
    taxonomy_files: DataFrame,
    listing_responses: DataFrame,
    warehouse: Warehouse,
    limit: int | None = DEFAULT_LEAF_LIMIT,
    ranked: bool = False,
    folder: str | None = None,
) -> JobResult:
    """Run `stage_products` on a snapshot stored as JSON array files and report unreadable files."""
    visits = materialize(
        parse_snapshot_visits(taxonomy_files).filter(f"{IS_LEAF_VISIT} OR {UNREADABLE}")
    )
    staged, unreadable = run_concurrently(
        warehouse.spark,
        lambda: stage_products(
            visits, listing_responses, warehouse, limit, ranked, folder
        ),
        lambda: warehouse.rejects("read_snapshot").overwrite(
            build_file_rejects(visits.filter(UNREADABLE), "taxonomy_file")
        ),
    )
    return finish_job(
        "stage_products_from_files",
        staged.rows,
        unreadable_files=unreadable.count,
        **staged.counts,
    )


def write_listings(listings: ListingsResult, warehouse: Warehouse) -> JobResult:
    """Overwrite and read back the fetched categories' files, and record a reject reason for each skipped leaf."""
    staged, staged_row_count, skipped = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.replace(listings.products),
        listings.products.count,
        lambda: warehouse.rejects("stage_products").overwrite(listings.rejects),
    )
    return JobResult(
        staged.rows, {"staged_rows": staged_row_count, "skipped_leaves": skipped.count}
    )


def export_listing_files(
    listing_responses: DataFrame, warehouse: Warehouse, folder: str | None = None
) -> JobResult:
    """Publish each category's latest usable first page as JSON text keyed by file name, and return those rows.

    If `folder` is given, each row is also written there as a separate file.
    """
    files = warehouse.publish("listing_files", listing_files(listing_responses))
    if folder:
        write_files(files.rows, folder)
    return finish_job("export_listing_files", files.rows, files=files.count)


def restage_product_folder(
    product_files: DataFrame,
    listing_responses: DataFrame,
    warehouse: Warehouse,
    folder: str | None = None,
) -> JobResult:
    """Apply new listing responses to the staging folder and return each file's `action`: kept, created or replaced.

    Files missing from the staging folder are seeded from their latest version in `product_files`. The same steps
    are applied to `folder`, if given. Record counts reflect the files after the update.
    """
    seed_files, products = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_latest_category_files(product_files)),
        lambda: materialize(
            explode_products(get_latest_ok_first_pages(listing_responses)).select(
                *STAGED_PRODUCTS
            )
        ),
    )
    write_files(seed_files, warehouse.staging.path, replace=False)
    replaced = warehouse.staging.replace(products)
    if folder:
        write_files(seed_files, folder, replace=False)
        write_files(build_staged_files(products), folder)
    action_expr = "CASE WHEN response_id IS NULL THEN 'kept' WHEN file_id IS NULL THEN 'created' ELSE 'replaced' END"
    actions = (
        parse_files(warehouse.staging.files(), "struct<>")
        .selectExpr(
            "listing_category_id", "response_id", "array_size(elements) AS record_count"
        )
        .join(
            seed_files.select("listing_category_id", "file_id"),
            "listing_category_id",
            "left",
        )
        .selectExpr(
            "listing_category_id",
            f"{action_expr} AS action",
            "file_id",
            "response_id",
            "record_count",
        )
    )
    return finish_job("restage_product_folder", actions, files_written=replaced.count)
