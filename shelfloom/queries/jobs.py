"""Run the batch jobs against a scratch warehouse. Each function returns the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfloom.catalog import rejects
from shelfloom.catalog.records import parse_files
from shelfloom.catalog.snapshots import DEFAULT_LEAF_LIMIT
from shelfloom.operators.lineage import materialize
from shelfloom.operators.skew import skew_safe_join
from shelfloom.plans import loading, staging, taxonomy, upserting
from shelfloom.plans.loading import OnError
from shelfloom.plans.refreshing import Refresh
from shelfloom.queries.categories import build_crawl
from shelfloom.schemas import (
    CATEGORY_RECORD,
    DIM_CATEGORY,
    PRODUCT_RECORD,
    PRODUCTS,
    RECORD_ORIGIN,
    TargetSchema,
)
from shelfloom.session import run_concurrently
from shelfloom.sources.database import Database, embedded_database
from shelfloom.sources.inputs import read_table, read_tables
from shelfloom.sources.warehouse import Warehouse

_CAPTURES = ("shop_pages", "category_responses", "listing_responses")


def build_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the taxonomy from the pages' category links and return a snapshot with one row per visit."""
    pages, responses = read_tables(spark, data_dir, "shop_pages", "category_responses")
    snapshot = taxonomy.build_taxonomy(pages, responses, Warehouse.scratch(spark))
    return snapshot.rows.select("visit_order", *CATEGORY_RECORD)


def export_taxonomy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl snapshot as numbered JSON array files for the category loader."""
    return taxonomy.export_taxonomy_files(
        build_crawl(spark, data_dir).visits, Warehouse.scratch(spark)
    ).rows


def index_flat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the flat category feed with its position and its file's record count."""
    files = read_table(spark, data_dir, "flat_category_files")
    return taxonomy.index_flat_categories(files, Warehouse.scratch(spark)).rows


def stage_leaf_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the products of every leaf category in the taxonomy files."""
    files, responses = read_tables(
        spark, data_dir, "taxonomy_files", "listing_responses"
    )
    staged = staging.stage_products_from_files(
        files, responses, Warehouse.scratch(spark), limit=None
    )
    return staged.rows.select("listing_category_id", "pos", *PRODUCT_RECORD)


def stage_first_leaves(
    spark: SparkSession, data_dir: str, limit: int | None = DEFAULT_LEAF_LIMIT
) -> DataFrame:
    """Stage the products of the first `limit` leaf visits in the taxonomy files, with each leaf's rank."""
    files, responses = read_tables(
        spark, data_dir, "taxonomy_files", "listing_responses"
    )
    staged = staging.stage_products_from_files(
        files, responses, Warehouse.scratch(spark), limit, ranked=True
    )
    return staged.rows.select(
        "listing_category_id", "pos", "leaf_rank", *PRODUCT_RECORD
    )


def export_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each category's latest valid first page as a JSON file for the product loader."""
    responses = read_table(spark, data_dir, "listing_responses")
    return staging.export_listing_files(responses, Warehouse.scratch(spark)).rows


def restage_product_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage the captured listings and report which category files were created, replaced or left unchanged."""
    files, responses = read_tables(
        spark, data_dir, "product_files", "listing_responses"
    )
    return staging.restage_product_folder(
        files, responses, Warehouse.scratch(spark)
    ).rows


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each taxonomy file atomically and return the category dimension."""
    files, existing = read_tables(spark, data_dir, "taxonomy_files", "dim_category")
    warehouse = Warehouse.scratch(spark)
    loading.load_categories(files, warehouse, existing)
    return warehouse.target(DIM_CATEGORY).read()


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged folder atomically and return the product table."""
    files, existing = read_tables(spark, data_dir, "product_files", "products")
    warehouse = Warehouse.scratch(spark)
    loading.load_products(files, warehouse, existing)
    return warehouse.target(PRODUCTS).read()


def load_products_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products, quarantining invalid records, and return the inserted rows with their provenance columns."""
    files, existing = read_tables(spark, data_dir, "product_files", "products")
    inserted = loading.load_products(
        files, Warehouse.scratch(spark), existing, OnError.QUARANTINE
    )
    return inserted.rows.select(*PRODUCTS.columns, *RECORD_ORIGIN)


def load_catalog_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load categories and products into `database` (default: a temporary embedded one) and return its rows."""
    if database is None:
        with embedded_database(spark) as embedded:
            return materialize(load_catalog_database(spark, data_dir, embedded))
    taxonomy_files, categories = read_tables(
        spark, data_dir, "taxonomy_files", "dim_category"
    )
    product_files, products = read_tables(spark, data_dir, "product_files", "products")
    warehouse = Warehouse.scratch(spark, database)
    run_concurrently(
        spark,
        lambda: loading.load_categories(taxonomy_files, warehouse, categories),
        lambda: loading.load_products(product_files, warehouse, products),
    )
    db_categories, db_products = (
        warehouse.target(schema).read() for schema in (DIM_CATEGORY, PRODUCTS)
    )
    return db_categories.selectExpr(
        "'dim_category' AS table_name",
        "category_id AS id",
        "name",
        "parent_id",
        "NULL AS price",
    ).union(db_products.selectExpr("'products'", "id", "name", "category_id", "price"))


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest observation and return the product table with each row's merge action."""
    responses, existing = read_tables(spark, data_dir, "listing_responses", "products")
    return upserting.upsert_products(responses, Warehouse.scratch(spark), existing).rows


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the categories from a new crawl and return the dimension with each row's merge action."""
    existing = read_table(spark, data_dir, "dim_category")
    return upserting.upsert_categories(
        build_crawl(spark, data_dir).visits, Warehouse.scratch(spark), existing
    ).rows


def refresh_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and load the taxonomy, then return the category dimension with new rows flagged."""
    refresher = _create_refresher(spark, data_dir)
    refresher.categories(
        *read_tables(spark, data_dir, "shop_pages", "category_responses")
    )
    return _flag_new_rows(
        refresher.warehouse.target(DIM_CATEGORY).read(),
        refresher.start_categories,
        "category_id",
    )


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs and return the product table with category names added and new rows flagged."""
    refresher = _create_refresher(spark, data_dir)
    refresher.catalog(*read_tables(spark, data_dir, *_CAPTURES))
    names = (
        refresher.warehouse.target(DIM_CATEGORY)
        .read()
        .selectExpr("category_id", "name AS category_name")
    )
    joined = skew_safe_join(
        refresher.warehouse.target(PRODUCTS).read(),
        names,
        ["category_id"],
        "left",
        salt_by=["id"],
    )
    return _flag_new_rows(joined, refresher.start_products, "id").select(
        *PRODUCTS.columns, "is_new", "category_name"
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog from each crawl in order and report what each run found and inserted."""
    return (
        _create_refresher(spark, data_dir)
        .each_run(*read_tables(spark, data_dir, *_CAPTURES))
        .rows
    )


def scheduled_database_refresh(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load each crawl's files into a database and return the resulting categories, products and product files.

    `run_no` identifies the crawl that inserted the row or last wrote the file. If `database` is None,
    a temporary embedded database is used.
    """
    if database is None:
        with embedded_database(spark) as embedded:
            return materialize(scheduled_database_refresh(spark, data_dir, embedded))
    warehouse = Warehouse.scratch(spark, database)
    captures = read_tables(spark, data_dir, *_CAPTURES)
    initial_tables = read_tables(spark, data_dir, "dim_category", "products")
    Refresh(warehouse, *initial_tables, through_files=True).each_run(*captures)

    def read_with_run_no(schema: TargetSchema) -> DataFrame:
        run_no_expr = "int(replace(label, 'run-')) AS run_no"
        inserted_keys = (
            warehouse.labelled_loads(schema)
            .read_labelled()
            .selectExpr(schema.key, run_no_expr)
        )
        return warehouse.target(schema).read().join(inserted_keys, schema.key, "left")

    files = (
        parse_files(warehouse.staging.files(), "struct<>")
        .selectExpr(
            "listing_category_id", "response_id", "array_size(elements) AS record_count"
        )
        .join(
            captures[-1].select("response_id", "run_no").distinct(),
            "response_id",
            "left",
        )
    )
    products = read_with_run_no(PRODUCTS).selectExpr(
        "'product'", "id", "name", "category_id", "price", "run_no", "NULL"
    )
    categories = read_with_run_no(DIM_CATEGORY).selectExpr(
        "'category'", "category_id", "name", "parent_id", "NULL", "run_no"
    )
    return (
        products.union(categories.withColumn("record_count", lit(None)))
        .union(
            files.selectExpr(
                "'file'",
                "listing_category_id",
                "NULL",
                "NULL",
                "NULL",
                "run_no",
                "record_count",
            )
        )
        .toDF("kind", "id", "name", "parent_id", "price", "run_no", "record_count")
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid response and unreadable file, with the rejection reason and an excerpt."""
    inputs = read_tables(
        spark,
        data_dir,
        "category_responses",
        "listing_responses",
        "taxonomy_files",
        "product_files",
    )
    return (
        Warehouse.scratch(spark)
        .rejects("all_inputs")
        .overwrite(rejects.build_reject_report(*inputs))
        .rows
    )


def _create_refresher(spark: SparkSession, data_dir: str) -> Refresh:
    return Refresh(
        Warehouse.scratch(spark),
        *read_tables(spark, data_dir, "dim_category", "products")
    )


def _flag_new_rows(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    return after.join(before.selectExpr(key, "false AS is_new"), key, "left").fillna(
        {"is_new": True}
    )
