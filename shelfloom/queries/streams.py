"""Run each streaming job on the data directory, using a scratch warehouse, and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.schemas import DIM_CATEGORY, PRODUCT_RECORD, RECORD_ORIGIN
from shelfloom.sources.inputs import read_table, stream_table
from shelfloom.sources.warehouse import Warehouse
from shelfloom.streaming import listings, loading, monitoring


def stream_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product files as they arrive and return the products table. Each file is loaded in full or not at all."""
    files = stream_table(spark, data_dir, "product_files")
    existing = read_table(spark, data_dir, "products")
    return loading.stream_load_products(files, Warehouse.scratch(spark), existing).rows


def stream_load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load taxonomy files as they arrive and return the inserted categories with their source file and position."""
    files = stream_table(spark, data_dir, "taxonomy_files")
    existing = read_table(spark, data_dir, "dim_category")
    warehouse = Warehouse.scratch(spark)
    loading.stream_load_categories(files, warehouse, existing)
    dimension = warehouse.table(DIM_CATEGORY.name, DIM_CATEGORY.columns)
    return dimension.read(extra=RECORD_ORIGIN).filter("file_id IS NOT NULL")


def stream_stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing responses and return the products staged from each category's latest valid first page."""
    responses = stream_table(spark, data_dir, "listing_responses")
    staged = listings.stream_stage_listings(responses, Warehouse.scratch(spark))
    return staged.rows.select(
        "listing_category_id", "pos", "response_id", *PRODUCT_RECORD
    )


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing responses and return each product's latest offer and price range."""
    responses = stream_table(spark, data_dir, "listing_responses")
    return listings.stream_latest_offers(responses, Warehouse.scratch(spark)).rows


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listing responses and return an alert for each drop below a product's last known price."""
    responses = stream_table(spark, data_dir, "listing_responses")
    return listings.stream_price_drops(responses, Warehouse.scratch(spark)).rows


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both endpoints' responses and return hourly counts of successful, throttled and failed requests."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("category_responses", "listing_responses")
    )
    return monitoring.stream_fetch_health(*streams, Warehouse.scratch(spark)).rows
