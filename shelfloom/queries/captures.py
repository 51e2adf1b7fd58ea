"""Queries on captured pages and responses: parsed content, crawl health and change detection."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.analytics import changes, fetching
from shelfloom.catalog import children, links, listings
from shelfloom.sources.inputs import read_table, read_tables
from shelfloom.sources.warehouse import Warehouse


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link targets from each page, in document order."""
    return links.extract_links(read_table(spark, data_dir, "shop_pages"))


def discover_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root categories linked from the pages, in crawl order."""
    return links.discover_roots(read_table(spark, data_dir, "shop_pages"))


def children_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each child-category response is usable by a crawl, with the reason if not."""
    return children.children_outcomes(read_table(spark, data_dir, "category_responses"))


def category_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered parent-to-child edges from each category's latest response."""
    return children.build_category_edges(
        read_table(spark, data_dir, "category_responses")
    )


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listing response yields products, with the reason if not."""
    return listings.listing_outcomes(read_table(spark, data_dir, "listing_responses"))


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all usable listings in the crawl history into one typed row per product observation."""
    return listings.flatten_listings(read_table(spark, data_dir, "listing_responses"))


def first_listing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 40 listing items per category and run."""
    return listings.first_listing_page(read_table(spark, data_dir, "listing_responses"))


def pending_requests(
    spark: SparkSession, data_dir: str, **url_templates: str
) -> DataFrame:
    """Return the pending URLs for stored categories. `children_url` and `listing_url` set the URL templates."""
    inputs = read_tables(
        spark, data_dir, "dim_category", "category_responses", "listing_responses"
    )
    return fetching.find_pending_requests(*inputs, **url_templates)


def crawl_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests that succeeded on the first attempt, succeeded on retry or failed, per endpoint and run."""
    return fetching.summarize_crawl_run_health(
        *read_tables(spark, data_dir, "category_responses", "listing_responses")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two or more consecutive failed listing fetches, which indicate outages or defunct categories."""
    return fetching.find_failure_streaks(
        read_table(spark, data_dir, "listing_responses")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types of listing items per run, to detect schema drift in the shop's payload."""
    return fetching.detect_payload_schema_drift(
        read_table(spark, data_dir, "listing_responses")
    )


def page_one_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each listing is missed by staging only the first page."""
    return fetching.page_one_shortfall(read_table(spark, data_dir, "listing_responses"))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product counts per listing, per run and across all runs."""
    return fetching.approx_distinct_products(
        read_table(spark, data_dir, "listing_responses")
    )


def listing_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings containing products whose primary category differs from the listing category."""
    return fetching.find_listing_category_mismatches(
        *read_tables(spark, data_dir, "listing_responses", "dim_category")
    )


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categories that were added, removed, moved or renamed between crawls."""
    return changes.detect_taxonomy_changes(
        read_table(spark, data_dir, "category_responses")
    )


def listing_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect products that entered, left or changed rank on each first page between crawls."""
    return changes.listing_rank_changes(
        read_table(spark, data_dir, "listing_responses")
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's price history with validity intervals."""
    history = changes.price_history(read_table(spark, data_dir, "listing_responses"))
    return Warehouse.scratch(spark).publish("price_history", history).rows


def units_sold_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per product between crawls from the shop's cumulative counter."""
    return changes.units_sold_between_runs(
        read_table(spark, data_dir, "listing_responses")
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per category between consecutive crawls."""
    return changes.compute_category_price_index(
        read_table(spark, data_dir, "listing_responses")
    )


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products that are missing from the latest crawl."""
    return changes.find_stale_products(
        *read_tables(spark, data_dir, "listing_responses", "products")
    )
