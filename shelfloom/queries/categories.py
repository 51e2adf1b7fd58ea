"""Queries on the crawled category tree and the stored category dimension."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.analytics import fetching, hierarchy, visits
from shelfloom.catalog.children import build_category_edges
from shelfloom.catalog.crawl import CrawlResult, crawl_taxonomy
from shelfloom.catalog.flat_feed import flat_categories
from shelfloom.sources.inputs import read_table, read_tables


def build_crawl(spark: SparkSession, data_dir: str) -> CrawlResult:
    """Crawl the taxonomy using the pages and category responses in `data_dir`."""
    return crawl_taxonomy(
        *read_tables(spark, data_dir, "shop_pages", "category_responses")
    )


def crawl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycles and missing or unusable responses that the crawl encounters, causing it to skip subtrees."""
    return build_crawl(spark, data_dir).rejects


def crawl_frontier(
    spark: SparkSession, data_dir: str, **url_templates: str
) -> DataFrame:
    """Return the next URLs to fetch to extend the crawl. `children_url` and `listing_url` set the URL templates."""
    responses = read_tables(spark, data_dir, "category_responses", "listing_responses")
    return fetching.build_crawl_frontier(
        build_crawl(spark, data_dir).visits, *responses, **url_templates
    )


def taxonomy_preorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the crawl's visits in preorder so that each subtree is a contiguous range."""
    return visits.number_visits_preorder(build_crawl(spark, data_dir).visits)


def repeated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that the crawl visits more than once."""
    return visits.find_repeated_visits(build_crawl(spark, data_dir).visits)


def unreached_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored categories that the crawl no longer reaches, with the reason for each."""
    inputs = read_tables(
        spark, data_dir, "category_responses", "dim_category", "products"
    )
    return visits.find_unreached_categories(
        build_crawl(spark, data_dir).visits, *inputs
    )


def leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaves per root whose listings yield products, are empty, failed or were never fetched."""
    return visits.compute_leaf_coverage(
        build_crawl(spark, data_dir).visits,
        read_table(spark, data_dir, "listing_responses"),
    )


def taxonomy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the shop's category graph, including those unreachable from any root."""
    return visits.find_taxonomy_cycles(
        build_category_edges(read_table(spark, data_dir, "category_responses"))
    )


def category_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored category's path from its root."""
    return hierarchy.build_category_breadcrumbs(
        read_table(spark, data_dir, "dim_category")
    )


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored hierarchy's closure table of ancestor-descendant pairs, for filtering by subtree."""
    return hierarchy.build_category_closure(read_table(spark, data_dir, "dim_category"))


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored hierarchy for dangling parent references, incorrect levels or leaf flags, and placeholders."""
    return hierarchy.check_dimension_integrity(
        read_table(spark, data_dir, "dim_category")
    )


def subtree_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, units, revenue and price range to every level of the stored hierarchy."""
    return hierarchy.roll_up_products_by_subtree(
        *read_tables(spark, data_dir, "dim_category", "products")
    )


def infer_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories missing from the dimension, and their hierarchy positions, from listing item category paths."""
    tables = read_tables(
        spark, data_dir, "listing_responses", "dim_category", "products"
    )
    return hierarchy.infer_missing_categories(*tables)


def reconcile_flat_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flat category feed with the stored dimension, including the feed's images in the result."""
    files, dim_category = read_tables(
        spark, data_dir, "flat_category_files", "dim_category"
    )
    return hierarchy.reconcile_flat_categories(flat_categories(files), dim_category)
