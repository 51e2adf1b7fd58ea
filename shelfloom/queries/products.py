"""Analytics queries and models over the product table."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.analytics import assortment, hierarchy, relistings
from shelfloom.models import categorizing, estimating, segmenting
from shelfloom.sources.inputs import read_table, read_tables
from shelfloom.sources.warehouse import Warehouse


def products_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog of all products with their category, top-level category and breadcrumb."""
    catalog = hierarchy.products_with_categories(
        *read_tables(spark, data_dir, "products", "dim_category")
    )
    return Warehouse.scratch(spark).publish("products_with_categories", catalog).rows


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category's subtree."""
    return hierarchy.best_sellers(
        *read_tables(spark, data_dir, "products", "dim_category")
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, price, discount, units sold and rating statistics per category."""
    return assortment.compute_category_stats(
        *read_tables(spark, data_dir, "products", "dim_category")
    )


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stated discount is inconsistent with their original and current prices."""
    return assortment.audit_discounts(read_table(spark, data_dir, "products"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their category's median by more than a factor of ten."""
    return assortment.find_price_outliers(read_table(spark, data_dir, "products"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share."""
    return assortment.compute_revenue_concentration(
        read_table(spark, data_dir, "products")
    )


def product_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product column: null, blank and distinct counts, and value range."""
    return assortment.profile_product_columns(read_table(spark, data_dir, "products"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate price percentiles per category, for price bands and filters."""
    return assortment.approx_price_quantiles(read_table(spark, data_dir, "products"))


def approx_facet_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search facet candidates: words that occur in roughly 0.5% or more of product names."""
    return assortment.find_facet_words(read_table(spark, data_dir, "products"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by shared SKU or image, with each family's cheapest offer."""
    return relistings.group_product_families(read_table(spark, data_dir, "products"))


def match_relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products in the same category with near-duplicate names, and their price difference."""
    return relistings.match_relisted_products(read_table(spark, data_dir, "products"))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, to help fix missing or incorrect categories."""
    return categorizing.predict_product_category(
        read_table(spark, data_dir, "products")
    ).rows


def estimate_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price from its name and category, to detect over- and underpriced offers."""
    return estimating.estimate_product_price(
        read_table(spark, data_dir, "products")
    ).rows


def estimate_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units sold for each product, to impute missing sales counts."""
    return estimating.estimate_units_sold(read_table(spark, data_dir, "products")).rows


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to one of eight segments by price, discount, rating, reviews and units sold."""
    return segmenting.product_segments(read_table(spark, data_dir, "products")).rows
