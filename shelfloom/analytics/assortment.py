"""Statistics and audits of the stored product table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from shelfloom.functions.text import tokenize_name
from shelfloom.operators.lineage import materialize_measured
from shelfloom.operators.ordered import (
    compute_median_bounds,
    add_window_measures,
    sum_preceding,
    total,
    compute_rank_ranges,
)
from shelfloom.operators.skew import skew_safe_join
from shelfloom.schemas import DECIMAL, PRODUCTS

# The quantile sketch's rank error is at most 1 / QUANTILE_ACCURACY of a category's product count.
QUANTILE_ACCURACY = 1_000


def compute_category_stats(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate counts, prices, discounts, units sold and review-weighted rating per category, including null."""
    rated_filter = "FILTER (WHERE rating_average IS NOT NULL AND review_count > 0)"
    stats = products.groupBy("category_id").agg(
        count("*").alias("product_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        expr("double(sum(price)) / count(*) AS mean_price"),
        expr("count_if(discount_rate > 0) AS discounted_count"),
        expr("coalesce(sum(quantity_sold), 0) AS units_sold"),
        expr(
            f"double(sum(rating_average * review_count) {rated_filter}) / sum(review_count) {rated_filter} AS weighted_rating"
        ),
    )
    medians = compute_median_bounds(products, ["category_id"], "price").selectExpr(
        "category_id AS median_of",
        "double(lower_middle + upper_middle) / 2 AS median_price",
    )
    return (
        stats.join(
            categories.selectExpr("category_id", "name AS category_name"),
            "category_id",
            "left",
        )
        .join(medians, expr("category_id <=> median_of"))
        .select(
            "category_id",
            "category_name",
            "product_count",
            "min_price",
            "max_price",
            "mean_price",
            "median_price",
            "discounted_count",
            "units_sold",
            "weighted_rating",
        )
    )


def find_price_outliers(
    products: DataFrame, factor: int = 10, min_peers: int = 5
) -> DataFrame:
    """Find prices more than `factor` times above or below the category median, which are likely scaling errors."""
    priced_products = _filter_priced_products(products)
    medians = (
        compute_median_bounds(priced_products, ["category_id"], "price")
        .filter(f"row_count >= {min_peers}")
        .selectExpr(
            "category_id", "lower_middle AS median_price", "row_count AS peer_count"
        )
    )
    direction_expr = f"""CASE
        WHEN price > try_multiply(median_price, {factor}) THEN 'high'
        WHEN try_multiply(price, {factor}) < median_price THEN 'low' END AS direction"""
    return (
        skew_safe_join(
            priced_products, medians, ["category_id"], "inner", salt_by=["id"]
        )
        .selectExpr(
            "id", "category_id", "price", "median_price", "peer_count", direction_expr
        )
        .filter("direction IS NOT NULL")
    )


def approx_price_quantiles(
    products: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return an observed price per category and percentile, estimated from mergeable, bounded-size sketches.

    Sketches store doubles, so the rare category whose prices would lose precision falls back to an exact sort.
    """
    priced_products = _filter_priced_products(products)
    loses_precision = (
        f"price >= 1000000000 AND NOT price <=> try_cast(double(price) AS {DECIMAL})"
    )
    approx_prices = percentile_approx(
        col("price").cast("double"), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    estimates, metrics = materialize_measured(
        priced_products.groupBy("category_id").agg(
            count("*").alias("product_count"),
            map_from_arrays(lit(list(percentiles)), approx_prices).alias("prices"),
            expr(f"bool_or({loses_precision}) AS too_precise"),
        ),
        too_precise=count_if("too_precise"),
    )
    quantiles = (
        estimates.filter("NOT too_precise")
        .selectExpr(
            "category_id", "product_count", "explode(prices) AS (percentile, price)"
        )
        .selectExpr(
            "category_id",
            "percentile",
            "product_count",
            f"try_cast(price AS {DECIMAL}) AS price",
        )
    )
    if not metrics["too_precise"]:
        return quantiles
    fallback_products = skew_safe_join(
        priced_products,
        estimates.filter("too_precise"),
        ["category_id"],
        "left_semi",
        salt_by=["id"],
    )
    return quantiles.union(
        compute_rank_ranges(fallback_products, ["category_id"], "price")
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(
            "greatest((percentile * row_count + 99) div 100, 1) BETWEEN first_place AND last_place"
        )
        .select("category_id", "percentile", "row_count", "price")
    )


def audit_discounts(products: DataFrame) -> DataFrame:
    """Flag implausible prices, and implied discounts more than one percentage point from the stated rate."""
    # Scale both sides by original_price * 1,000,000 to keep the decimal arithmetic exact.
    scaled_implied_rate = "try_multiply(original_price - price, 100000000)"
    scaled_stated_rate = "try_multiply(try_multiply(stated, 1000000), original_price)"
    exceeds_tolerance = f"abs(try_subtract({scaled_implied_rate}, {scaled_stated_rate})) > try_multiply(original_price, 1000000)"
    issue_expr = f"""CASE
        WHEN price <= 0 THEN 'bad_price'
        WHEN implied_rate IS NULL THEN if(stated > 0, 'no_original_price', NULL)
        WHEN price > original_price THEN 'above_original'
        WHEN coalesce({exceeds_tolerance}, abs(implied_rate - stated) > 1) THEN 'rate_mismatch' END AS issue"""
    discount_amount = "coalesce(double(try_subtract(original_price, price)), double(original_price) - price)"
    return (
        products.selectExpr(
            "*",
            "coalesce(discount_rate, 0) AS stated",
            f"if(original_price > 0, 100 * {discount_amount} / original_price, NULL) AS implied_rate",
        )
        .selectExpr(
            "id", issue_expr, "price", "original_price", "discount_rate", "implied_rate"
        )
        .filter("issue IS NOT NULL")
    )


def compute_revenue_concentration(products: DataFrame) -> DataFrame:
    """Compute the revenue rank and cumulative share of total revenue for each product with sales."""
    product_revenue = products.filter("price > 0 AND quantity_sold > 0").selectExpr(
        "id", "price * quantity_sold AS revenue"
    )
    revenue = col("revenue")
    return add_window_measures(
        product_revenue,
        keys=[],
        order=[desc("revenue"), "id"],
        products_above=sum_preceding(lit(1)),
        revenue_above=sum_preceding(revenue),
        all_revenue=total(revenue),
    ).selectExpr(
        "id",
        "revenue",
        "products_above + 1 AS revenue_rank",
        "double(revenue_above + revenue) / double(all_revenue) AS cumulative_share",
    )


def profile_product_columns(products: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, blank count and range in a single scan.

    String ranges are based on length. Empty or space-only strings and numeric zeros count as blank.
    """
    stack_args = ", ".join(
        (
            f"'{name}', {name}, NULL"
            if data_type == "string"
            else f"'{name}', NULL, CAST({name} AS {DECIMAL})"
        )
        for name, data_type in PRODUCTS.columns.items()
    )
    # Add a zero-weight row of nulls so every column gets an output row even when the table is empty.
    placeholder_row = products.sparkSession.range(1).selectExpr("0 AS weight")
    return (
        products.withColumn("weight", lit(1))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr(
            "weight",
            f"stack({len(PRODUCTS.columns)}, {stack_args}) AS (column_name, text, number)",
        )
        .groupBy("column_name", "text", "number")
        .agg(F.sum("weight").alias("copies"))
        .withColumn("measure", expr("coalesce(number, length(text))"))
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(if(measure IS NULL, copies, 0)) AS null_count"),
            count("measure").alias("distinct_count"),
            expr("sum(if(number = 0 OR trim(text) = '', copies, 0)) AS blank_count"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
        )
    )


def find_facet_words(products: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find words that occur in at least `min_share` of product names, such as brands and sizes.

    Partial aggregation before the shuffle makes an exact count about as cheap as a sketch.
    """
    return (
        products.select(explode(tokenize_name("name")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("product_estimate"))
        .filter(col("product_estimate") >= min_share * products.count())
    )


def _filter_priced_products(products: DataFrame) -> DataFrame:
    return products.filter("category_id IS NOT NULL AND price > 0").select(
        "id", "category_id", "price"
    )
