"""Reports on the stored category hierarchy and its products.

The dimension has no foreign keys, so it may contain unknown parents and cycles. All traversals follow
`parent_id`; the stored `level` and `is_leaf` columns are only read by integrity checks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    last,
    reverse,
    struct,
)

from shelfloom.catalog.listings import OBSERVATION_ORDER, parse_listings
from shelfloom.functions.json_values import integer_from_text
from shelfloom.functions.text import format_root_label
from shelfloom.operators.lineage import materialize
from shelfloom.operators.merging import collect_matching_names
from shelfloom.operators.picking import last_per_key, top_n_per_key
from shelfloom.operators.skew import skew_safe_join, repartition_if_small
from shelfloom.operators.trees import (
    build_ancestor_chains,
    build_acyclic_ancestor_chains,
)


def build_category_breadcrumbs(categories: DataFrame) -> DataFrame:
    """Build each category's path from the root, as ids and as text. Cyclic chains have no root and no path."""
    return (
        build_acyclic_ancestor_chains(
            categories, "category_id", "parent_id", label="name"
        )
        .withColumn("path_ids", reverse("chain"))
        .selectExpr(
            "category_id",
            "chain_end",
            "path_ids[0] AS top_id",
            "array_size(path_ids) AS depth",
            "path_ids",
            "array_join(reverse(labels), ' > ') AS breadcrumb",
        )
    )


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build the closure table: all (ancestor, descendant) pairs with shortest distance, plus self-pairs at 0."""
    return (
        build_ancestor_chains(categories, "category_id", "parent_id")
        .selectExpr(
            "category_id AS descendant_id",
            "posexplode(chain) AS (distance, ancestor_id)",
        )
        .select("ancestor_id", "descendant_id", "distance")
    )


def check_dimension_integrity(categories: DataFrame) -> DataFrame:
    """Report referential integrity and check constraint violations, one row per category and `issue`."""
    parents = categories.selectExpr(
        "category_id AS parent_id", "bigint(level) AS parent_level"
    )
    categories_with_children = categories.filter("parent_id != category_id").selectExpr(
        "parent_id AS category_id", "true AS has_children"
    )
    issue_conditions = {
        "unknown_parent": "parent_id IS NOT NULL AND parent_level IS NULL",
        "own_parent": "parent_id = category_id",
        "missing_parent": "parent_id IS NULL AND level != 1",
        "wrong_level": "parent_id != category_id AND level != parent_level + 1",
        "leaf_with_children": "is_leaf AND has_children",
        "childless_branch": "is_leaf IS NOT TRUE AND has_children IS NULL",
        "null_leaf_flag": "is_leaf IS NULL",
        "placeholder_name": "name = placeholder",
    }
    return (
        skew_safe_join(
            categories, parents, ["parent_id"], "left", salt_by=["category_id"]
        )
        .join(categories_with_children.distinct(), "category_id", "left")
        .withColumn("placeholder", format_root_label("category_id"))
        .select(
            "category_id",
            explode(collect_matching_names(issue_conditions.items())).alias("issue"),
        )
    )


def reconcile_flat_categories(
    flat_categories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join each category's latest flat feed record to its stored row and compare the names."""
    latest_records = last_per_key(
        flat_categories.filter("catid IS NOT NULL"),
        ["catid"],
        ["written_at", "file_id", "pos"],
    )
    state_expr = """CASE
        WHEN placeholder IS NULL THEN 'flat_only'
        WHEN in_feed IS NULL THEN 'stored_only'
        WHEN stored_name = flat_name THEN 'same'
        WHEN stored_name = placeholder THEN 'placeholder'
        ELSE 'different' END AS state"""
    feed_categories = latest_records.selectExpr(
        "catid AS category_id", "name AS flat_name", "image", "true AS in_feed"
    )
    return (
        categories.selectExpr("category_id", "name AS stored_name")
        .withColumn("placeholder", format_root_label("category_id"))
        .join(feed_categories, "category_id", "full")
        .selectExpr("category_id", state_expr, "stored_name", "flat_name", "image")
    )


def infer_missing_categories(
    listing_responses: DataFrame, categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Infer the hierarchy position of categories found in listing item paths but missing from the dimension.

    A valid path contains only ids, with no duplicates. The position comes from the latest path that gives the
    category a parent, falling back to the latest that starts with it. Items are counted per path before splitting.
    """
    path_ids_expr = (
        f"transform(split(path, '/'), segment -> {integer_from_text('segment')}) AS ids"
    )
    path_segments = materialize(
        parse_listings(repartition_if_small(listing_responses))
        .selectExpr(
            "fetched_at",
            "response_id",
            "posexplode(if(outcome = 'ok', items, NULL)) AS (pos, item)",
        )
        .select(
            struct(*OBSERVATION_ORDER).alias("seen"),
            expr("string(item.primary_category_path) AS path"),
        )
        .groupBy("path")
        .agg(F.max("seen").alias("seen"), count_distinct("seen").alias("sightings"))
        .selectExpr("seen", "sightings", path_ids_expr)
        .filter("size(array_distinct(array_compact(ids))) = size(ids)")
        .selectExpr("seen", "sightings", "posexplode(ids) AS (place, category_id)")
    )
    stored_ids = categories.selectExpr("category_id", "category_id AS stored_id")
    path_window = Window.partitionBy("seen").orderBy("place")
    position = struct(
        (col("place") + 1).alias("level"),
        lag("category_id").over(path_window).alias("parent_id"),
        last("stored_id", ignorenulls=True)
        .over(path_window)
        .alias("stored_ancestor_id"),
    )
    return (
        skew_safe_join(
            path_segments, stored_ids, ["category_id"], "left", salt_by=["seen"]
        )
        .withColumn("position", position)
        .filter("stored_id IS NULL")
        .groupBy("category_id")
        .agg(
            expr("max_by(position, (place > 0, seen)) AS position"),
            F.sum("sightings").alias("sighting_count"),
        )
        .join(products.groupBy("category_id").count(), "category_id", "left")
        .selectExpr(
            "category_id",
            "position.*",
            "sighting_count",
            "coalesce(count, 0) AS product_count",
        )
    )


def products_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product, enriched with its category name, root and breadcrumb where available."""
    # Breadcrumbs compress so well that Spark underestimates their size; the merge hint prevents a broadcast.
    category_details = (
        build_category_breadcrumbs(categories)
        .select("category_id", "chain_end", "top_id", "breadcrumb")
        .hint("merge")
        .join(
            categories.selectExpr("category_id", "name AS category_name"), "category_id"
        )
    )
    product_cols = ["id", "name", "price", "quantity_sold", "category_id"]
    return skew_safe_join(
        products.select(*product_cols),
        category_details,
        ["category_id"],
        "left",
        salt_by=["id"],
    ).selectExpr(
        *product_cols,
        "if(category_id IS NULL, 'none', coalesce(chain_end, 'unknown')) AS category_state",
        "category_name",
        "top_id",
        "breadcrumb",
    )


def roll_up_products_by_subtree(
    categories: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate product counts, units sold, revenue and price range over each category's subtree.

    Products are pre-aggregated per category, so only those aggregates are rolled up to the ancestors.
    """
    category_totals = products.groupBy("category_id").agg(
        count("*").alias("products"),
        F.sum("quantity_sold").alias("units"),
        expr("sum(price * quantity_sold) AS revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return (
        build_ancestor_chains(categories, "category_id", "parent_id")
        .join(category_totals, "category_id", "left")
        .selectExpr(
            *category_totals.columns[1:], "posexplode(chain) AS (distance, category_id)"
        )
        .groupBy("category_id")
        .agg(
            count("*").alias("category_count"),
            expr(
                "coalesce(sum(products) FILTER (WHERE distance = 0), 0) AS direct_products"
            ),
            expr("coalesce(sum(products), 0) AS product_count"),
            expr("coalesce(sum(units), 0) AS units_sold"),
            expr("coalesce(sum(revenue), 0) AS revenue"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def best_sellers(
    products: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by units sold in each category's subtree.

    A product in a subtree's top N is also in its own category's top N, so only those are propagated to ancestors.
    """
    product_cols = ["id", "name", "price", "quantity_sold"]
    sort_order = [desc("quantity_sold"), "id"]
    sold_products = products.filter(
        "quantity_sold > 0 AND category_id IS NOT NULL"
    ).select("category_id", *product_cols)
    top_per_category = top_n_per_key(
        sold_products, ["category_id"], sort_order, top_n, "sales_rank"
    )
    candidates = top_per_category.join(
        build_ancestor_chains(categories, "category_id", "parent_id"), "category_id"
    ).selectExpr("explode(chain) AS category_id", *product_cols)
    ranked = top_n_per_key(candidates, ["category_id"], sort_order, top_n, "sales_rank")
    return ranked.select("category_id", "sales_rank", *product_cols)
