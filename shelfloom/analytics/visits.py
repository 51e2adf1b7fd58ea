"""Crawl coverage and traversal analytics. `visits` holds the rows of a taxonomy snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shelfloom.catalog.captures import first_pages, get_latest_captures
from shelfloom.catalog.children import parse_children
from shelfloom.catalog.listings import build_products_array_sql, parse_listings
from shelfloom.operators.graphs import find_cyclic_components
from shelfloom.operators.lineage import materialize
from shelfloom.operators.ordered import add_window_measures, sum_preceding
from shelfloom.operators.skew import skew_safe_join

# Greater than any child position, so appending it to `visit_order` gives a key that sorts after the whole subtree.
_SUBTREE_EXIT_POS = 2**31


def number_visits_preorder(visits: DataFrame) -> DataFrame:
    """Number the visits in pre-order, so that a subtree is the range from `visit_no` to `last_visit_no`.

    Each visit emits an entry event before its subtree and an exit event after it. A single running count
    of entry events then gives both bounds of every range.
    """
    events = visits.selectExpr(
        "visit_order", "id", "level", "explode(array(true, false)) AS entering"
    ).withColumn(
        "moment",
        expr(
            f"if(entering, visit_order, concat(visit_order, array({_SUBTREE_EXIT_POS}L)))"
        ),
    )
    ranges = materialize(
        add_window_measures(
            events, [], ["moment"], entered=sum_preceding(expr("int(entering)"))
        )
        .groupBy("visit_order", "id", "level")
        .agg(
            F.min("entered").alias("visit_no"),
            expr("max(entered) - 1 AS last_visit_no"),
        )
    )
    children = ranges.withColumn(
        "parent_order", expr("slice(visit_order, 1, level - 1)")
    )
    parents = ranges.selectExpr(
        "visit_order AS parent_order", "visit_no AS parent_visit_no"
    )
    return skew_safe_join(
        children, parents, ["parent_order"], "left", salt_by=["visit_no"]
    ).select("visit_no", "id", "level", "parent_visit_no", "last_visit_no")


def find_repeated_visits(visits: DataFrame) -> DataFrame:
    """Find categories visited more than once, flagging where an earlier root placeholder masks the real name."""
    return (
        visits.groupBy("id")
        .agg(
            count("*").alias("visit_count"),
            expr("count(DISTINCT visit_order[0]) AS root_count"),
            expr("min_by(struct(name, level), visit_order) AS earliest"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
        )
        .filter("visit_count > 1")
        .selectExpr(
            "id",
            "visit_count",
            "root_count",
            "earliest.name AS first_name",
            "earliest.level AS first_level",
            "min_level",
            "max_level",
            "CASE WHEN earliest.level = 1 THEN 'first' WHEN min_level = 1 THEN 'later' ELSE 'none' END AS placeholder",
        )
    )


def find_unreached_categories(
    visits: DataFrame,
    category_responses: DataFrame,
    categories: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Find stored categories that the crawl did not visit, with the `cause` and product count for each."""
    visited = visits.groupBy("id").agg(expr("bool_and(is_leaf IS TRUE) AS always_leaf"))
    response_outcomes = parse_children(
        get_latest_captures(category_responses)
    ).selectExpr("category_id AS id", "outcome IN ('ok', 'empty') AS answered")
    visited = materialize(visited.join(response_outcomes, "id", "left"))
    unreached = categories.join(
        visited.selectExpr("id AS category_id"), "category_id", "left_anti"
    )
    cause_sql = """CASE
        WHEN parent_id IS NULL THEN 'no_parent'
        WHEN always_leaf IS NULL THEN 'parent_unreached'
        WHEN always_leaf THEN 'parent_is_leaf'
        WHEN answered THEN 'dropped'
        ELSE 'parent_failed' END AS cause"""
    return (
        skew_safe_join(
            unreached,
            visited.withColumnRenamed("id", "parent_id"),
            ["parent_id"],
            "left",
            salt_by=["category_id"],
        )
        .join(products.groupBy("category_id").count(), "category_id", "left")
        .selectExpr(
            "category_id",
            "name",
            "parent_id",
            cause_sql,
            "coalesce(count, 0) AS product_count",
        )
    )


def compute_leaf_coverage(visits: DataFrame, listing_responses: DataFrame) -> DataFrame:
    """For each root, count leaves by the outcome of their latest first page, and the distinct products found."""
    leaves = (
        visits.filter("is_leaf")
        .selectExpr("visit_order[0] AS root_id", "id AS category_id")
        .distinct()
    )
    pages = parse_listings(
        get_latest_captures(first_pages(listing_responses)), ["id"]
    ).selectExpr(
        "category_id",
        "outcome",
        f"if(outcome = 'ok', {build_products_array_sql(['id'])}.id, NULL) AS product_ids",
    )
    # The explode yields one row per product, so count each leaf only on its first row.
    measures = {
        "leaf_count": "count_if(counts_leaf)",
        "ok_leaves": "count_if(counts_leaf AND outcome = 'ok')",
        "empty_leaves": "count_if(outcome = 'empty')",
        "failed_leaves": "count_if(outcome NOT IN ('ok', 'empty'))",
        "missing_leaves": "count_if(outcome IS NULL)",
        "product_count": "count(DISTINCT product_id)",
    }
    coverage = (
        skew_safe_join(
            leaves, materialize(pages), ["category_id"], "left", salt_by=["root_id"]
        )
        .selectExpr(
            "root_id", "outcome", "posexplode_outer(product_ids) AS (pos, product_id)"
        )
        .withColumn("counts_leaf", expr("coalesce(pos, 0) = 0"))
        .groupBy("root_id")
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    return (
        visits.filter("level = 1")
        .selectExpr("id AS root_id")
        .join(coverage, "root_id", "left")
        .fillna(0)
    )


def find_taxonomy_cycles(edges: DataFrame) -> DataFrame:
    """Find categories on cycles, grouped by strongly connected component. An unguarded crawl loops forever on these."""
    graph_edges = edges.filter("is_leaf IS NOT TRUE").selectExpr(
        "requested_id AS src", "id AS dst"
    )
    members = find_cyclic_components(graph_edges)
    components = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_safe_join(
        members, components, ["component"], "inner", salt_by=["id"]
    ).selectExpr("id AS category_id", "group_id", "group_size")
