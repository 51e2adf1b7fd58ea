"""Replay the crawl from captures, replacing each request with a join against the response table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from shelfloom.catalog.captures import first_pages, get_latest_captures
from shelfloom.catalog.children import CHILD_FIELDS, explode_children, parse_children
from shelfloom.catalog.links import extract_root_ids
from shelfloom.catalog.listings import explode_products
from shelfloom.catalog.rejects import build_capture_rejects, build_reject_rows
from shelfloom.functions.text import CATEGORY_LINK, excerpt, format_root_label
from shelfloom.operators.lineage import materialize
from shelfloom.operators.skew import fits_broadcast
from shelfloom.operators.trees import expand_descendants
from shelfloom.schemas import SNAPSHOT, STAGED_PRODUCTS
from shelfloom.session import run_concurrently

MAX_LEVEL = 100


@dataclass(frozen=True)
class CrawlResult:
    """The result of traversing the category tree.

    `visits` has the snapshot columns. `rejects` lists each dropped cycle and each category that could
    not be expanded because its capture is missing or unusable.
    """

    visits: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class ListingsResult:
    """First-page results for leaf categories: the `products` to stage, and `rejects` for leaves that yield none."""

    products: DataFrame
    rejects: DataFrame


def crawl_taxonomy(
    pages: DataFrame,
    responses: DataFrame,
    link_pattern: str = CATEGORY_LINK,
    max_level: int = MAX_LEVEL,
) -> CrawlResult:
    """Traverse the taxonomy from every category linked in `pages`, using each category's latest capture.

    A category that is reached twice is visited twice, along with its subtree. A category with a missing or
    unusable capture is kept but not expanded.
    """
    return crawl_from_roots(extract_root_ids(pages, link_pattern), responses, max_level)


def crawl_from_roots(
    roots: DataFrame, responses: DataFrame, max_level: int = MAX_LEVEL
) -> CrawlResult:
    """Traverse the taxonomy as in `crawl_taxonomy`, starting from the distinct `id`s in `roots`."""
    latest_captures = parse_children(get_latest_captures(responses.drop("url")))
    child_rows = explode_children(
        latest_captures.withColumn(
            "excerpt", when(expr("outcome != 'ok'"), excerpt("body"))
        ),
        keep=[
            "category_id AS requested_id",
            "response_id",
            "status",
            "outcome",
            "excerpt",
        ],
        keep_childless=True,
    )
    roots, child_rows = run_concurrently(
        roots.sparkSession, lambda: materialize(roots), lambda: materialize(child_rows)
    )
    edges = child_rows.filter("pos IS NOT NULL").select(
        "requested_id", "response_id", "pos", *CHILD_FIELDS
    )
    return _crawl(roots, child_rows, expand_descendants(roots, edges, max_level))


def fetch_listings(leaves: DataFrame, responses: DataFrame) -> ListingsResult:
    """Parse the latest first page of each distinct `id` in `leaves`, with no fallback to an older one on failure."""
    listing_rows = _flatten_leaves(leaves, responses)
    return ListingsResult(
        products=listing_rows.filter("pos IS NOT NULL").select(*STAGED_PRODUCTS),
        rejects=build_capture_rejects(
            listing_rows.filter("pos IS NULL"), "listing", "listing_category_id"
        ),
    )


def _crawl(
    roots: DataFrame, child_rows: DataFrame, descendants: DataFrame
) -> CrawlResult:
    root_visits = roots.withColumn("name", format_root_label("id")).selectExpr(
        "array(id) AS visit_order", "id", "name", "1 AS level", "false AS is_leaf"
    )
    visits = (
        descendants.filter("NOT closes_cycle")
        .select(*SNAPSHOT)
        .unionByName(root_visits, allowMissingColumns=True)
    )

    requested_ids = (
        visits.filter("is_leaf IS NOT TRUE").selectExpr("id AS requested_id").distinct()
    )
    failed_requests = (
        requested_ids.join(
            child_rows.filter("pos IS NULL OR pos = 0"), "requested_id", "left"
        )
        .fillna({"outcome": "missing"})
        .filter("outcome NOT IN ('ok', 'empty')")
    )
    cycle_rejects = build_reject_rows(
        descendants.filter("closes_cycle")
        .select("response_id", "requested_id", "id")
        .distinct(),
        "children",
        source_id="response_id",
        source_key="requested_id",
        reason="'cycle'",
        excerpt="concat('child ', id, ' is already on the path')",
    )
    return CrawlResult(
        visits,
        build_capture_rejects(failed_requests, "children", "requested_id").union(
            cycle_rejects
        ),
    )


def _flatten_leaves(leaves: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per product of each leaf, or one row with a null `pos` for a leaf without products.

    Only the response bodies for these leaves are parsed. If the leaves can be broadcast, only those are shuffled.
    """
    leaf_ids = leaves.selectExpr("id AS category_id")
    captures = first_pages(responses).drop("url")
    if fits_broadcast(leaf_ids):
        captures = captures.join(broadcast(leaf_ids), "category_id", "left_semi")
    # The bodies are already partitioned by the join key, so hint a sort-merge join to avoid broadcasting them.
    leaf_captures = leaf_ids.distinct().join(
        get_latest_captures(captures).hint("merge"), "category_id", "left"
    )
    keep = [
        "category_id AS listing_category_id",
        "response_id",
        "fetched_at",
        "status",
        "if(response_id IS NULL, 'missing', outcome) AS outcome",
        "if(outcome = 'ok', NULL, excerpt) AS excerpt",
    ]
    return materialize(
        explode_products(
            leaf_captures.withColumn("excerpt", excerpt("body")),
            keep,
            keep_skipped=True,
        )
    )
