"""Crawl monitoring reports: pending requests, fetch failures and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    when,
    window,
)

from shelfloom.catalog.captures import (
    CAPTURE_ORDER,
    SUCCEEDED,
    TRANSPORT_FAILURE,
    first_pages,
)
from shelfloom.catalog.listings import (
    PAGE_SIZE,
    get_latest_ok_pages,
    parse_ok_listings,
    sightings,
    unwrap_listings,
)
from shelfloom.functions.json_values import kind, parse
from shelfloom.functions.text import build_request_url
from shelfloom.operators.lineage import materialize
from shelfloom.operators.ordered import add_window_measures, sum_preceding
from shelfloom.operators.skew import skew_safe_join, repartition_if_small

CHILDREN_URL = "https://shop.example/api/categories?include=children&parent_id={id}"
LISTING_URL = (
    f"https://shop.example/api/listings?limit={PAGE_SIZE}&category={{id}}&page=1"
)

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8%, and stays small at low cardinality.
SKETCH_PRECISION = 14


def union_responses(
    category_responses: DataFrame, listing_responses: DataFrame
) -> DataFrame:
    """Union all responses, tagging each with a `kind` of `children` (null `page_no`) or `listing`."""
    return category_responses.withColumn("kind", lit("children")).unionByName(
        listing_responses.withColumn("kind", lit("listing")), allowMissingColumns=True
    )


def find_pending_requests(
    categories: DataFrame,
    category_responses: DataFrame,
    listing_responses: DataFrame,
    children_url: str = CHILDREN_URL,
    listing_url: str = LISTING_URL,
) -> DataFrame:
    """Return the URL to fetch for each stored category whose latest response is missing, failed or corrupt.

    Leaf categories need their first listing page; all others need their children. Valid JSON with the wrong
    schema is not pending, since a retry would return the same payload. URL templates use an `{id}` placeholder.
    """
    failure_expr = f"coalesce({TRANSPORT_FAILURE}, if({parse('body')} IS NULL, 'bad_json', NULL)) AS failure"
    attempts = (
        repartition_if_small(
            union_responses(category_responses, first_pages(listing_responses))
        )
        .selectExpr("category_id", "kind", *CAPTURE_ORDER, failure_expr)
        .distinct()
        .groupBy("category_id", "kind")
        .agg(
            count("*").alias("attempts"),
            F.max(struct(*CAPTURE_ORDER, "failure")).alias("latest"),
        )
    )
    url_expr = when(col("is_leaf"), build_request_url(listing_url, "category_id"))
    required_requests = categories.select(
        "category_id",
        expr("if(is_leaf, 'listing', 'children') AS kind"),
        url_expr.otherwise(build_request_url(children_url, "category_id")).alias("url"),
    )
    return (
        required_requests.join(attempts, ["category_id", "kind"], "left")
        .selectExpr(
            *required_requests.columns,
            "if(attempts IS NULL, 'missing', latest.failure) AS reason",
            "coalesce(attempts, 0) AS attempts",
            "latest.fetched_at AS last_fetched_at",
        )
        .filter("reason IS NOT NULL")
    )


def build_crawl_frontier(
    visits: DataFrame,
    category_responses: DataFrame,
    listing_responses: DataFrame,
    **url_templates: str,
) -> DataFrame:
    """Apply `find_pending_requests` to every category the crawl has visited, whether stored or not.

    To capture a whole shop from its home page, fetch these URLs, append the responses and crawl again until
    nothing is missing. A category that appears as both a leaf and a branch needs both requests.
    """
    visited_categories = visits.selectExpr(
        "id AS category_id", "is_leaf IS TRUE AS is_leaf"
    ).distinct()
    return find_pending_requests(
        visited_categories, category_responses, listing_responses, **url_templates
    )


def summarize_crawl_run_health(
    category_responses: DataFrame, listing_responses: DataFrame
) -> DataFrame:
    """Count requests per endpoint and run that succeeded on the first attempt, on a retry, or never."""
    request_keys = ["kind", "run_no", "category_id", "page_no"]
    return (
        union_responses(category_responses, listing_responses)
        .selectExpr(
            *request_keys,
            *CAPTURE_ORDER,
            f"{SUCCEEDED} AS succeeded",
            "coalesce(octet_length(body), 0) AS bytes",
        )
        .distinct()
        .groupBy(*request_keys)
        .agg(
            count("*").alias("captures"),
            F.min(struct(*CAPTURE_ORDER, "succeeded")).alias("first_try"),
            bool_or("succeeded").alias("ever_succeeded"),
            F.max("fetched_at").alias("ended_at"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy("kind", "run_no")
        .agg(
            F.sum("captures").alias("capture_count"),
            count("*").alias("request_count"),
            count_if("first_try.succeeded").alias("first_try_count"),
            expr(
                "count_if(ever_succeeded AND NOT first_try.succeeded) AS recovered_count"
            ),
            expr("count_if(NOT ever_succeeded) AS lost_count"),
            F.min("first_try.fetched_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("bytes").alias("body_bytes"),
        )
    )


def count_hourly_fetches(
    category_responses: DataFrame, listing_responses: DataFrame
) -> DataFrame:
    """Count captures by outcome per endpoint and UTC hour. Supports both batch and streaming input."""
    return (
        union_responses(category_responses, listing_responses)
        .selectExpr(
            "kind", "response_id", "fetched_at", "status", "error IS NULL AS answered"
        )
        .dropDuplicates(["kind", "response_id"])
        .groupBy("kind", window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("capture_count"),
            expr("count_if(answered AND status = 200) AS ok_count"),
            expr("count_if(answered AND status = 429) AS throttled_count"),
            expr(
                "count_if(answered AND (status IS NULL OR status NOT IN (200, 429))) AS http_errors"
            ),
            expr("count_if(NOT answered) AS network_errors"),
        )
    )


def find_failure_streaks(
    listing_responses: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed fetches of a category's first page, and when each ended.

    The count of preceding successes is the group key: a streak shares it with the success that ends it.
    """
    captures = first_pages(listing_responses).selectExpr(
        "category_id", *CAPTURE_ORDER, f"NOT {SUCCEEDED} AS failed"
    )
    return (
        add_window_measures(
            captures.distinct(),
            ["category_id"],
            CAPTURE_ORDER,
            stretch=sum_preceding(expr("int(NOT failed)")),
        )
        .groupBy("category_id", "stretch")
        .agg(
            min_by("response_id", struct(*CAPTURE_ORDER)).alias("first_response_id"),
            count_if("failed").alias("failure_count"),
            F.min("fetched_at").alias("started_at"),
            expr("max(fetched_at) FILTER (WHERE failed) AS last_failed_at"),
            expr("max(fetched_at) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .filter(f"failure_count >= {min_length}")
        .drop("stretch")
    )


def detect_payload_schema_drift(listing_responses: DataFrame) -> DataFrame:
    """Count items per run, field and JSON type, and report the first run in which the field had that type.

    Listings with malformed items are included, since those items are often caused by schema drift.
    """
    # Each item emits an extra row with a null field so item totals are computed in the same pass. Each delivery
    # is aggregated to counts before deduplication to avoid shuffling response bodies.
    capture_keys = ["response_id", "run_no"]
    counts = materialize(
        unwrap_listings(
            repartition_if_small(listing_responses.filter(SUCCEEDED)),
            "map<string, variant>",
        )
        .selectExpr(*capture_keys, "monotonically_increasing_id() AS delivery", "items")
        .selectExpr(*capture_keys, "delivery", "explode_outer(items) AS item")
        .selectExpr(
            *capture_keys,
            "delivery",
            "explode(array_append(map_entries(item), NULL)) AS entry",
        )
        .selectExpr(
            *capture_keys,
            "delivery",
            "entry.key AS field",
            f"{kind('entry.value')} AS json_kind",
        )
        .groupBy(*capture_keys, "delivery", "field", "json_kind")
        .count()
        .drop("delivery")
        .distinct()
        .groupBy("run_no", "field", "json_kind")
        .agg(F.sum("count").alias("item_count"))
    )
    totals = counts.filter("field IS NULL").selectExpr(
        "run_no", "item_count AS items_in_run"
    )
    return skew_safe_join(
        counts.filter("field IS NOT NULL"),
        totals,
        ["run_no"],
        "inner",
        salt_by=["field"],
    ).select(
        *counts.columns,
        expr("item_count / items_in_run AS item_share"),
        F.min("run_no")
        .over(Window.partitionBy("field", "json_kind"))
        .alias("first_run_no"),
    )


def page_one_shortfall(listing_responses: DataFrame) -> DataFrame:
    """Find listings that extend beyond page 1, based on the shop's stated total or on captured later pages."""
    listing_keys = ["listing_category_id", "run_no"]
    return (
        get_latest_ok_pages(listing_responses.filter("page_no >= 1"), ["id"])
        .selectExpr(
            *listing_keys,
            "page_no",
            "stated_total",
            "posexplode(products.id) AS (pos, id)",
        )
        .groupBy(*listing_keys, "id")
        .agg(
            expr("count_if(page_no = 1) AS on_first_page"),
            expr("max(stated_total) FILTER (WHERE page_no = 1) AS stated_total"),
            expr("count_if(page_no > 1 AND pos = 0) AS later_pages_led"),
        )
        .groupBy(*listing_keys)
        .agg(
            F.sum("on_first_page").alias("first_page_items"),
            F.max("stated_total").alias("stated_total"),
            F.sum("later_pages_led").alias("later_pages"),
            expr("count_if(id IS NOT NULL AND on_first_page = 0) AS missed_products"),
        )
        .filter(
            "first_page_items > 0 AND (stated_total > first_page_items OR missed_products > 0)"
        )
    )


def approx_distinct_products(listing_responses: DataFrame) -> DataFrame:
    """Count observations and estimate distinct products per listing category, per run and overall (even if 0).

    One HyperLogLog sketch of product ids is built per category and run, then merged for the broader scopes.
    """
    scopes_expr = "stack(3, 'category', listing_category_id, 'run', bigint(run_no), 'all', 0L) AS (scope, scope_id)"
    placeholder_row = listing_responses.sparkSession.sql(
        "SELECT 'all', 0L, 0L, binary(NULL)"
    )
    return (
        parse_ok_listings(listing_responses, ["id"])
        .selectExpr(
            "response_id", "listing_category_id", "run_no", "products.id AS ids"
        )
        .distinct()
        .selectExpr("listing_category_id", "run_no", "explode_outer(ids) AS id")
        .filter("id IS NOT NULL")
        .groupBy("listing_category_id", "run_no")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"),
        )
        .selectExpr(scopes_expr, "sightings", "sketch")
        .union(placeholder_row)
        .groupBy("scope", "scope_id")
        .agg(
            F.sum("sightings").alias("sighting_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("product_estimate"),
        )
    )


def find_listing_category_mismatches(
    listing_responses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find listings with products from a different primary category, and classify how the two are related."""
    pair_keys = ["listing_category_id", "primary_category_id"]
    mismatches = materialize(
        sightings(listing_responses)
        .selectExpr(
            "listing_category_id",
            "category_id AS primary_category_id",
            "id",
            "response_id",
            "pos",
        )
        .filter("listing_category_id != primary_category_id")
        .distinct()
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("sighting_count"),
            count_distinct("id").alias("product_count"),
        )
    )
    enriched = mismatches
    for side in ("listing", "primary"):
        parent_lookup = categories.selectExpr(
            f"category_id AS {side}_category_id", f"struct(parent_id) AS {side}_row"
        )
        enriched = skew_safe_join(
            enriched, parent_lookup, [f"{side}_category_id"], "left", salt_by=pair_keys
        )
    relation_expr = """CASE
        WHEN listing_row IS NULL OR primary_row IS NULL THEN 'unknown'
        WHEN listing_row.parent_id = primary_category_id THEN 'parent_child'
        WHEN primary_row.parent_id = listing_category_id THEN 'parent_child'
        WHEN listing_row.parent_id = primary_row.parent_id THEN 'siblings'
        ELSE 'other' END AS relation"""
    return enriched.selectExpr(*mismatches.columns, relation_expr)
