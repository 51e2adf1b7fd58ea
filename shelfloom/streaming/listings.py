"""Streaming jobs that update the staging folder, latest offers and price alerts from listing responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, max_by, struct, when

from shelfloom.catalog.captures import CAPTURE_ORDER, first_pages, get_latest_captures
from shelfloom.catalog.listings import (
    OBSERVATION_ORDER,
    parse_listings,
    explode_products,
    sightings,
)
from shelfloom.catalog.rejects import build_capture_rejects
from shelfloom.functions.text import excerpt
from shelfloom.operators.lineage import materialize, materialize_measured
from shelfloom.operators.ordered import max_preceding, add_window_measures
from shelfloom.operators.picking import first_per_key, last_per_key
from shelfloom.operators.skew import repartition_if_small
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.schemas import DECIMAL, STAGED_PRODUCTS, Columns
from shelfloom.session import run_concurrently
from shelfloom.sources.tables import KeyedTable
from shelfloom.sources.warehouse import Warehouse
from shelfloom.streaming.running import (
    drain,
    write_streaming_aggregate,
    get_stream_rejects_table,
)

LAST_PRICES: Columns = {"id": "bigint", "fetched_at": "timestamp", "price": DECIMAL}

PRICE_DROPS: Columns = {
    "id": "bigint",
    "response_id": "bigint",
    "listing_category_id": "bigint",
    "fetched_at": "timestamp",
    "old_price": DECIMAL,
    "new_price": DECIMAL,
}


def stream_stage_listings(responses: DataFrame, warehouse: Warehouse) -> JobResult:
    """Stage the latest usable first page for each category, regardless of arrival order."""
    job_name = "stream_stage_listings"
    staging = warehouse.staging

    def process_batch(batch_df: DataFrame, _batch_id: int) -> int:
        classified_df = materialize(_select_latest_ok_and_skipped(batch_df))
        newer_df = _filter_newer_than_staged(
            classified_df.filter("outcome = 'ok'").select(*batch_df.columns),
            staging.captures,
        )
        products_df, metrics = materialize_measured(
            explode_products(newer_df).select(*STAGED_PRODUCTS), count=count("*")
        )
        rejects_df = build_capture_rejects(
            classified_df.filter("outcome != 'ok'").withColumnRenamed(
                "body", "excerpt"
            ),
            "listing",
        )
        run_concurrently(
            warehouse.spark,
            lambda: staging.replace(products_df),
            lambda: get_stream_rejects_table(warehouse, job_name).replace(rejects_df),
        )
        return metrics["count"]

    staged_count = drain(first_pages(responses), warehouse, job_name, process_batch)
    return finish_job(job_name, staging.read(), staged_rows=staged_count)


def latest_offers(responses: DataFrame) -> DataFrame:
    """Return each product's latest offer, first and last seen times and price range, from batch or streaming input.

    Every aggregate is a min or a max, so late and duplicate captures need no special handling.
    """
    offer = struct("name", "price", "quantity_sold", "listing_category_id")
    return (
        sightings(responses)
        .groupBy("id")
        .agg(
            max_by(offer, struct(*OBSERVATION_ORDER)).alias("offer"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .selectExpr("id", "offer.*", "* EXCEPT (id, offer)")
    )


def stream_latest_offers(responses: DataFrame, warehouse: Warehouse) -> JobResult:
    """Incrementally update the `latest_offers` table."""
    return write_streaming_aggregate(
        latest_offers(responses), ["id"], warehouse, "latest_offers"
    )


def stream_price_drops(responses: DataFrame, warehouse: Warehouse) -> JobResult:
    """Append an alert to `price_drops` whenever a product is observed below its last known price.

    Captures are processed in `response_id` order, ignoring any that are no newer than the product's last known
    price. Last known prices are stored in a table because updating per-key streaming state would send all
    observations of a sponsored product (a hot key) to one task. Alerts are written before the stored prices are
    updated, so a replay produces the same alerts without inserting duplicates.
    """
    job_name = "stream_price_drops"
    alerts = warehouse.table("price_drops", PRICE_DROPS)
    last_prices = warehouse.keyed_table("last_prices", LAST_PRICES, ["id"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> int:
        in_order_df, lower_bounds = materialize_measured(
            _filter_in_order_observations(batch_df, last_prices),
            response_id=F.min("response_id"),
        )
        # Alerts at or above this response id exist only on a replay. Parquet statistics let the scan skip older ones.
        recent_alerts_df = alerts.read().filter(
            col("response_id") >= lit(lower_bounds["response_id"])
        )
        price_drops_df = (
            in_order_df.filter("price < old_price")
            .withColumnRenamed("price", "new_price")
            .select(*PRICE_DROPS)
        )
        append_result = alerts.append(
            price_drops_df.join(recent_alerts_df, ["id", "response_id"], "left_anti")
        )
        last_prices.replace(
            last_per_key(in_order_df.select(*LAST_PRICES), ["id"], ["fetched_at"])
        )
        return append_result.count

    alert_count = drain(responses, warehouse, job_name, process_batch)
    return finish_job(job_name, alerts.read(), alerts=alert_count)


def _select_latest_ok_and_skipped(batch_df: DataFrame) -> DataFrame:
    """Return the latest ok capture per category, plus every non-ok capture with its body truncated to an excerpt."""
    is_ok = expr("outcome = 'ok'")
    classified_df = (
        parse_listings(repartition_if_small(batch_df))
        .select(
            *batch_df.columns,
            "outcome",
            when(~is_ok, col("response_id")).alias("skipped_id")
        )
        .withColumn("body", when(is_ok, col("body")).otherwise(excerpt("body")))
    )
    return get_latest_captures(classified_df, ["category_id", "skipped_id"])


def _filter_newer_than_staged(
    captures: DataFrame, staged_captures: KeyedTable
) -> DataFrame:
    """Filter `captures` (one per category) to those newer than the category's staged capture, if any."""
    version = struct(*CAPTURE_ORDER)
    staged_df = staged_captures.read_keys(
        captures.selectExpr("category_id AS listing_category_id")
    )
    staged_versions_df = staged_df.select(
        col("listing_category_id").alias("category_id"), version.alias("held")
    )
    return (
        captures.join(staged_versions_df, "category_id", "left")
        .filter(isnull("held") | (version > col("held")))
        .drop("held")
    )


def _filter_in_order_observations(
    batch_df: DataFrame, last_prices: KeyedTable
) -> DataFrame:
    """Return observations newer than all earlier arrivals for their product, with the prior price as `old_price`."""
    observations_df = sightings(batch_df).select(
        "id", *OBSERVATION_ORDER, "listing_category_id", "price"
    )
    deduplicated_df = materialize(
        first_per_key(observations_df, ["id", "response_id"], ["pos"])
    )
    # A stored price has a null response id, so it sorts first. Ties on `fetched_at` go to the earlier arrival.
    stored_prices_df = last_prices.read_keys(deduplicated_df.select("id").distinct())
    versioned_price = expr(
        "struct(fetched_at, response_id IS NULL AS stored, ~response_id AS earlier, price)"
    )
    return (
        add_window_measures(
            deduplicated_df.unionByName(stored_prices_df, allowMissingColumns=True),
            ["id"],
            ["response_id"],
            newest=max_preceding(versioned_price),
        )
        .filter(
            "response_id IS NOT NULL AND (newest IS NULL OR fetched_at > newest.fetched_at)"
        )
        .selectExpr(*deduplicated_df.columns, "newest.price AS old_price")
    )
