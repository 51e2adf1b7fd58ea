"""Check each streaming job's output on the odd_shop dataset across micro-batches, a restart and a redelivery."""

import os
import time

import pyarrow.parquet as pq
import pytest

from shelfloom.schemas import DIM_CATEGORY, PRODUCT_RECORD, RECORD_ORIGIN
from shelfloom.sources.inputs import read_table, stream_table
from shelfloom.streaming import listings, loading, monitoring
from shelfloom.streaming.running import get_stream_rejects_table
from tests.brute_force import streams as expected
from tests.brute_force.values import key_by
from tests.builders import make_arrow_table
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.stopping import stopped_at


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a runner that streams each table's rows through a job and returns the final result.

    The job processes the first third of the rows. It is interrupted just after a write for the second third,
    before Spark commits that batch to the checkpoint. On restart it replays that batch, then processes the last
    third and a redelivery of the first. Each run's input files have modification times 60 days earlier than the
    previous run's, as can happen when files are copied with their timestamps preserved.
    """

    def run_with_restart(job, stop_after, **rows_by_table):
        def write_input_files(delivery_id, chunk):
            for name, rows in rows_by_table.items():
                path = tmp_path / f"{name}.parquet" / f"{delivery_id}.parquet"
                path.parent.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(
                        name,
                        rows[len(rows) * chunk // 3 : len(rows) * (chunk + 1) // 3],
                    ),
                    path,
                )
                mtime = time.time() - min(delivery_id, 3) * 60 * 86_400 + delivery_id
                os.utime(path, (mtime, mtime))

        def run_job():
            return job(
                *(
                    stream_table(spark, str(tmp_path), name, files_per_batch=1)
                    for name in rows_by_table
                )
            )

        write_input_files(1, chunk=0)
        assert not run_job().rows.isEmpty()
        write_input_files(2, chunk=1)
        with stopped_at(stop_after, finished=True):
            run_job()
        write_input_files(3, chunk=2)
        write_input_files(4, chunk=0)
        return run_job().rows

    return run_with_restart


def test_stream_load_products(spark, odd_shop, warehouse, follow):
    initial_df = read_table(spark, odd_shop.data_dir, "products")
    products_df = follow(
        lambda files_df: loading.stream_load_products(files_df, warehouse, initial_df),
        stop_after="^/products/",
        product_files=sorted(odd_shop.table("product_files"), key=key_by("file_id")),
    )
    assert_same_rows(
        collect_rows(products_df),
        expected.stream_load_products(odd_shop),
        products_df.columns,
    )
    bad_file_ids = [
        file["file_id"]
        for file in odd_shop.product_files
        if file["spoiled"] or file["outcome"] == "bad_json"
    ]
    assert collect_sorted_values(
        get_stream_rejects_table(warehouse, "stream_load_products").read(), "source_id"
    ) == sorted(bad_file_ids)


def test_stream_load_categories(spark, odd_shop, warehouse, follow):
    initial_df = read_table(spark, odd_shop.data_dir, "dim_category")
    follow(
        lambda files_df: loading.stream_load_categories(
            files_df, warehouse, initial_df
        ),
        stop_after="^/dim_category/",
        taxonomy_files=sorted(odd_shop.table("taxonomy_files"), key=key_by("file_id")),
    )
    inserted_df = (
        warehouse.table("dim_category", DIM_CATEGORY.columns)
        .read(RECORD_ORIGIN)
        .filter("pos IS NOT NULL")
    )
    assert_same_rows(
        collect_rows(inserted_df),
        expected.stream_load_categories(odd_shop),
        inserted_df.columns,
    )


def test_stream_stage_listings(odd_shop, warehouse, follow):
    staged_df = follow(
        lambda responses_df: listings.stream_stage_listings(responses_df, warehouse),
        stop_after="^/staged_captures/",
        listing_responses=odd_shop.table("listing_responses"),
    )
    columns = ["listing_category_id", "pos", "response_id", *PRODUCT_RECORD]
    assert_same_rows(
        collect_rows(staged_df), expected.stream_stage_listings(odd_shop), columns
    )
    expected_rejects = sorted(
        key_by("response_id", "outcome")(page)
        for page in odd_shop.first_pages
        if page["outcome"] != "ok"
    )
    assert (
        collect_sorted_values(
            get_stream_rejects_table(warehouse, "stream_stage_listings").read(),
            "source_id",
            "reason",
        )
        == expected_rejects
    )


def test_stream_latest_offers(odd_shop, warehouse, follow):
    offers_df = follow(
        lambda responses_df: listings.stream_latest_offers(responses_df, warehouse),
        stop_after="^/latest_offers/",
        listing_responses=odd_shop.table("listing_responses"),
    )
    assert_same_rows(
        collect_rows(offers_df),
        expected.stream_latest_offers(odd_shop),
        offers_df.columns,
    )


@pytest.mark.parametrize("stop_after", ["^/price_drops/", "^/last_prices/"])
def test_stream_price_drops(odd_shop, warehouse, follow, stop_after):
    alerts_df = follow(
        lambda responses_df: listings.stream_price_drops(responses_df, warehouse),
        stop_after,
        listing_responses=sorted(
            odd_shop.table("listing_responses"), key=key_by("response_id")
        ),
    )
    assert_same_rows(
        collect_rows(alerts_df),
        expected.stream_price_drops(odd_shop),
        alerts_df.columns,
    )


def test_stream_fetch_health(odd_shop, warehouse, follow):
    counts_df = follow(
        lambda *response_dfs: monitoring.stream_fetch_health(*response_dfs, warehouse),
        stop_after="^/fetch_health/",
        category_responses=odd_shop.table("category_responses"),
        listing_responses=odd_shop.table("listing_responses"),
    )
    assert_same_rows(
        collect_rows(counts_df),
        expected.stream_fetch_health(odd_shop),
        counts_df.columns,
    )
