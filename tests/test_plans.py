"""Tests for physical plan properties that determine performance at scale but are not visible in query results."""

import os
import re

import pyarrow.parquet as pq
import pytest

from shelfloom.analytics.changes import price_history
from shelfloom.analytics.staged_files import conflicting_product_records
from shelfloom.catalog.listings import sightings
from shelfloom.catalog.records import product_records
from shelfloom.operators import lineage, trees
from shelfloom.operators.skew import repartition_if_small
from shelfloom.queries import all_queries
from shelfloom.sources import tables
from shelfloom.sources.inputs import read_table, stream_table
from shelfloom.streaming import listings
from tests.builders import make_arrow_table, file, item, product_record, response
from tests.comparing import settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan_of(spark, sample_shop, explain):
    """A function that returns a query's plan as if its input were large enough to need no repartitioning."""
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        yield lambda name: explain(all_queries()[name](spark, sample_shop.data_dir))


@pytest.fixture
def written_plans(monkeypatch):
    """A list that records the physical plan of every table write."""
    plans, original_write = [], lineage.write_measured

    def write_spy(df, path, **measures):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path, **measures)

    for module in (lineage, tables):
        monkeypatch.setattr(module, "write_measured", write_spy)
    return plans


def get_shuffle_input_columns(plan):
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    ("name", "shuffle_count"),
    [
        ("check_product_records", 0),
        ("scan_product_files", 0),
        ("children_outcomes", 1),
        ("listing_outcomes", 1),
        ("ignored_product_changes", 1),
        ("first_listing_page", 2),
        ("listing_rank_changes", 2),
        ("units_sold_between_runs", 2),
        ("approx_distinct_products", 3),
        ("page_one_shortfall", 3),
    ],
)
def test_json_is_parsed_once_in_the_jvm_and_never_shuffled(
    plan_of, name, shuffle_count
):
    plan = plan_of(name)
    assert plan.count("parseJson(") == 1
    assert "Python" not in plan
    assert len(get_shuffle_input_columns(plan)) == shuffle_count
    assert not any(
        re.search(r"\b(body|content|document)#", columns)
        for columns in get_shuffle_input_columns(plan)
    )


def test_flatten_listings_shuffles_only_bodies_of_duplicate_responses(plan_of):
    plan = plan_of("flatten_listings")
    assert len(get_shuffle_input_columns(plan)) == 1
    unshuffled_plan, _, shuffled_plan = plan.partition("\n\n")[0].partition(
        " Exchange "
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan


def test_conflict_detection_parses_shuffles_and_sorts_unaggregated_records_once(
    plan_of, written_plans
):
    plan = plan_of("conflicting_product_records")
    (shuffled_columns,) = get_shuffle_input_columns(plan)
    assert not re.search(r"\b(min|max|content|record)#", shuffled_columns)
    assert plan.count(") Sort\n") == 1
    assert "Broadcast" not in plan
    assert (
        sum(plan_text.count("parseJson(") for plan_text in (*written_plans, plan)) == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_product_records_are_preaggregated_by_file_before_final_shuffle(
    table, explain
):
    files_df = table(
        "product_files",
        *(file(file_id, [product_record(7, file_id)]) for file_id in range(50)),
    )
    plan = explain(conflicting_product_records(product_records(files_df)))
    (file_shuffle_columns,) = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(batch_id#\w+, id#\w+, file_id#",
        plan,
    )
    assert "sku#" in file_shuffle_columns
    assert (
        "min#" in get_shuffle_input_columns(plan)[-1]
        and "file_id#" not in get_shuffle_input_columns(plan)[-1]
    )


def test_extract_links_scans_html_once_without_shuffle(plan_of):
    plan = plan_of("extract_links")
    assert (plan.count("(script|style)"), get_shuffle_input_columns(plan)) == (1, [])
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


def test_page_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(page_no,1)" in plan_of("listing_rank_changes")


@pytest.mark.parametrize("name", ["best_sellers", "first_listing_page"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == plan.count(") Window\n")
        > 0
    )


def test_price_history_shuffles_observations_in_one_plan_then_only_slice_boundaries(
    spark, sample_shop, explain, written_plans
):
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        merge_plan = explain(
            price_history(read_table(spark, sample_shop.data_dir, "listing_responses"))
        )
    (per_slice_plan,) = written_plans
    assert (per_slice_plan.count("Exchange "), per_slice_plan.count("FileScan")) == (
        3,
        1,
    )
    assert merge_plan.count(") Scan parquet") == 2
    assert "Exchange" not in merge_plan.partition("BroadcastExchange")[0]


def test_small_tree_traversal_uses_one_join_per_level(spark, written_plans):
    edges_df = spark.range(2).selectExpr(
        "id AS requested_id", "0 AS pos", "id + 1 AS id", "false AS is_leaf"
    )
    trees.expand_descendants(spark.range(1), edges_df, max_level=9)
    assert [plan.count("Join ") for plan in written_plans] == [trees.STEPS_DOWN]


@pytest.mark.parametrize(("threshold", "passes"), [("100k", 3), ("-1", 9)])
def test_large_tree_traversal_reads_names_only_in_last_iteration(
    spark, written_plans, threshold, passes
):
    chain_df = spark.range(8).selectExpr(
        "id AS requested_id", "0 AS pos", "id + 1 AS id", "id = 7 AS is_leaf"
    )
    edges_df = lineage.materialize(
        chain_df.selectExpr("*", "repeat(id, 50000) AS name")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        descendants_df = trees.expand_descendants(spark.range(1), edges_df, max_level=9)
    assert ["name#" in plan for plan in written_plans if "AS level" in plan] == [
        False
    ] * (passes - 1) + [True]
    assert sorted(descendants_df.select("level", "name").collect()) == [
        (node + 1, str(node) * 50000) for node in range(1, 9)
    ]


@pytest.mark.parametrize(
    "job", [listings.stream_stage_listings, listings.stream_price_drops]
)
def test_stream_ranks_only_stored_keys_present_in_micro_batch(
    spark, warehouse, tmp_path, written_plans, job
):
    (input_dir := tmp_path / "listing_responses.parquet").mkdir()
    for batch_no in (1, 2, 3):
        batch = make_arrow_table(
            "listing_responses", [response(batch_no, 11, [item(1, 9 - batch_no)])]
        )
        pq.write_table(batch, input_dir / f"{batch_no}.parquet")
        os.utime(input_dir / f"{batch_no}.parquet", (batch_no, batch_no))
    job(
        stream_table(spark, str(tmp_path), "listing_responses", files_per_batch=1),
        warehouse,
    )
    ranking_plans = [
        plan
        for plan in written_plans
        if "rank(write" in plan and "list_paths" not in plan
    ]
    assert len(ranking_plans) >= 2 and all(
        "LeftSemi" in plan.rpartition("rank(write")[2] for plan in ranking_plans
    )
    assert all(
        "GreaterThanOrEqual(response_id" in plan
        for plan in written_plans
        if "LeftAnti" in plan
    )


def test_repartitions_only_small_inputs(spark, sample_shop):
    responses_df = read_table(spark, sample_shop.data_dir, "listing_responses")
    assert repartition_if_small(responses_df) is not responses_df
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert repartition_if_small(responses_df) is responses_df


def test_record_validation_codegen_stays_under_jit_limit(spark, sample_shop, explain):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain(
            sightings(read_table(spark, sample_shop.data_dir, "listing_responses")),
            "codegen",
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )
