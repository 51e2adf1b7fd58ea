"""Test every exact query against brute-force and SQL reference implementations."""

import importlib
import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal, localcontext

import duckdb
import pytest

from shelfloom.queries import all_queries
from shelfloom.schemas import INPUT_TABLES
from tests.brute_force.values import EXACT_DECIMAL_CONTEXT
from tests.comparing import assert_same_rows, paths_of_large_data, settings

# These queries return approximate results; test_estimates.py checks their error bounds.
APPROXIMATE_QUERY_NAMES = (
    "approx_distinct_products",
    "approx_facet_words",
    "approx_price_quantiles",
    "estimate_product_price",
    "estimate_units_sold",
    "predict_product_category",
    "product_segments",
)
# These queries return JSON text, which is parsed before comparison. Both values and order must match.
EXPORT_QUERY_NAMES = ("export_listing_files", "export_taxonomy_files")
EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name not in APPROXIMATE_QUERY_NAMES
}


def get_matching_module(query_name, package):
    """Import the module in `package` with the same name as the query's module."""
    return importlib.import_module(
        EXACT_QUERIES[query_name].__module__.replace("shelfloom.queries", package)
    )


def check_against_brute_force(query_name, result, shop):
    rows = result.to_pylist()
    for row in rows if query_name in EXPORT_QUERY_NAMES else ():
        row["content"] = json.loads(
            row["content"], parse_float=Decimal, object_pairs_hook=list
        )
    with localcontext(EXACT_DECIMAL_CONTEXT):
        assert_same_rows(
            rows,
            getattr(get_matching_module(query_name, "tests.brute_force"), query_name)(
                shop
            ),
            result.column_names,
        )


def run_selected_queries(request, spark, shop):
    """Run the queries whose selected tests use the calling fixture and return completed futures by query name.

    Queries run concurrently because each uses only one core on data this small.
    """
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, shop.data_dir).toArrow(), query
            )
            for name, query in EXACT_QUERIES.items()
            if name in selected_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_shop):
    return run_selected_queries(request, spark, sample_shop)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_shop):
    with paths_of_large_data(spark), settings(
        spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected_queries(request, spark, odd_shop)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_shop):
    return run_selected_queries(request, spark, empty_shop)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force_on_sample_data(on_sample, sample_shop, name):
    check_against_brute_force(name, on_sample[name].result(), sample_shop)
    assert on_sample[name].result().num_rows


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name not in EXPORT_QUERY_NAMES]
)
def test_matches_duckdb_on_sample_data(on_sample, sample_shop, name):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{sample_shop.data_dir}/{table}.parquet").create_view(
                table
            )
        expected = conn.sql(
            getattr(get_matching_module(name, "shelfloom.queries.sql"), name.upper())
        ).to_arrow_table()
    result = on_sample[name].result()
    assert result.column_names == expected.column_names
    assert duckdb.from_arrow(result).types == duckdb.from_arrow(expected).types
    assert_same_rows(result.to_pylist(), expected.to_pylist(), result.column_names)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_large_data_code_paths_match_brute_force_on_edge_cases(
    on_odd_rows, odd_shop, name
):
    check_against_brute_force(name, on_odd_rows[name].result(), odd_shop)
    assert on_odd_rows[name].result().num_rows


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_brute_force_on_empty_tables(on_empty_tables, empty_shop, name):
    check_against_brute_force(name, on_empty_tables[name].result(), empty_shop)
