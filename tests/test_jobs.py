"""Tests for batch job outputs, reject handling and failure recovery. Malformed inputs are synthetic."""

import itertools
import json
import threading
from pathlib import Path

import pytest

from shelfloom.analytics.fetching import build_crawl_frontier
from shelfloom.catalog.children import children_outcomes
from shelfloom.catalog.crawl import crawl_taxonomy
from shelfloom.catalog.records import scan_product_files
from shelfloom.errors import (
    InvalidRecordError,
    MalformedResponseError,
    MaxDepthExceededError,
)
from shelfloom.plans import loading, refreshing, staging, taxonomy, upserting
from shelfloom.plans.loading import OnError
from shelfloom.plans.refreshing import Refresh
from shelfloom.schemas import DIM_CATEGORY, PRODUCTS
from shelfloom.sources.database import embedded_database
from shelfloom.sources.files import read_json_files
from shelfloom.sources.warehouse import Warehouse
from tests.builders import (
    category_record,
    child,
    file,
    item,
    make_page,
    product_record,
    response,
    stored_product,
)
from tests.comparing import collect_rows, collect_sorted_values
from tests.stopping import stopped_at


@pytest.fixture
def pages(table):
    return table("shop_pages", make_page(1, 30, 10), make_page(2, 20, 10))


@pytest.fixture
def tree(table):
    """Category responses where 30 is a root and a child, 10 is a root and a leaf, and 30 cycles back to 10."""
    return table(
        "category_responses",
        response(1, 10, [child(30), child(11, True, name="Đồ chơi", parent_id=999)]),
        response(2, 20, [child(21, None), child(10, True), child(22, name=None)]),
        response(3, 21, "busy", status=500),
        response(4, 30, [child(31, True), child(10)]),
    )


@pytest.fixture
def listings(table):
    return table(
        "listing_responses",
        response(5, 31, [item(1, price=90), item(2), item(3, sku=None)]),
        response(6, 11, [item(1, price=100)]),
    )


def stored(warehouse, schema, *columns):
    return collect_sorted_values(
        warehouse.target(schema).read(), *(columns or schema.columns)
    )


def on_disk(directory):
    """Map each file name in the directory to its content and modification time."""
    return {
        path.name: (path.read_text(encoding="utf-8"), path.stat().st_mtime_ns)
        for path in Path(directory).iterdir()
    }


class TestBuildTaxonomy:
    def test_writes_snapshot_in_preorder_and_reports_all_rejects(
        self, pages, tree, warehouse
    ):
        result = taxonomy.build_taxonomy(pages, tree, warehouse)
        visits = " ".join(
            f"{row['id']}@{row['level']}"
            for row in collect_rows(warehouse.snapshot.read())
        )
        assert visits == "10@1 30@2 31@3 11@2 20@1 21@2 10@2 22@2 30@1 31@2 10@2 11@3"
        assert result.counts == {"visits": 12, "rejects": 4}
        rejects = collect_sorted_values(
            warehouse.rejects("build_taxonomy").read(), "source_key", "reason", "status"
        )
        assert rejects == [
            ("10", "cycle", None),
            ("21", "http_status", 500),
            ("22", "missing", None),
            ("30", "cycle", None),
        ]

    def test_strict_mode_fails_only_on_reachable_malformed_responses(
        self, pages, tree, table, warehouse
    ):
        unreachable_df, reachable_df = (
            table("category_responses", response(9, parent_id, {"data": None}))
            for parent_id in (31, 22)
        )
        with pytest.raises(MalformedResponseError, match="category 22 is bad_data"):
            taxonomy.build_taxonomy(
                pages, tree.union(reachable_df), warehouse, strict=True
            )
        assert (
            not warehouse.snapshot.exists()
            and not warehouse.rejects("build_taxonomy").exists()
        )
        assert (
            taxonomy.build_taxonomy(
                pages, tree.union(unreachable_df), warehouse, strict=True
            ).counts["visits"]
            == 12
        )

    def test_failed_traversal_preserves_previous_snapshot(
        self, pages, tree, table, warehouse
    ):
        taxonomy.build_taxonomy(table("shop_pages", make_page(1, 77)), tree, warehouse)
        with pytest.raises(MaxDepthExceededError):
            taxonomy.build_taxonomy(pages, tree, warehouse, max_level=2)
        assert collect_sorted_values(warehouse.snapshot.read(), "id", "name") == [
            (77, "ROOT_77")
        ]


class TestStaging:
    @pytest.fixture
    def snapshot_files(self, table):
        visits = [
            category_record(31),
            category_record(5, is_leaf=False),
            category_record(31),
            category_record(11),
        ]
        return table(
            "taxonomy_files",
            file(1, visits),
            file(2, "[{"),
            file(3, [category_record(12)]),
        )

    @pytest.mark.parametrize(
        ("limit", "ranks"),
        [
            (None, {31: 1, 11: 3}),
            (2, {31: 1}),
            (0, {}),
            (-1, {31: 1, 11: 3}),
            (-2, {31: 1}),
            (-9, {}),
        ],
    )
    def test_limit_slices_leaf_visits(
        self, snapshot_files, listings, warehouse, limit, ranks
    ):
        result = staging.stage_products_from_files(
            snapshot_files, listings, warehouse, limit, ranked=True
        )
        assert (
            dict(collect_sorted_values(result.rows, "listing_category_id", "leaf_rank"))
            == ranks
        )
        assert (result.counts["leaf_visits"], result.counts["unreadable_files"]) == (
            4,
            1,
        )

    def test_overwrites_only_categories_with_products(
        self, snapshot_files, listings, table, warehouse
    ):
        staging.stage_products_from_files(snapshot_files, listings, warehouse)
        new_listings_df = table(
            "listing_responses", response(7, 31, [item(4)]), response(8, 11, [])
        )
        for _ in range(2):
            staging.stage_products_from_files(
                snapshot_files, listings.union(new_listings_df), warehouse
            )
            assert collect_sorted_values(
                warehouse.staging.read(), "listing_category_id", "pos", "id"
            ) == [(11, 0, 1), (31, 0, 4)]
        rejects = collect_sorted_values(
            warehouse.rejects("stage_products").read(),
            "source_key",
            "reason",
            "excerpt",
        )
        assert rejects == [("11", "empty", '{"data": []}'), ("12", "missing", None)]
        assert collect_sorted_values(
            warehouse.rejects("read_snapshot").read(), "source_id", "excerpt"
        ) == [(2, "[{")]

    def test_writes_plain_json_without_modifying_other_files(
        self, snapshot_files, listings, table, warehouse
    ):
        staging.stage_products_from_files(snapshot_files, listings, warehouse)
        before = on_disk(warehouse.staging.path)
        new_listings_df = table(
            "listing_responses",
            response(7, 31, [item(5, "free", name="Đồ"), item(4, "7.5")]),
        )
        staging.stage_products_from_files(snapshot_files, new_listings_df, warehouse)
        after = on_disk(warehouse.staging.path)
        assert (
            after.keys() == {"11.json", "31.json"}
            and after["11.json"] == before["11.json"]
        )
        expected = [
            product_record(5, "free", name="Đồ", quantity_sold=0),
            product_record(4, 7.5, quantity_sold=0),
        ]
        assert (
            json.loads(after["31.json"][0]) == expected and "Đồ" in after["31.json"][0]
        )

    def test_restaging_leaves_other_files_unchanged(self, listings, table, warehouse):
        files_df = table(
            "product_files", file(11, [product_record(9)]), file(12, "[{cut")
        )
        with stopped_at("/staged_captures/"):
            staging.restage_product_folder(files_df, listings, warehouse)
        before = on_disk(warehouse.staging.path)
        actions_df = staging.restage_product_folder(files_df, listings, warehouse).rows
        expected = [(11, "replaced", 1), (12, "kept", None), (31, "created", 3)]
        assert (
            collect_sorted_values(
                actions_df, "listing_category_id", "action", "record_count"
            )
            == expected
        )
        after = on_disk(warehouse.staging.path)
        assert after.keys() == {"11.json", "12.json", "31.json"}
        assert after["12.json"] == before["12.json"] and after["12.json"][0] == "[{cut"
        assert loading.load_staging_folder(warehouse).counts == {
            "inserted": 2,
            "quarantined": 1,
        }
        assert collect_sorted_values(
            warehouse.rejects("load_staged_products").read(), "source_key"
        ) == ["12.json"]

    def test_restaging_after_export_includes_initial_files(
        self, listings, table, warehouse
    ):
        staging.export_listing_files(listings, warehouse)
        actions_df = staging.restage_product_folder(
            table("product_files", file(12, [])), listings, warehouse
        ).rows
        assert collect_sorted_values(actions_df, "listing_category_id", "action") == [
            (11, "created"),
            (12, "kept"),
            (31, "created"),
        ]


class TestFileLoads:
    @pytest.fixture
    def files(self, table):
        """Product files with a corrupt file in folder 1 and an invalid record with a duplicate ID in folder 2."""
        return table(
            "product_files",
            file(
                1,
                [
                    product_record(1, price=80),
                    product_record(2),
                    product_record(2, price=5),
                ],
            ),
            file(2, '[{"id": 9,'),
            file(3, "notes", file_name="notes.txt"),
            file(4, [product_record(3)], batch_id=2),
            file(
                5,
                [product_record(4), product_record(1, sku=None, category_id="")],
                batch_id=2,
            ),
        )

    @pytest.fixture
    def start(self, table):
        return table("products", stored_product(1))

    def test_rejects_folder_for_invalid_record_but_not_for_corrupt_file(
        self, files, start, warehouse
    ):
        insert_counts = [
            loading.load_products(files, warehouse, start).counts["inserted"]
            for _ in range(2)
        ]
        assert insert_counts == [1, 0]
        assert stored(warehouse, PRODUCTS, "id", "price") == [(1, 100), (2, 100)]
        error_detail = "record 1: sku:null_required, category_id:bad_value"
        assert collect_sorted_values(
            warehouse.rejects("load_products").read(),
            "stage",
            "source_id",
            "reason",
            "excerpt",
        ) == [
            ("folder", 2, "refused", error_detail),
            ("product_file", 2, "bad_json", '[{"id": 9,'),
            ("product_file", 5, "refused", error_detail),
        ]

    def test_quarantines_only_invalid_record(self, files, start, warehouse):
        results = [
            loading.load_products(files, warehouse, start, OnError.QUARANTINE).counts
            for _ in range(2)
        ]
        assert results == [
            dict(inserted=count, rejects=1, quarantined=1) for count in (3, 0)
        ]
        (record,) = collect_rows(warehouse.quarantine("load_products").read())
        assert (record["source_id"], record["pos"]) == (5, 1)
        assert (
            '"sku":null' in record["record"]
            and "sku:null_required" in record["violations"]
        )

    def test_fail_mode_inserts_no_rows(self, files, start, warehouse):
        with pytest.raises(InvalidRecordError, match="file 5: record 1"):
            loading.load_products(files, warehouse, start, OnError.FAIL)
        assert stored(warehouse, PRODUCTS, "id") == [1]

    def test_corrupt_file_is_fatal_only_for_taxonomy_snapshots(self, table, warehouse):
        assert loading.load_products(
            table("product_files", file(1, "[")), warehouse, on_error=OnError.FAIL
        )
        with pytest.raises(InvalidRecordError, match="file 1: bad_json"):
            loading.load_categories(
                table("taxonomy_files", file(1, "[")), warehouse, on_error=OnError.FAIL
            )

    @pytest.mark.parametrize(
        "write", ["/products/write=00000001", "/products/write=00000002", "/rejects/"]
    )
    def test_rerun_completes_interrupted_load(self, files, start, warehouse, write):
        with stopped_at(write):
            loading.load_products(files, warehouse, start)
        loading.load_products(files, warehouse, start)
        assert stored(warehouse, PRODUCTS, "id") == [1, 2]

    def test_rejects_taxonomy_files_individually(self, table, warehouse):
        minimal_record = {"id": "7", "name": "ROOT_7", "level": 1}
        files = [
            file(1, [category_record(6), category_record(6, level=None)]),
            file(2, [minimal_record, category_record(7)]),
        ]
        loading.load_categories(table("taxonomy_files", *files, file(3, {})), warehouse)
        assert stored(warehouse, DIM_CATEGORY) == [(7, "ROOT_7", 1, None, None, False)]
        rejects_df = warehouse.rejects("load_categories").read()
        assert collect_sorted_values(rejects_df, "source_id", "reason") == [
            (1, "refused"),
            (3, "not_array"),
        ]


class TestJsonBeyondOneVariant:
    @pytest.fixture
    def huge(self, spark, table):
        """Factory for a single-row table whose JSON text is a prefix, 135 elements of 1 MB each and a suffix."""

        def build(table_name, row, prefix, element_template, suffix):
            elements_expr = "transform(sequence(1, 135), n -> replace(replace(:member, '-1', n), '~', repeat('x', size)))"
            json_expr = f"concat(:opening, array_join({elements_expr}, ','), :closing)"
            column = "body" if "body" in row else "content"
            sized_df = table(table_name, row).selectExpr(
                "*", "1048576 + int(rand(1)) AS size"
            )
            sql_params = {
                "opening": prefix,
                "member": element_template,
                "closing": suffix,
            }
            return spark.sql(
                f"SELECT * EXCEPT ({column}, size), {json_expr} AS {column} FROM {{sized}}",
                sql_params,
                sized=sized_df,
            )

        return build

    def test_loads_oversized_array_in_full(self, huge, warehouse):
        files_df = huge(
            "product_files",
            file(1, None),
            "[",
            json.dumps(product_record(-1, note="~")),
            ', "1", null]',
        )
        result = loading.load_products(files_df, warehouse, on_error=OnError.QUARANTINE)
        assert result.counts == {"inserted": 135, "rejects": 0, "quarantined": 2}

    def test_reports_truncated_array_as_corrupt(self, huge):
        files_df = huge("product_files", file(1, None), "[", '"~"', ",")
        assert collect_sorted_values(scan_product_files(files_df), "outcome") == [
            "bad_json"
        ]

    def test_unsplittable_document_raises_json_too_large(self, huge):
        responses_df = huge(
            "category_responses", response(1, 1, None), '{"data": [', '"~"', "]}"
        )
        with pytest.raises(Exception, match="JSON_TOO_LARGE"):
            children_outcomes(responses_df).collect()


def test_exporting_smaller_snapshot_empties_stale_files(
    pages, tree, warehouse, tmp_path
):
    (tmp_path / "out").mkdir()
    for name in ("taxonomy-0000000001.json", "notes.json"):
        (tmp_path / "out" / name).write_text("[1]")
    taxonomy.export_taxonomy_files(
        crawl_taxonomy(pages, tree).visits, warehouse, f"{tmp_path}/out"
    )
    record_counts = {
        name: len(json.loads(text))
        for name, (text, _) in on_disk(tmp_path / "out").items()
    }
    assert record_counts == {
        "taxonomy-0000000000.json": 12,
        "taxonomy-0000000001.json": 0,
        "notes.json": 1,
    }


def test_reports_each_invalid_flat_category_file(table, warehouse):
    record = {"catid": 1, "name": None, "image": "", "aasd": 0}
    contents = [[record] * 60, [], [record, 3], [{"catid": 1}], {}, None]
    files_df = table(
        "flat_category_files", *itertools.starmap(file, enumerate(contents))
    )
    assert taxonomy.index_flat_categories(files_df, warehouse).counts["records"] == 60
    reasons = collect_sorted_values(
        warehouse.rejects("index_flat_categories").read(), "source_id", "reason"
    )
    assert reasons == [
        (2, "not_object"),
        (3, "missing_key"),
        (4, "not_array"),
        (5, "bad_json"),
    ]


def test_upsert_is_atomic_and_idempotent(listings, table, warehouse):
    initial_df = table("products", stored_product(2, price=7), stored_product(8))
    with stopped_at("write=00000002"):
        upserting.upsert_products(listings, warehouse, initial_df)
    assert stored(warehouse, PRODUCTS, "id", "price") == [(2, 7), (8, 100)]
    actions = [
        collect_sorted_values(
            upserting.upsert_products(listings, warehouse, initial_df).rows, "action"
        )
        for _ in range(2)
    ]
    assert actions == [
        ["inserted", "unseen", "updated"],
        ["unchanged", "unchanged", "unseen"],
    ]
    assert stored(warehouse, PRODUCTS, "id", "price") == [(1, 100), (2, 100), (8, 100)]


class TestRefresh:
    def test_quarantines_invalid_rows_and_is_idempotent(
        self, pages, tree, listings, warehouse
    ):
        counts = [
            Refresh(warehouse).catalog(pages, tree, listings).counts for _ in range(2)
        ]
        assert [
            (run["categories_inserted"], run["products_inserted"]) for run in counts
        ] == [(6, 2), (0, 0)]
        names = dict(stored(warehouse, DIM_CATEGORY, "category_id", "name"))
        assert (names[10], names[11], names[30]) == ("ROOT_10", "Đồ chơi", "Shelf 30")
        assert stored(warehouse, PRODUCTS, "id", "price") == [(1, 100), (2, 100)]
        quarantine_dfs = (
            warehouse.quarantine(job).read()
            for job in ("load_visits", "load_staged_products")
        )
        quarantined_rows = [
            collect_sorted_values(df, "source_id", "pos", "violations")
            for df in quarantine_dfs
        ]
        assert quarantined_rows == [
            [(2, 2, "name:null_required")],
            [(5, 2, "sku:null_required")],
        ]
        assert on_disk(warehouse.staging.path).keys() == {"11.json", "31.json"}

    def test_strict_mode_fails_load_containing_invalid_row(
        self, pages, tree, listings, table, warehouse
    ):
        with pytest.raises(InvalidRecordError, match="name:null_required"):
            Refresh(warehouse, strict=True).categories(pages, tree)
        assert stored(warehouse, DIM_CATEGORY) == []
        with pytest.raises(InvalidRecordError, match="sku:null_required"):
            Refresh(warehouse, strict=True).catalog(
                table("shop_pages", make_page(1, 10)), tree, listings
            )
        assert (len(stored(warehouse, DIM_CATEGORY)), stored(warehouse, PRODUCTS)) == (
            4,
            [],
        )

    def test_exported_files_round_trip_to_identical_tables(
        self, spark, pages, tree, listings, warehouse, tmp_path
    ):
        Refresh(warehouse).catalog(pages, tree, listings)
        taxonomy.export_taxonomy_files(
            warehouse.snapshot.read(), warehouse, f"{tmp_path}/taxonomy"
        )
        staging.export_listing_files(listings, warehouse, f"{tmp_path}/products")
        warehouse_copy = Warehouse.scratch(spark)
        loading.load_categories(
            read_json_files(spark, f"{tmp_path}/taxonomy"),
            warehouse_copy,
            on_error=OnError.QUARANTINE,
        )
        loading.load_products(
            read_json_files(spark, f"{tmp_path}/products"),
            warehouse_copy,
            on_error=OnError.QUARANTINE,
        )
        for schema in (DIM_CATEGORY, PRODUCTS):
            assert stored(warehouse_copy, schema) == stored(warehouse, schema)

    @pytest.fixture(params=["into Parquet", "through files into a database"])
    def refresh(self, request, warehouse):
        if request.param == "into Parquet":
            yield Refresh(warehouse)
        else:
            with embedded_database(warehouse.spark) as database:
                yield Refresh(
                    Warehouse(warehouse.spark, warehouse.root, database),
                    through_files=True,
                )

    def test_records_each_run_exactly_once_despite_interruptions(self, table, refresh):
        input_dfs = (
            table("shop_pages", make_page(1, 10)),
            table(
                "category_responses",
                *(
                    response(n, 10, [child(n, True), child(1, True)], run_no=n)
                    for n in (1, 2)
                ),
            ),
            table(
                "listing_responses",
                *(response(n, n, [item(1), item(10 * n)], run_no=n) for n in (1, 2, 4)),
            ),
        )
        assert refresh.each_run(*input_dfs, last_run=0).counts == {"runs_finished": 0}
        for path_pattern in ("/refresh_runs/", r"/products/write=\d+-append-run-2"):
            with stopped_at(path_pattern):
                refresh.each_run(*input_dfs)
        resumed_result, noop_result = (refresh.each_run(*input_dfs) for _ in range(2))
        assert (resumed_result.counts, noop_result.counts) == (
            {"runs_finished": 2},
            {"runs_finished": 0},
        )
        expected = [
            (1, 3, 1, 2, 2, 2, 2, 2),
            (2, 3, 2, 2, 1, 1, 3, 3),
            (4, 1, 0, 0, 0, 0, 3, 3),
        ]
        assert (
            collect_sorted_values(noop_result.rows, *noop_result.rows.columns)
            == expected
        )
        assert stored(refresh.warehouse, PRODUCTS, "id") == [1, 10, 20]

    def test_parses_next_run_concurrently_but_writes_in_order(
        self, table, warehouse, monkeypatch
    ):
        input_dfs = (
            table("shop_pages", make_page(1, 10)),
            table(
                "category_responses",
                *(response(n, 10, [child(n, True)], run_no=n) for n in (1, 2, 3)),
            ),
            table(
                "listing_responses",
                *(response(n, n, [item(n)], run_no=n) for n in (1, 2, 3)),
            ),
        )
        original_fetch = refreshing.fetch_listings
        parse_barrier = threading.Barrier(2, timeout=60)
        parsed_ids = []

        def fetch_and_wait(*args):
            fetched = original_fetch(*args)
            parsed_ids.extend(collect_sorted_values(fetched.products, "id"))
            parse_barrier.wait()
            return fetched

        with monkeypatch.context() as patch, stopped_at("/refresh_runs/"):
            patch.setattr(refreshing, "fetch_listings", fetch_and_wait)
            Refresh(warehouse).each_run(*input_dfs)
        assert sorted(parsed_ids) == [1, 2]
        assert (
            collect_sorted_values(warehouse.snapshot.read(), "id")
            == stored(warehouse, DIM_CATEGORY, "category_id")
            == [1, 10]
        )
        assert (
            stored(warehouse, PRODUCTS, "id"),
            list(on_disk(warehouse.staging.path)),
        ) == ([1], ["1.json"])
        runs_df = Refresh(warehouse).each_run(*input_dfs).rows
        assert collect_sorted_values(
            runs_df, "run_no", "products_added", "product_total"
        ) == [(1, 1, 1), (2, 1, 2), (3, 1, 3)]

    def test_failed_run_preserves_earlier_runs_and_inserts_no_products(
        self, table, warehouse
    ):
        names_by_run = {1: "Shelf", 2: None, 3: "Shelf"}
        category_responses = [
            response(n, 10, [child(n, True), child(20, name=name)], run_no=n)
            for n, name in names_by_run.items()
        ]
        input_dfs = (
            table("shop_pages", make_page(1, 10)),
            table(
                "category_responses",
                *category_responses,
                response(4, 20, [child(30)], run_no=3),
            ),
            table(
                "listing_responses",
                *(response(n, n, [item(n)], run_no=n) for n in (1, 2, 3)),
            ),
        )
        for strict, error, finished_runs in (
            (True, InvalidRecordError, [1]),
            (False, MaxDepthExceededError, [1, 2]),
        ):
            with pytest.raises(error):
                Refresh(warehouse, strict=strict, max_level=2).each_run(*input_dfs)
            assert (
                collect_sorted_values(
                    Refresh(warehouse).each_run(*input_dfs, last_run=0).rows, "run_no"
                )
                == finished_runs
            )
            assert stored(warehouse, PRODUCTS, "id") == finished_runs


def test_fetching_frontier_until_empty_crawls_entire_shop(table):
    # Mock responses by URL. The first request to each URL fails.
    mock_responses = {
        "tree/1": [child(2), child(11, True)],
        "tree/2": [child(12, True)],
        "list/11": [item(1)],
        "list/12": [],
    }
    pages_df = table("shop_pages", make_page(1, 1))
    responses_by_kind = {"children": [], "listing": []}
    requested_urls = []

    def get_pending_requests():
        children_df = table("category_responses", *responses_by_kind["children"])
        response_dfs = children_df, table(
            "listing_responses", *responses_by_kind["listing"]
        )
        visits_df = crawl_taxonomy(pages_df, children_df).visits
        return collect_rows(
            build_crawl_frontier(
                visits_df,
                *response_dfs,
                children_url="tree/{id}",
                listing_url="list/{id}",
            )
        )

    while requests := get_pending_requests():
        for request in requests:
            requested_urls.append(request["url"])
            response_row = response(
                len(requested_urls),
                request["category_id"],
                mock_responses[request["url"]],
            )
            responses_by_kind[request["kind"]].append(
                response_row if request["attempts"] else response_row | {"status": 429}
            )
    assert sorted(requested_urls) == sorted([*mock_responses] * 2)
