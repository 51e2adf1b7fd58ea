"""End-to-end CLI tests that chain commands as a user would."""

import json
import os

import pytest

from shelfloom.cli import main
from shelfloom.schemas import PRODUCTS
from shelfloom.sources.database import DatabaseTable, embedded_database
from shelfloom.streaming.running import get_stream_rejects_table
from tests.builders import (
    category_record,
    child,
    file,
    item,
    make_page,
    product_record,
    response,
    stored_product,
    write_data_folder,
)
from tests.comparing import collect_sorted_values
from tests.stopping import stopped_at


@pytest.fixture
def run(tmp_path, warehouse, capsys):
    """Provide a function that runs a command on a small dataset and returns its metrics or error message."""
    data_dir = write_data_folder(
        tmp_path,
        shop_pages=[make_page(1, 1)],
        category_responses=[response(1, 1, [child(11, True), child(12, True)])],
        listing_responses=[
            response(2, 11, [item(1), item(2)]),
            response(3, 12, [item(1, 90), item(3), item(4, None)]),
        ],
        taxonomy_files=[file(1, [category_record(12)])],
        product_files=[file(1, [product_record(1), product_record(5)])],
        flat_category_files=[
            file(1, [{"catid": 1, "name": "Shelf", "image": None, "aasd": None}])
        ],
        products=[stored_product(1)],
    )

    def run_command(*args):
        exit_code = main([*args, "--data", data_dir, "--warehouse", warehouse.root])
        captured = capsys.readouterr()
        return captured.err.splitlines()[-1] if exit_code else json.loads(captured.out)

    return run_command


def test_pipeline_jobs_pass_data_through_warehouse(run, warehouse, tmp_path):
    assert run("stage-products").endswith("taxonomy has not been written yet")
    assert run("build-taxonomy") == {"visits": 3, "rejects": 0}
    assert run("stage-products", "--limit", "-1") == {
        "leaf_visits": 2,
        "staged_rows": 2,
        "skipped_leaves": 0,
    }
    assert (
        run(
            "stage-products",
            "--from-data",
            "--limit",
            "none",
            "--to",
            f"{tmp_path}/staged",
        )["staged_rows"]
        == 3
    )
    expected_records = [
        product_record(*fields, quantity_sold=0)
        for fields in ((1, 90), (3, 100), (4, None))
    ]
    assert json.loads((tmp_path / "staged/12.json").read_bytes()) == expected_records
    assert run("load-categories") == {"inserted": 3, "quarantined": 0}
    assert (
        run("load-products", "--on-error", "fail")
        == "shelfloom: response 3, item 2: price:null_required"
    )
    assert run("load-products", "--seed") == {"inserted": 2, "quarantined": 1}
    assert collect_sorted_values(warehouse.target(PRODUCTS).read(), "id") == [1, 2, 3]
    assert run("upsert-categories") == {"table_rows": 3}
    assert run("export-taxonomy", "--to", f"{tmp_path}/out") == {"files": 1}
    exported = json.loads((tmp_path / "out/taxonomy-0000000000.json").read_bytes())
    assert [visit["id"] for visit in exported] == [1, 11, 12]


def test_loads_directory_into_jdbc_database(spark, run, tmp_path):
    staging_dir = f"{tmp_path}/staged"
    assert run("export-listings", "--to", staging_dir) == {"files": 2}
    with embedded_database(spark) as database:
        assert run(
            "load-products", "--files", staging_dir, "--jdbc-url", database.url
        ) == {"inserted": 0, "rejects": 2}
        run(
            "load-products",
            "--files",
            staging_dir,
            "--jdbc-url",
            database.url,
            "--on-error",
            "quarantine",
        )
        assert collect_sorted_values(
            DatabaseTable(database, PRODUCTS).read(), "id", "price"
        ) == [(1, 100), (2, 100), (3, 100)]


def test_watch_loads_each_file_independently(run, warehouse, tmp_path):
    def write_and_load_files(contents_by_name):
        for name, content in contents_by_name.items():
            (tmp_path / "inbox" / name).write_text(json.dumps(content))
        return run("stream-load-products", "--watch", f"{tmp_path}/inbox")["inserted"]

    (tmp_path / "inbox").mkdir()
    assert (
        write_and_load_files(
            {"a.json": [product_record(1)], "b.json": [product_record(2), None]}
        )
        == 1
    )
    assert (
        write_and_load_files(
            {"c.json": {}, "d.json": [product_record(1, price=5), product_record(2)]}
        )
        == 1
    )
    assert collect_sorted_values(warehouse.target(PRODUCTS).read(), "id", "price") == [
        (1, 100),
        (2, 100),
    ]
    rejects_df = get_stream_rejects_table(warehouse, "stream_load_products").read()
    assert collect_sorted_values(rejects_df, "source_key", "reason") == [
        ("b.json", "refused"),
        ("c.json", "not_array"),
    ]


def test_watch_discovers_files_regardless_of_name_size_or_mtime_after_restart(
    run, warehouse, tmp_path
):
    def write_inbox_file(name, text, mtime):
        (tmp_path / "inbox" / name).write_text(text)
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))

    command = (
        "stream-load-products",
        "--watch",
        f"{tmp_path}/inbox",
        "--files-per-batch",
        "2",
    )
    (tmp_path / "inbox").mkdir()
    write_inbox_file("13 é.json", "", mtime=2e9)
    with stopped_at("/done/"):
        run(*command)
    for product_id, name in enumerate(["_12.json", ".14.json", "15.json", ".draft"]):
        write_inbox_file(name, json.dumps([product_record(product_id)]), mtime=1e9)
    assert [run(*command)["inserted"] for _ in range(2)] == [3, 0]
    rejects_df = get_stream_rejects_table(warehouse, "stream_load_products").read()
    assert collect_sorted_values(rejects_df, "source_key", "reason") == [
        ("13 é.json", "bad_json")
    ]


def test_builds_taxonomy_from_html_file_with_custom_link_pattern(run, tmp_path):
    (tmp_path / "home.html").write_text('<a href="/browse?shelf=1">')
    assert (
        run(
            "build-taxonomy",
            "--files",
            f"{tmp_path}/home.html",
            "--link-pattern",
            r"shelf=(\d+)",
        )["visits"]
        == 3
    )


@pytest.mark.parametrize(
    ("command", "figure", "count"),
    [
        ("refresh-categories", "categories_inserted", 3),
        ("refresh-catalog --seed", "products_inserted", 2),
        ("scheduled-refresh --last-run 1", "runs_finished", 1),
        ("load-categories --from-data", "inserted", 1),
        ("upsert-products", "table_rows", 3),
        ("restage-folder", "files_written", 2),
        ("index-flat-categories", "records", 1),
        ("stream-load-categories", "inserted", 1),
        ("stream-load-products --seed", "inserted", 1),
        ("stream-stage-listings", "staged_rows", 5),
        ("stream-latest-offers", "rows_updated", 3),
        ("stream-price-drops", "alerts", 1),
        ("stream-fetch-health", "rows_updated", 2),
        ("query --name flatten_listings", "rows", 5),
    ],
)
def test_command_reports_expected_metric(run, command, figure, count):
    assert run(*command.split())[figure] == count
