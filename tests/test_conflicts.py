"""Edge-case tests for conflicting product records within a batch. All files, including corrupt ones, are synthetic."""

import pytest

from shelfloom.analytics.staged_files import conflicting_product_records
from shelfloom.catalog.records import product_records
from shelfloom.operators import skew
from tests.builders import file, product_record
from tests.comparing import collect_sorted_values


@pytest.fixture(
    params=[skew.ROWS_PER_SHARD, 2, 0], ids=["none hot", "some hot", "all hot"]
)
def conflicts(request, monkeypatch, table):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", request.param)

    def find_conflicts(*files):
        conflicts_df = conflicting_product_records(
            product_records(table("product_files", *files))
        )
        return collect_sorted_values(conflicts_df, *conflicts_df.columns)

    return find_conflicts


def test_compares_converted_values_with_null_safe_equality(conflicts):
    first = [
        product_record(1, "100"),
        product_record(2),
        product_record(3),
        product_record(3, 90),
        product_record(4),
    ]
    second = [
        product_record(1, 100.0),
        product_record(2, url_path=""),
        product_record(3, name="thing 3"),
    ]
    assert conflicts(
        file(1, first), file(2, second), file(3, [product_record(4, 5)], batch_id=2)
    ) == [
        (1, 2, 2, 2, ["url_path"], 100, 100),
        (1, 3, 3, 2, ["name", "price"], 90, 100),
    ]


def test_duplicate_file_id_counts_once_and_keeps_all_records(conflicts):
    duplicate = file(1, [product_record(1), product_record(2)])
    assert conflicts(duplicate, duplicate, file(1, [product_record(1, 90)])) == [
        (1, 1, 3, 1, ["price"], 90, 100)
    ]


def test_null_batch_ids_are_grouped_and_null_file_ids_are_not_counted(conflicts):
    with_id = file(1, [product_record(1)], batch_id=None)
    without_id = file(
        2, [product_record(1, 90), product_record(1, 80)], batch_id=None
    ) | dict(file_id=None)
    assert conflicts(with_id, without_id, file(3, [product_record(1, 5)])) == [
        (None, 1, 3, 1, ["price"], 80, 100)
    ]


def test_ignores_invalid_records_and_unloadable_files(conflicts):
    invalid_records = [
        None,
        product_record(1, "free"),
        product_record(None, 1),
        product_record(None, 2),
    ]
    unloadable_files = [
        file(2, None),
        file(3, ""),
        file(4, "[{"),
        file(5, [product_record(1, 5)], file_name="5.txt"),
    ]
    assert (
        conflicts(file(1, [product_record(1), *invalid_records]), *unloadable_files)
        == []
    )
    assert conflicts(file(1, [])) == conflicts() == []
