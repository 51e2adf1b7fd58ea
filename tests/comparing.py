"""Helpers for comparing DataFrames with expected rows and temporarily overriding Spark configuration."""

import math
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from shelfloom.operators import similarity, skew


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: list[dict], expected, columns: list[str]) -> None:
    """Assert that the rows match on `columns`, ignoring row order and floating-point rounding error."""
    actual_rows, expected_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if not all(map(_values_match, actual_row, expected_row)):
            raise AssertionError(
                f"rows differ in {columns}:\n   got {actual_row}\nwanted {expected_row}"
            )
    if len(actual_rows) != len(expected_rows):
        raise AssertionError(
            f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"
        )


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def paths_of_large_data(spark):
    """Force large-data code paths on small inputs: no auto-broadcast, multiple partitions, key salting and tiling."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, large_data_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SHARD", 3)
        patch.setattr(similarity, "TILE_SIZE", 2)
        yield


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def _sort_key(row: tuple) -> list:
    def value_sort_key(value):
        if value is None:
            return 0, 0
        return (
            (1, value) if isinstance(value, int | float | Decimal) else (2, str(value))
        )

    return [value_sort_key(value) for value in row]
