"""Running totals, row numbers and medians over groups that are too large for one task.

A standard window sends all of a key's rows to one task. Here the rows are range-partitioned into evenly
sized slices, so a hot key spans many partitions. The window runs within each slice, and its result is
combined with a small table of aggregates computed across slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfloom.operators.lineage import materialize
from shelfloom.operators.picking import SortKeys

SLICE_COLUMN = "_slice"

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over a window frame, with a function that merges its cross-slice and slice-local values."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    frame: tuple[int, int]
    merge: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowMeasure:
    """Return a measure for the sum over a key's preceding rows, or 0 for its first row."""
    return WindowMeasure(
        value,
        F.sum,
        _PRECEDING_ROWS_FRAME,
        lambda offset, local: zeroifnull(offset) + zeroifnull(local),
    )


def max_preceding(value: Column) -> WindowMeasure:
    """Return a measure for the maximum over a key's preceding rows, or null for its first row."""
    return WindowMeasure(value, F.max, _PRECEDING_ROWS_FRAME, greatest)


def total(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all of a key's rows."""
    return WindowMeasure(value, F.sum, _UNBOUNDED_FRAME, coalesce)


@dataclass(frozen=True)
class SlicedWindow:
    """A `PARTITION BY keys ORDER BY order` window for groups of any size. The order must have no ties within a key."""

    keys: Sequence[str]
    order: SortKeys

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows and add a slice ID. Boundaries are sampled, so they may change on re-evaluation."""
        return rows.repartitionByRange(*self.keys, *self.order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Materialize the result of `with_slices` so that slice IDs are stable."""
        return materialize(self.with_slices(rows))

    def measure(self, sliced: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to a DataFrame returned by `cut`."""
        partition_cols = [SLICE_COLUMN, *self.keys]
        slice_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        join_condition = [
            col(name).eqNullSafe(col(f"_carried.{name}")) for name in partition_cols
        ]
        measure_cols = {
            name: m.merge(
                col(f"_carried.{name}"),
                m.aggregate(m.value).over(slice_window.rowsBetween(*m.frame)),
            )
            for name, m in measures.items()
        }
        cross_slice_aggs = broadcast(self._carried(sliced, measures))
        if not self.keys and (num_slices := len(sliced.inputFiles())) > 1:
            # Hash partitioning on so few slice IDs would give some tasks several slices and others none.
            sliced = sliced.repartitionById(num_slices, SLICE_COLUMN)
        return (
            sliced.join(cross_slice_aggs, join_condition, "left")
            .withColumns(measure_cols)
            .drop("_carried")
        )

    def _carried(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute cross-slice aggregates: at most two rows per slice, for its first and last key."""
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        slice_aggs = sliced.groupBy(SLICE_COLUMN, *self.keys).agg(
            *(m.aggregate(m.value).alias(name) for name, m in measures.items())
        )
        agg_cols = [
            m.aggregate(name).over(key_window.rowsBetween(*m.frame)).alias(name)
            for name, m in measures.items()
        ]
        return (
            slice_aggs.select(
                struct(SLICE_COLUMN, *self.keys, *agg_cols).alias("_carried"),
                F.count("*")
                .over(key_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias("slices_of_key"),
            )
            .filter("slices_of_key > 1")
            .select("_carried")
        )


def add_window_measures(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by `keys` and sorted by `order`."""
    window = SlicedWindow(keys, order)
    return window.measure(window.cut(rows), **measures).drop(SLICE_COLUMN)


def add_row_numbers(
    rows: DataFrame, order: SortKeys, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order."""
    return add_window_measures(
        rows, [], order, **{name: sum_preceding(lit(1))}
    ).withColumn(name, col(name) + start)


def compute_rank_ranges(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's distinct values with their 1-based rank range, `first_place` to `last_place`,
    among its `row_count` sorted values. Duplicate values are aggregated before sorting.
    """
    value_counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    count = col("copies")
    return add_window_measures(
        value_counts,
        keys,
        [value_col],
        smaller=sum_preceding(count),
        row_count=total(count),
    ).selectExpr(
        *keys,
        value_col,
        "smaller + 1 AS first_place",
        "smaller + copies AS last_place",
        "row_count",
    )


def compute_median_bounds(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's `row_count` and exact `lower_middle` and `upper_middle`, which are equal for an odd count."""
    return (
        compute_rank_ranges(rows, keys, value_col)
        .filter("2 * last_place >= row_count AND 2 * (first_place - 1) <= row_count")
        .groupBy(*keys)
        .agg(
            F.max("row_count").alias("row_count"),
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
