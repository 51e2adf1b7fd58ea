"""Deduplication and top-N selection per key by an explicit order. Each task reduces its rows before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

SortKeys = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortKeys) -> DataFrame:
    """Return the row with the smallest `order` values per key. Unlike `dropDuplicates`, this is deterministic."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortKeys) -> DataFrame:
    """Return the row with the largest `order` values per key."""
    return _select_row_per_key(rows, keys, order, max_by)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortKeys, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark plans this filter as a partial WindowGroupLimit below the shuffle, so the window receives at most
    `n` rows per key from each task. For `n` above 1,000, raise
    `spark.sql.optimizer.windowGroupLimitThreshold` to keep that plan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, struct(*order)).alias("picked"))
        .select(*keys, "picked.*")
    )
