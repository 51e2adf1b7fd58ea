"""Join-based insert-if-absent and upsert for tables that do not enforce unique keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from shelfloom.operators.picking import SortKeys, first_per_key


def find_new_rows(
    source: DataFrame, target: DataFrame, key: str, order: SortKeys
) -> DataFrame:
    """Return the first source row for each key missing from the target, as row-by-row inserts would.

    The aggregation and the join share one shuffle of the source, and only the target's key column is read.
    """
    return first_per_key(source, [key], order).join(
        target.select(key), key, "left_anti"
    )


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_condition: Column | None = None,
) -> DataFrame:
    """Return the target after an upsert, with each row's `action`: inserted, updated, unchanged or unseen.

    Both sides must have one row per key. Source rows for which `update_condition` is false are insert-only.
    """
    values = struct(*(name for name in target.columns if name != key))
    update_condition = lit(True) if update_condition is None else update_condition
    action = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'unseen'
        WHEN may_update AND NOT old <=> new THEN 'updated'
        ELSE 'unchanged' END"""
    return (
        target.select(key, values.alias("old"))
        .join(
            source.select(
                key, values.alias("new"), update_condition.alias("may_update")
            ),
            key,
            "full",
        )
        .withColumn("action", expr(action))
        .withColumn("merged", expr("if(action IN ('inserted', 'updated'), new, old)"))
        .select(key, "merged.*", "action")
    )


def collect_matching_names(conditions: Iterable[tuple[str, str]]) -> Column:
    """Return an array column of the names whose SQL condition is true, in input order."""
    elements_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions
    )
    return expr(f"array_compact(array({elements_sql}))")
