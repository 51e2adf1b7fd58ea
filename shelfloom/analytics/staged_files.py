"""Audits of staged file loads. `records` is the output of `product_records` or `category_records`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    negative,
    struct,
)

from shelfloom.catalog.records import (
    FILE_ORDER,
    FOLDER_ORDER,
    FAILS_LOAD,
    UNREADABLE,
    filter_accepted_records,
    filter_valid_records,
)
from shelfloom.operators.lineage import materialize
from shelfloom.operators.merging import find_new_rows, collect_matching_names
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import (
    skew_safe_join,
    get_shuffle_partitions,
    split_hot_keys,
)
from shelfloom.schemas import PRODUCTS


def audit_product_load(records: DataFrame, products: DataFrame) -> DataFrame:
    """Report whether an all-or-nothing load accepts each folder, with file and record counts by outcome."""
    return _build_load_audit(
        records.select(*FOLDER_ORDER, "outcome", "violations", "id"),
        products.select("id"),
        unit="batch_id",
        accepted=f"count_if({FAILS_LOAD}) = 0",
        files_ignored="count_if(outcome = 'ignored')",
        files_corrupt="count_if(outcome = 'bad_json')",
        files_read="count_if(outcome IN ('not_array', 'empty') OR pos = 0)",
    )


def audit_category_load(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Report whether an all-or-nothing load accepts each taxonomy file, with record counts by outcome."""
    return _build_load_audit(
        records.select(*FILE_ORDER, "outcome", "violations", "id"),
        categories.selectExpr("category_id AS id"),
        unit="file_id",
        accepted=f"count_if({FAILS_LOAD} OR {UNREADABLE}) = 0",
    )


def conflicting_product_records(records: DataFrame) -> DataFrame:
    """Find products with conflicting records in one folder, where the stored values depend on read order.

    Duplicates within a file are rare, so partial aggregation would only widen each record to a min and a max
    per field. The records are shuffled unaggregated instead: by product, and also by file for hot keys.
    """
    keys = ["batch_id", "id"]
    hot, non_hot = split_hot_keys(
        filter_valid_records(records).select(*keys, "file_id", *PRODUCTS.attributes),
        keys,
    )
    # Order by file so the window and the distinct file count share one sort.
    product_window = Window.partitionBy(*keys).orderBy("file_id")
    record_count = count("*").over(
        product_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    duplicates = non_hot.withColumn("copies", record_count).filter("copies > 1")
    hot_by_file = hot.repartition(get_shuffle_partitions(hot), *keys, "file_id")
    return _find_conflicts(duplicates, keys).union(_find_conflicts(hot_by_file, keys))


def ignored_product_changes(records: DataFrame, products: DataFrame) -> DataFrame:
    """Find stored products that differ from their latest staged record. An insert-only load skips these updates."""
    staged = filter_valid_records(records).select(
        "id",
        "written_at",
        "file_id",
        "pos",
        struct(*PRODUCTS.attributes).alias("staged"),
    )
    changed_fields = collect_matching_names(
        (name, f"NOT {name} <=> staged.{name}") for name in sorted(PRODUCTS.attributes)
    )
    return (
        last_per_key(staged, ["id"], ["written_at", "file_id", negative("pos")])
        .join(products, "id")
        .withColumn("changed_fields", changed_fields)
        .filter("size(changed_fields) > 0")
        .selectExpr(
            "id",
            "file_id",
            "changed_fields",
            "price AS stored_price",
            "staged.price AS staged_price",
        )
    )


def _find_conflicts(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key with conflicting product records, listing the fields that differ."""
    conflict_conditions = (
        (name, f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in sorted(PRODUCTS.attributes)
    )
    return (
        staged.groupBy(*keys)
        .agg(
            count("*").alias("record_count"),
            count_distinct("file_id").alias("file_count"),
            collect_matching_names(conflict_conditions).alias("differing_fields"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter("size(differing_fields) > 0")
    )


def _build_load_audit(
    records: DataFrame, stored_ids: DataFrame, unit: str, **measures: str
) -> DataFrame:
    """Aggregate `measures` per `unit` and count its already stored, inserted and duplicate records."""
    records = materialize(records)
    measures |= {
        "record_count": "count(pos)",
        "bad_records": "count_if(violations != '')",
    }
    unit_stats = records.groupBy(unit).agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items())
    )
    accepted = filter_accepted_records(records, unit)
    already_stored = skew_safe_join(
        accepted, stored_ids, ["id"], "left_semi", salt_by=FILE_ORDER
    )
    inserted = find_new_rows(accepted.select("id", unit), stored_ids, "id", [unit])
    load_counts = (
        already_stored.selectExpr(unit, "false AS is_new")
        .union(inserted.selectExpr(unit, "true AS is_new"))
        .groupBy(unit)
        .agg(
            expr("count_if(NOT is_new) AS already_stored"),
            count_if("is_new").alias("inserted"),
        )
    )
    return (
        unit_stats.join(load_counts, unit, "left")
        .fillna(0)
        .withColumn(
            "duplicates",
            expr("if(accepted, record_count - already_stored - inserted, 0)"),
        )
    )
