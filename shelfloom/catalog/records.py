"""Parse staged JSON files into typed records and validate them against the target schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, posexplode_outer, when

from shelfloom.functions.json_values import (
    convert,
    fail_if_too_large,
    may_be_too_large,
    object_type,
    or_default,
)
from shelfloom.functions.text import excerpt, extract_file_category_id, is_loadable_file
from shelfloom.functions.violations import (
    NOT_OBJECT,
    explode_violations,
    build_field_checks,
    list_violations,
)
from shelfloom.operators.lineage import with_column_no_pushdown
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import skew_safe_join, repartition_if_small
from shelfloom.schemas import CATEGORY_RECORD, PRODUCT_RECORD, PRODUCTS, Columns

UNREADABLE = "outcome IN ('bad_json', 'not_array')"

# The condition that aborts an all-or-nothing load. Files that are not valid JSON are only skipped.
FAILS_LOAD = "outcome = 'not_array' OR violations != ''"

# The order in which records are loaded. The first record for each id is kept.
FILE_ORDER = ("file_id", "pos")
FOLDER_ORDER = ("batch_id", "file_id", "pos")

_IS_LARGE = may_be_too_large("content")
_OUTCOME = f"""CASE
    WHEN NOT is_read THEN 'ignored'
    WHEN elements IS NOT NULL THEN if(size(elements) = 0, 'empty', 'ok')
    WHEN document IS NOT NULL OR {_IS_LARGE} AND json_object_keys(content) IS NOT NULL THEN 'not_array'
    ELSE coalesce({fail_if_too_large("content")}, 'bad_json') END"""

_CATEGORY_VALUES = {name: f"fields.{name}" for name in CATEGORY_RECORD} | {
    "is_leaf": or_default("fields.is_leaf", "false")
}
_CATEGORY_VIOLATIONS = list_violations(
    *build_field_checks(
        _CATEGORY_VALUES,
        CATEGORY_RECORD,
        not_null=("id", "name", "level"),
        must_exist=("id", "name"),
    )
)

_PRODUCT_VALUES = {name: f"fields.{name}" for name in PRODUCTS.columns}
_PRODUCT_VIOLATIONS = list_violations(
    *build_field_checks(
        _PRODUCT_VALUES,
        PRODUCTS.columns,
        not_null=PRODUCTS.required,
        must_exist=PRODUCTS.columns,
    )
)


def parse_files(
    files: DataFrame, element_type: str = "variant", by_name: bool = False
) -> DataFrame:
    """Add the `elements` of each file's JSON array and its `outcome`: bad_json, not_array, empty or ok.

    With `by_name`, files that a folder load would skip by name are not parsed and get the outcome `ignored`.
    An array that is too large for one VARIANT is parsed element by element. If a single element is too large,
    the job fails with JSON_TOO_LARGE, so valid JSON is never reported as corrupt.
    """
    per_element_sql = f"if(is_read AND document IS NULL AND {_IS_LARGE}, from_json(content, 'array<variant>'), NULL)"
    cast_exprs = (
        f"try_cast({array} AS array<{element_type}>)"
        for array in ("document", per_element_sql)
    )
    parsed = (
        files.withColumn(
            "is_read", is_loadable_file("file_name") if by_name else lit(True)
        )
        .selectExpr("*", "if(is_read, try_parse_json(content), NULL) AS document")
        .selectExpr("*", f"coalesce({', '.join(cast_exprs)}) AS elements")
    )
    return with_column_no_pushdown(parsed, "outcome", _OUTCOME).drop(
        "is_read", "document"
    )


def explode_file_elements(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per `element`, with its `pos` and the file's other columns.

    A file without elements produces one row with a null `pos`, and an `excerpt` if it is unreadable.
    """
    return parsed.select(
        F.expr("* EXCEPT (content, elements)"),
        when(F.expr(UNREADABLE), excerpt("content")).alias("excerpt"),
        posexplode_outer("elements").alias("pos", "element"),
    )


def scan_product_files(files: DataFrame) -> DataFrame:
    """Return the parse outcome and record count of each file in the staging folders."""
    return parse_files(files, "struct<>", by_name=True).select(
        "file_id",
        "batch_id",
        "file_name",
        extract_file_category_id("file_name").alias("listing_category_id"),
        "outcome",
        array_size("elements").alias("record_count"),
    )


def get_latest_category_files(files: DataFrame) -> DataFrame:
    """Return the latest version of each file named after a category, even if it is unreadable."""
    with_category_id = files.withColumn(
        "listing_category_id", extract_file_category_id("file_name")
    )
    return last_per_key(
        with_category_id.filter("listing_category_id IS NOT NULL"),
        ["file_name"],
        ["written_at", "file_id"],
    )


def category_records(files: DataFrame) -> DataFrame:
    """Parse and validate the records in taxonomy files. See `product_records` for the output layout."""
    return _validate_records(
        parse_files(repartition_if_small(files)),
        _CATEGORY_VALUES,
        CATEGORY_RECORD,
        _CATEGORY_VIOLATIONS,
    )


def product_records(files: DataFrame) -> DataFrame:
    """Parse and validate the records in product files.

    Returns the rows of `explode_file_elements` with each record's typed fields and `violations`, which are
    null for rows without a record. For records with violations, `record` holds the JSON text.
    """
    parsed = parse_files(repartition_if_small(files), by_name=True)
    return _validate_records(
        parsed, _PRODUCT_VALUES, PRODUCTS.columns, _PRODUCT_VIOLATIONS
    )


def parse_staged_records(files: DataFrame) -> DataFrame:
    """Parse files like `product_records`, but drop rows without a record and keep `category_id` as staged text."""
    validated = _validate_records(
        parse_files(files), _PRODUCT_VALUES, PRODUCT_RECORD, _PRODUCT_VIOLATIONS
    )
    return validated.filter("pos IS NOT NULL")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation for their target table."""
    return records.filter("violations = ''")


def filter_accepted_records(records: DataFrame, unit: str) -> DataFrame:
    """Return the records of each file or folder (identified by the `unit` column) in which no row fails the load."""
    rejected_units = records.filter(FAILS_LOAD).select(unit).distinct()
    return skew_safe_join(
        filter_valid_records(records),
        rejected_units,
        [unit],
        "left_anti",
        salt_by=["file_id", "pos"],
    )


def explode_record_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and `field` with a `problem`: not_object, missing_key, null_required or bad_value."""
    return records.selectExpr("file_id", "pos", explode_violations("violations"))


def _validate_records(
    parsed: DataFrame,
    field_exprs: Mapping[str, str],
    schema: Columns,
    violations_sql: str,
) -> DataFrame:
    elements = explode_file_elements(parsed).selectExpr(
        "*", f"try_cast(element AS {object_type(schema)}) AS fields"
    )
    validation_sql = f"CASE WHEN pos IS NULL THEN NULL WHEN fields IS NULL THEN '{NOT_OBJECT}' ELSE {violations_sql} END"
    return with_column_no_pushdown(elements, "violations", validation_sql).selectExpr(
        "* EXCEPT (element, fields)",
        "if(violations != '', to_json(element), NULL) AS record",
        *(
            f"{convert(expr, schema[name])} AS {name}"
            for name, expr in field_exprs.items()
        ),
    )
