"""Parse the flat category feed, a second source of categories that has images but no hierarchy."""

from pyspark.sql import DataFrame

from shelfloom.catalog.records import parse_files
from shelfloom.functions.json_values import convert, object_type
from shelfloom.operators.lineage import with_column_no_pushdown
from shelfloom.schemas import FLAT_CATEGORY_RECORD

_HAS_MISSING_KEY = " OR ".join(
    f"element.{name} IS NULL" for name in FLAT_CATEGORY_RECORD
)
_OUTCOME = f"""CASE
    WHEN as_array != 'ok' THEN as_array
    WHEN exists(elements, element -> element IS NULL) THEN 'not_object'
    WHEN exists(elements, element -> {_HAS_MISSING_KEY}) THEN 'missing_key'
    ELSE 'ok' END"""


def parse_flat_files(files: DataFrame) -> DataFrame:
    """Add each file's `elements` and `outcome`. Any non-object element or missing key invalidates the whole file."""
    parsed = parse_files(files, object_type(FLAT_CATEGORY_RECORD)).withColumnRenamed(
        "outcome", "as_array"
    )
    return with_column_no_pushdown(parsed, "outcome", _OUTCOME)


def flat_categories(files: DataFrame) -> DataFrame:
    """Return typed records from the valid files, each with its `pos` and its file's `record_count`."""
    return (
        parse_flat_files(files)
        .selectExpr(
            "file_id",
            "written_at",
            "array_size(elements) AS record_count",
            "posexplode(if(outcome = 'ok', elements, NULL)) AS (pos, element)",
        )
        .selectExpr(
            "file_id",
            "pos",
            *(
                f"{convert(f'element.{name}', data_type)} AS {name}"
                for name, data_type in FLAT_CATEGORY_RECORD.items()
            ),
            "record_count",
            "written_at",
        )
    )
