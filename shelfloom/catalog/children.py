"""Validate child category responses and extract their parent-child edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfloom.catalog.captures import DOCUMENT, TRANSPORT_FAILURE, get_latest_captures
from shelfloom.functions.json_values import (
    convert,
    is_object,
    is_truthy,
    member,
    object_type,
)
from shelfloom.operators.lineage import with_column_no_pushdown

_CHILDREN = member(
    "document",
    "data",
    f"array<{object_type(['id', 'name', 'parent_id', 'is_leaf', 'url_path'])}>",
)
_DATA = member("document", "data")

_OUTCOME = f"""coalesce({TRANSPORT_FAILURE}, CASE
    WHEN document IS NULL THEN 'bad_json'
    WHEN NOT {is_object("document")} THEN 'not_object'
    WHEN children IS NULL THEN if(to_json({_DATA}) NOT IN ('{{}}', '""'), 'bad_data', 'empty')
    WHEN size(children) = 0 THEN 'empty'
    WHEN exists(children, child -> child.name IS NULL OR {convert("child.id", "bigint")} IS NULL) THEN 'bad_item'
    ELSE 'ok' END)"""

# SQL for the typed fields of the payload element `child`. A missing `is_leaf` is false; an explicit null stays null.
CHILD_FIELDS = {
    "id": convert("child.id", "bigint"),
    "name": convert("child.name", "string"),
    "parent_id": convert("child.parent_id", "bigint"),
    "is_leaf": f"if(is_variant_null(child.is_leaf), NULL, {is_truthy('child.is_leaf')})",
    "url_path": convert("child.url_path", "string"),
}


def parse_children(responses: DataFrame) -> DataFrame:
    """Add each response's `outcome` and its untyped `children`, parsing the body once.

    The outcome is fetch_error, http_status, bad_json, not_object, empty, bad_data (`data` is not an array),
    bad_item (a child lacks a name key or a valid id, which invalidates the whole response) or ok.
    """
    parsed = responses.selectExpr("*", f"{DOCUMENT} AS document").selectExpr(
        "*", f"{_CHILDREN} AS children"
    )
    return with_column_no_pushdown(parsed, "outcome", _OUTCOME).drop("document")


def children_outcomes(responses: DataFrame) -> DataFrame:
    """Return each capture's outcome and number of usable children."""
    return (
        parse_children(responses)
        .selectExpr(
            "response_id",
            "run_no",
            "category_id",
            "outcome",
            "if(outcome = 'ok', size(children), 0) AS child_count",
        )
        .distinct()
    )


def explode_children(
    parsed: DataFrame, keep: Sequence[str], keep_childless: bool = False
) -> DataFrame:
    """Explode ok responses into one row per child, with the `keep` columns, `pos` and the typed child fields.

    With `keep_childless`, each non-ok response produces one row with a null `pos`.
    """
    explode_fn = "posexplode_outer" if keep_childless else "posexplode"
    return parsed.selectExpr(
        *keep, f"{explode_fn}(if(outcome = 'ok', children, NULL)) AS (pos, child)"
    ).selectExpr(
        "* EXCEPT (child)",
        *(f"{expr} AS {name}" for name, expr in CHILD_FIELDS.items()),
    )


def build_category_edges(responses: DataFrame) -> DataFrame:
    """Build ordered child edges from each category's latest capture, with no fallback to an older one on failure.

    `requested_id` is the parent in the request; `parent_id` comes from the payload and may differ.
    """
    return explode_children(
        parse_children(get_latest_captures(responses)), ["category_id AS requested_id"]
    )
