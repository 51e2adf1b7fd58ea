"""Validate product listing responses and flatten them into product rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, size, sort_array, struct

from shelfloom.catalog.captures import (
    CAPTURE_ORDER,
    DOCUMENT,
    TRANSPORT_FAILURE,
    deduplicate_captures,
    first_pages,
    get_latest_captures,
)
from shelfloom.functions.json_values import (
    convert,
    integer_from_text,
    is_object,
    is_truthy,
    member,
    object_type,
    or_default,
    serialize,
)
from shelfloom.functions.text import format_category_file_name
from shelfloom.functions.violations import build_field_checks, list_violations
from shelfloom.operators.lineage import with_column_no_pushdown
from shelfloom.operators.picking import top_n_per_key
from shelfloom.operators.skew import repartition_if_small
from shelfloom.schemas import PRODUCT_RECORD, PRODUCTS

# The number of items the crawler requests per page.
PAGE_SIZE = 40

OBSERVATION_ORDER = (*CAPTURE_ORDER, "pos")

# Item keys that are parsed rather than copied. A malformed value in either can invalidate the listing.
_NESTED_KEYS = ("quantity_sold", "primary_category_path")
_COPIED_KEYS = tuple(
    name for name in PRODUCT_RECORD if name not in ("quantity_sold", "category_id")
)

_CATEGORY_TEXT = (
    "substring_index(coalesce(string(item.primary_category_path), ''), '/', -1)"
)

# SQL for the product fields of the payload element `item`: JSON values, staged values and the loader's validation.
_JSON_FIELDS = {
    name: f"item.{name}" for name in PRODUCT_RECORD if name != "category_id"
} | {"quantity_sold": or_default(member("item.quantity_sold", "value"), "0")}
_FIELDS = {
    name: convert(expr, PRODUCT_RECORD[name]) for name, expr in _JSON_FIELDS.items()
} | {"category_id": _CATEGORY_TEXT}
_VIOLATIONS = list_violations(
    *build_field_checks(_JSON_FIELDS, PRODUCTS.columns, not_null=PRODUCTS.required),
    f"if({integer_from_text(_CATEGORY_TEXT)} IS NULL, 'category_id:bad_value', NULL)",
)
_TYPED_OR_RAW_VALUES = (
    f"coalesce(CAST({name} AS variant), {expr}) AS {name}"
    for name, expr in _JSON_FIELDS.items()
)
_RECORD = serialize(f"struct({', '.join(_TYPED_OR_RAW_VALUES)}, category_id)")

_MALFORMED_ITEM = f"""item IS NULL
    OR NOT {is_object("item.quantity_sold")} AND {is_truthy("item.quantity_sold")}
    OR coalesce(schema_of_variant(item.primary_category_path), 'STRING') != 'STRING'"""

_BLOCK = member("document", "block")
_OUTCOME = f"""coalesce({TRANSPORT_FAILURE}, CASE
    WHEN document IS NULL THEN 'bad_json'
    WHEN NOT {is_object("document")} THEN 'not_object'
    WHEN items IS NULL AND {_BLOCK} IS NOT NULL AND NOT {is_object(_BLOCK)} THEN 'bad_block'
    WHEN items IS NULL AND {member("document", "block.data")} IS NOT NULL THEN 'not_list'
    WHEN items IS NULL OR size(items) = 0 THEN 'empty'
    WHEN exists(items, item -> {_MALFORMED_ITEM}) THEN 'bad_item'
    ELSE 'ok' END)"""

_CAPTURE_COLUMNS = (
    "response_id",
    "run_no",
    "category_id AS listing_category_id",
    "page_no",
    "fetched_at",
)


def unwrap_listings(responses: DataFrame, item_type: str) -> DataFrame:
    """Add the parsed `document` and its `items`: the `data` array (even if empty), falling back to `block.data`."""
    array_exprs = (
        member("document", path, f"array<{item_type}>")
        for path in ("data", "block.data")
    )
    parsed = responses.selectExpr("*", f"{DOCUMENT} AS document")
    return parsed.selectExpr("*", f"coalesce({', '.join(array_exprs)}) AS items")


def parse_listings(responses: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Add each response's `outcome`, and `items` with the source keys needed for the given product fields.

    The outcome is fetch_error, http_status, bad_json, not_object, bad_block, not_list, empty, bad_item
    (one malformed item invalidates the whole listing) or ok.
    """
    keys = [*_NESTED_KEYS, *(name for name in fields if name in _COPIED_KEYS)]
    return with_column_no_pushdown(
        unwrap_listings(responses, object_type(keys)), "outcome", _OUTCOME
    )


def listing_outcomes(responses: DataFrame) -> DataFrame:
    """Return each capture's outcome and the number of products it yields."""
    return (
        parse_listings(repartition_if_small(responses))
        .withColumn("item_count", F.expr("if(outcome = 'ok', size(items), 0)"))
        .select(
            "response_id", "run_no", "category_id", "page_no", "outcome", "item_count"
        )
        .distinct()
    )


def explode_products(
    responses: DataFrame,
    keep: Sequence[str] = _CAPTURE_COLUMNS,
    keep_skipped: bool = False,
) -> DataFrame:
    """Explode ok responses into one row per item, with the `keep` expressions, `pos`, product fields and `violations`.

    For items with violations, `record` holds the fields as JSON, with unconvertible values left raw.
    With `keep_skipped`, each non-ok response produces one row with a null `pos`. `keep` may reference
    `outcome`. No shuffle is needed, and fields that the caller does not use are never converted.
    """
    explode_fn = "posexplode_outer" if keep_skipped else "posexplode"
    return (
        parse_listings(responses, PRODUCT_RECORD)
        .selectExpr(
            *keep, f"{explode_fn}(if(outcome = 'ok', items, NULL)) AS (pos, item)"
        )
        .selectExpr(
            "*",
            *(f"{expr} AS {name}" for name, expr in _FIELDS.items()),
            f"{_VIOLATIONS} AS violations",
        )
        .selectExpr(
            "* EXCEPT (item)",
            f"if(violations = '' OR pos IS NULL, NULL, {_RECORD}) AS record",
        )
    )


def flatten_listings(responses: DataFrame) -> DataFrame:
    """Return a typed row per item of each ok capture. `loadable` flags rows that are valid for the product table."""
    return explode_products(deduplicate_captures(responses)).selectExpr(
        "response_id",
        "pos",
        "run_no",
        "listing_category_id",
        "page_no",
        "fetched_at",
        *PRODUCT_RECORD,
        "violations = '' AS loadable",
    )


def sightings(responses: DataFrame) -> DataFrame:
    """Return all loadable product rows with a numeric `category_id`, without deduplicating captures.

    Most callers compute a max or a set, which duplicates do not affect. The rest deduplicate after
    selecting the few columns they need, which avoids shuffling response bodies.
    """
    loadable = explode_products(repartition_if_small(responses)).filter(
        "violations = ''"
    )
    return loadable.withColumn("category_id", F.expr("try_cast(category_id AS bigint)"))


def build_products_array_sql(fields: Iterable[str]) -> str:
    """Build SQL that converts `items` from `parse_listings` to an array of typed products with the given fields."""
    return f"transform(items, item -> struct({', '.join(f'{_FIELDS[name]} AS {name}' for name in fields)}))"


def parse_ok_listings(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ok captures with the shop's `stated_total` and a `products` array, keeping duplicate deliveries."""
    return (
        parse_listings(repartition_if_small(responses), fields)
        .filter("outcome = 'ok'")
        .selectExpr(
            *_CAPTURE_COLUMNS,
            f"{convert(member('document', 'paging.total'), 'bigint')} AS stated_total",
            f"{build_products_array_sql(fields)} AS products",
        )
    )


def get_latest_ok_pages(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest `parse_ok_listings` row for each category, run and page."""
    return get_latest_captures(
        parse_ok_listings(responses, fields),
        ["listing_category_id", "run_no", "page_no"],
    )


def get_latest_ok_first_pages(responses: DataFrame) -> DataFrame:
    """Return each category's latest ok capture of page 1, including its body. Later failures are ignored."""
    ok_pages = parse_listings(repartition_if_small(first_pages(responses))).filter(
        "outcome = 'ok'"
    )
    return get_latest_captures(ok_pages.select(*responses.columns))


def first_listing_page(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the first `page_size` items per category and run, ranked across all captured pages."""
    items = get_latest_ok_pages(responses, ["id", "name", "price"]).selectExpr(
        "listing_category_id",
        "run_no",
        "page_no",
        "posexplode(products) AS (pos, product)",
    )
    return top_n_per_key(
        items,
        ["listing_category_id", "run_no"],
        ["page_no", "pos"],
        page_size,
        "listing_rank",
    ).select(
        "listing_category_id", "run_no", "listing_rank", "page_no", "pos", "product.*"
    )


def listing_files(responses: DataFrame) -> DataFrame:
    """Serialize each category's latest ok first page as an indented JSON array for the product loader."""
    return parse_listings(get_latest_ok_first_pages(responses), PRODUCT_RECORD).select(
        col("category_id").alias("listing_category_id"),
        format_category_file_name("category_id").alias("file_name"),
        size("items").alias("record_count"),
        F.expr(serialize(build_products_array_sql(PRODUCT_RECORD), indent=True)).alias(
            "content"
        ),
    )


def build_staged_files(staged: DataFrame) -> DataFrame:
    """Build each category's `file_name` and `content` (a JSON array with one record per line) from staged rows.

    Unconvertible values are left raw, so loading the file rejects the same records. Each group holds one listing.
    """
    record = coalesce(
        "record", F.expr(serialize(f"struct({', '.join(PRODUCT_RECORD)})"))
    ).alias("record")
    return (
        staged.groupBy(
            format_category_file_name("listing_category_id").alias("file_name")
        )
        .agg(sort_array(collect_list(struct("pos", record))).alias("listed"))
        .selectExpr(
            "file_name",
            r"concat('[\n  ', array_join(listed.record, ',\n  '), '\n]\n') AS content",
        )
    )
