"""Parse taxonomy snapshots, select the leaves whose listings are staged, and serialize snapshots as JSON files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    row_number,
    sort_array,
    struct,
)

from shelfloom.catalog.records import UNREADABLE, explode_file_elements, parse_files
from shelfloom.functions.json_values import convert, is_truthy, object_type, serialize
from shelfloom.operators.ordered import add_row_numbers
from shelfloom.schemas import CATEGORY_RECORD

# The default number of leaf visits processed per staging run.
DEFAULT_LEAF_LIMIT = 10

# Leaves are identified by the `is_leaf` flag: no products are staged for a non-leaf category without children.
IS_LEAF_VISIT = "(is_leaf AND id IS NOT NULL)"

# Matches the file names generated by `build_snapshot_files`.
SNAPSHOT_FILE_NAME = r"\Ataxonomy-[0-9]{10,}\.json\z"

# Up to this limit, take the top N visits per partition and rank them in a single task to avoid a full sort.
_SMALL_LIMIT = 10_000


def parse_snapshot_visits(files: DataFrame) -> DataFrame:
    """Parse taxonomy files leniently into `explode_file_elements` rows. Invalid values become null or false."""
    return explode_file_elements(
        parse_files(files, object_type(["id", "level", "is_leaf"]))
    ).selectExpr(
        "* EXCEPT (element)",
        "array(file_id, pos) AS visit_order",
        f"{convert('element.id', 'bigint')} AS id",
        f"{convert('element.level', 'int')} AS level",
        f"{is_truthy('element.is_leaf')} AS is_leaf",
    )


def compute_snapshot_counts(files: DataFrame) -> DataFrame:
    """Count visits, leaf visits, distinct categories and leaves per file, with its max depth; null if unreadable."""
    per_category = (
        parse_snapshot_visits(files)
        .groupBy("file_id", expr(f"NOT {UNREADABLE} AS readable"), "id")
        .agg(
            count("pos").alias("visits"),
            count_if("is_leaf").alias("as_leaf"),
            F.max("level").alias("level"),
        )
    )
    measures = {
        "visit_count": "sum(visits)",
        "leaf_visits": "sum(as_leaf)",
        "category_count": "count(id)",
        "leaf_count": "count_if(id IS NOT NULL AND as_leaf > 0)",
        "max_level": "max(level)",
    }
    return per_category.groupBy("file_id", "readable").agg(
        *(
            expr(f"if(readable, {measure}, NULL) AS {name}")
            for name, measure in measures.items()
        )
    )


def select_first_leaves(
    visits: DataFrame, limit: int | None = DEFAULT_LEAF_LIMIT
) -> DataFrame:
    """Return the distinct `id`s in the first `limit` leaf visits, each with the `leaf_rank` of its first visit.

    `limit` behaves like a slice stop: None selects all, 0 none, and -k all but the last k. It applies to
    visits, so a leaf that is visited twice counts twice toward the limit.
    """
    leaves = visits.filter(IS_LEAF_VISIT).select("id", "visit_order")
    if limit is not None and 0 <= limit <= _SMALL_LIMIT:
        first_leaves = leaves.orderBy("visit_order").limit(limit)
        ranked = first_leaves.withColumn(
            "place", row_number().over(Window.orderBy("visit_order"))
        )
    else:
        ranked = add_row_numbers(leaves, ["visit_order"], "place")
        if limit is not None:
            ranked = ranked.filter(
                col("place") <= (limit if limit > 0 else leaves.count() + limit)
            )
    return ranked.groupBy("id").agg(expr("int(min(place)) AS leaf_rank"))


def build_snapshot_files(visits: DataFrame, visits_per_file: int = 1_000) -> DataFrame:
    """Serialize a crawl's visits as JSON array files for the category loader.

    Visits are split into consecutive chunks in pre-order, so file size stays bounded as the catalog grows
    and loading by `file_id` preserves the visit order.
    """
    numbered = add_row_numbers(
        visits.select("visit_order", *CATEGORY_RECORD),
        ["visit_order"],
        "visit_no",
        start=0,
    )
    entry = struct("visit_no", struct(*CATEGORY_RECORD).alias("record"))
    return (
        numbered.groupBy(expr(f"visit_no div {visits_per_file} AS file_id"))
        .agg(sort_array(collect_list(entry)).alias("held"))
        .selectExpr(
            "file_id",
            "format_string('taxonomy-%010d.json', file_id) AS file_name",
            "size(held) AS record_count",
            f"{serialize('held.record', indent=True)} AS content",
        )
    )
