"""Extract links from captured pages and discover the root categories of a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, posexplode

from shelfloom.functions.html import extract_href_attributes, href_value
from shelfloom.functions.text import (
    CATEGORY_LINK,
    extract_linked_category_id,
    format_root_label,
)
from shelfloom.operators.lineage import with_column_no_pushdown
from shelfloom.operators.ordered import add_row_numbers


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract the decoded `href` and `pos` on the page of every anchor outside comments, scripts and styles."""
    anchors = pages.select(
        "page_id",
        posexplode(extract_href_attributes(col("html"))).alias("pos", "attribute"),
    )
    return anchors.select("page_id", "pos", href_value(col("attribute")).alias("href"))


def extract_category_links(pages: DataFrame, pattern: str = CATEGORY_LINK) -> DataFrame:
    """Return one (`page_id`, `id`) row per category link, regardless of host or tree depth."""
    links = with_column_no_pushdown(
        extract_links(pages), "id", extract_linked_category_id("href", pattern)
    )
    return links.filter("id IS NOT NULL").select("page_id", "id")


def extract_root_ids(pages: DataFrame, pattern: str = CATEGORY_LINK) -> DataFrame:
    """Return the distinct category `id`s that the pages link to."""
    return extract_category_links(pages, pattern).select("id").distinct()


def discover_roots(pages: DataFrame, pattern: str = CATEGORY_LINK) -> DataFrame:
    """Return each root with its placeholder name, rank in crawl order, and link and page counts."""
    roots = (
        extract_category_links(pages, pattern)
        .groupBy("id")
        .agg(
            count("*").alias("link_count"),
            count_distinct("page_id").alias("page_count"),
        )
    )
    return add_row_numbers(roots, ["id"], "root_rank").select(
        "id",
        format_root_label("id").alias("name"),
        "root_rank",
        "link_count",
        "page_count",
    )
