"""Shared helpers for the category and listing response tables.

A capture is identified by its `response_id`. Its row may be delivered more than once, and a request may have
multiple captures, which can arrive out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfloom.functions.json_values import parse
from shelfloom.operators.lineage import materialize
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import fits_broadcast, repartition_if_small

CAPTURE_ORDER = ("fetched_at", "response_id")

# SQL expressions over a response row: success flag, failure reason, and parsed body (null on failure).
SUCCEEDED = "(error IS NULL AND status <=> 200)"
TRANSPORT_FAILURE = "CASE WHEN error IS NOT NULL THEN 'fetch_error' WHEN NOT status <=> 200 THEN 'http_status' END"
DOCUMENT = f"if({SUCCEEDED}, {parse('body')}, NULL)"


def deduplicate_captures(responses: DataFrame) -> DataFrame:
    """Deduplicate full rows by `response_id`. If only a few columns are needed, select them and use `distinct`.

    Duplicates are detected by id alone. If their ids fit in a broadcast, only the duplicates' bodies are shuffled.
    """
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().filter("count > 1").drop("count")
    )
    if not fits_broadcast(duplicate_ids):
        return responses.dropDuplicates(["response_id"])
    unique_rows = repartition_if_small(responses).join(
        broadcast(duplicate_ids), "response_id", "left_anti"
    )
    duplicate_rows = responses.join(
        broadcast(duplicate_ids), "response_id", "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["response_id"]))


def get_latest_captures(
    responses: DataFrame, keys: Sequence[str] = ("category_id",)
) -> DataFrame:
    """Return the latest capture per key, by fetch time rather than arrival time."""
    return last_per_key(responses, keys, CAPTURE_ORDER)


def first_pages(listing_responses: DataFrame) -> DataFrame:
    """Return the captures of page 1, the only page that is staged."""
    return listing_responses.filter("page_no = 1")
