"""Streaming health metrics for a running crawl."""

from pyspark.sql import DataFrame

from shelfloom.analytics.fetching import count_hourly_fetches
from shelfloom.plans.results import JobResult
from shelfloom.sources.warehouse import Warehouse
from shelfloom.streaming.running import write_streaming_aggregate


def stream_fetch_health(
    category_responses: DataFrame, listing_responses: DataFrame, warehouse: Warehouse
) -> JobResult:
    """Maintain hourly counts of successful, throttled and failed requests in the `fetch_health` table.

    Captures and their duplicates can arrive weeks late, so no watermark is set. The state holds one small
    entry per response id, evenly distributed across the state store partitions.
    """
    hourly_counts_df = count_hourly_fetches(category_responses, listing_responses)
    return write_streaming_aggregate(
        hourly_counts_df, ["kind", "hour_start"], warehouse, "fetch_health"
    )
