"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from shelfloom.queries.sql import captures
from shelfloom.queries.sql.captures import ORDER_BY_LATEST, PRODUCT_COLUMNS
from shelfloom.queries.sql.files import PRODUCT_RECORDS
from shelfloom.queries.sql.jobs import DIMENSION_COLUMNS, INSERTED_CATEGORY_RECORDS

STREAM_LOAD_PRODUCTS = f"""
SELECT * FROM products UNION ALL
SELECT {PRODUCT_COLUMNS} FROM (FROM ({PRODUCT_RECORDS}) QUALIFY bool_and(problems = []) OVER (PARTITION BY file_id))
ANTI JOIN products USING (id) QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, pos) = 1"""

STREAM_LOAD_CATEGORIES = (
    f"SELECT {DIMENSION_COLUMNS}, file_id, pos FROM ({INSERTED_CATEGORY_RECORDS})"
)

STREAM_STAGE_LISTINGS = f"""
SELECT listing_category_id, pos, response_id, {PRODUCT_COLUMNS}
FROM ({captures.FLATTEN_LISTINGS}) SEMI JOIN ({captures.LATEST_OK_FIRST_PAGES}) USING (response_id)"""

STREAM_LATEST_OFFERS = f"""
SELECT id, name, price, quantity_sold, listing_category_id,
    min(fetched_at) OVER product AS first_seen_at, fetched_at AS last_seen_at,
    min(price) OVER product AS min_price, max(price) OVER product AS max_price
FROM ({captures.PRODUCT_OBSERVATIONS}) WINDOW product AS (PARTITION BY id)
QUALIFY row_number() OVER (product {ORDER_BY_LATEST}, pos DESC) = 1"""

STREAM_PRICE_DROPS = f"""
WITH seen AS (
    FROM ({captures.PRODUCT_OBSERVATIONS}) QUALIFY row_number() OVER (PARTITION BY id, response_id ORDER BY pos) = 1
), accepted AS (
    FROM seen WINDOW earlier AS (PARTITION BY id ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (fetched_at > max(fetched_at) OVER earlier) IS NOT FALSE
)
SELECT id, response_id, listing_category_id, fetched_at,
    lag(price) OVER (PARTITION BY id ORDER BY response_id) AS old_price, price AS new_price
FROM accepted QUALIFY new_price < old_price"""

STREAM_FETCH_HEALTH = f"""
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS capture_count,
    count(*) FILTER (succeeded) AS ok_count, count(*) FILTER (error IS NULL AND status = 429) AS throttled_count,
    count(*) FILTER (error IS NULL) - ok_count - throttled_count AS http_errors, count(error) AS network_errors
FROM ({captures.ALL_CAPTURES}) GROUP BY 1, 2"""
