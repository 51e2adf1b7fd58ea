"""DuckDB SQL reference queries for captured pages and responses."""

from shelfloom.queries.sql.json_values import (
    NUMBER_TYPES,
    convert,
    elements,
    integer,
    text,
    truthy,
)
from shelfloom.schemas import PRODUCTS

PRODUCT_COLUMNS = ", ".join(PRODUCTS.columns)
ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC"

_TYPED_FIELDS = {
    name: to_type for name, to_type in PRODUCTS.columns.items() if name != "category_id"
}
_ITEM_FIELD_EXPRS = {name: f"item -> '{name}'" for name in _TYPED_FIELDS} | {
    "quantity_sold": "coalesce(item -> '$.quantity_sold.value', '0')"
}

_ENVELOPE_FAILURE_CASES = """
    WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN status IS DISTINCT FROM 200 THEN 'http_status'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN json_type(doc) != 'OBJECT' THEN 'not_object'"""

# Named entity decoding is limited to the five predefined XML entities.
EXTRACT_LINKS = r"""
WITH tags AS (
    SELECT page_id, unnest(found) AS tag, generate_subscripts(found, 1) AS place
    FROM (
        SELECT page_id, regexp_extract_all(
            html, '(?is)<!--.*?-->|<script\b.*?</script|<style\b.*?</style|<[a-z](?:"[^"]*"|''[^'']*''|[^>])*>'
        ) AS found
        FROM shop_pages)
), attributes AS (
    SELECT page_id, place, list_filter(
        regexp_extract_all(tag, '[^\s/<>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?'),
        lambda attribute: regexp_matches(attribute, '(?i)^href(\s|=|$)'))[-1] AS attribute
    FROM tags WHERE regexp_matches(tag, '(?i)^<a[\s/]')
), encoded AS (
    SELECT *, regexp_replace(attribute, '(?is)^href\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3') AS value
    FROM attributes WHERE attribute IS NOT NULL
)
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS pos,
    coalesce(array_to_string(list_transform(regexp_extract_all(value, '&#?\w+;|&|[^&]+'), lambda piece: CASE
        WHEN regexp_full_match(piece, '&#([0-9]+|x[0-9a-fA-F]+);') THEN chr(('0' || piece[3:-2])::INT)
        ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[piece], piece)
    END), ''), '') AS href
FROM encoded"""

DISCOVER_ROOTS = f"""
SELECT id, 'ROOT_' || id AS name, row_number() OVER (ORDER BY id) AS root_rank,
    count(*) AS link_count, count(DISTINCT page_id) AS page_count
FROM (SELECT page_id, try_cast(regexp_extract(href, '/c([0-9]+)', 1) AS BIGINT) AS id FROM ({EXTRACT_LINKS}))
WHERE id IS NOT NULL GROUP BY id"""

CLASSIFIED_CHILDREN = f"""
SELECT *, CASE {_ENVELOPE_FAILURE_CASES}
    WHEN coalesce((doc -> 'data')::VARCHAR, '[]') IN ('[]', '{{}}', '""') THEN 'empty'
    WHEN json_type(doc -> 'data') != 'ARRAY' THEN 'bad_data'
    WHEN list_bool_or(list_transform(json_extract(doc, '$.data[*]'),
        lambda child: NOT json_exists(child, 'name') OR {integer("json_extract(child, 'id')")} IS NULL
    )) THEN 'bad_item'
    ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM category_responses)"""

LATEST_CHILDREN = f"FROM ({CLASSIFIED_CHILDREN}) QUALIFY row_number() OVER (PARTITION BY category_id {ORDER_BY_LATEST}) = 1"

CHILDREN = f"""
SELECT response_id, category_id AS requested_id, pos,
    {integer("child -> 'id'")} AS id,
    {text("child -> 'name'")} AS name,
    {integer("child -> 'parent_id'")} AS parent_id,
    if(json_type(child -> 'is_leaf') = 'NULL', NULL, {truthy("child -> 'is_leaf'")}) AS is_leaf,
    {text("child -> 'url_path'")} AS url_path
FROM (
    SELECT response_id, category_id, {elements("doc -> 'data'", "child")}
    FROM ({CLASSIFIED_CHILDREN}) WHERE outcome = 'ok')"""

CHILDREN_OUTCOMES = f"""
SELECT response_id, run_no, category_id, outcome,
    if(outcome = 'ok', json_array_length(doc, 'data'), 0)::INT AS child_count
FROM ({CLASSIFIED_CHILDREN})"""

CATEGORY_EDGES = f"SELECT * EXCLUDE response_id FROM ({CHILDREN}) SEMI JOIN ({LATEST_CHILDREN}) USING (response_id)"

CLASSIFIED_LISTINGS = f"""
WITH parsed AS (
    SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM listing_responses
), unwrapped AS (
    SELECT *, if(json_type(doc -> 'data') = 'ARRAY', doc -> 'data', doc -> '$.block.data') AS items FROM parsed
)
SELECT *, CASE {_ENVELOPE_FAILURE_CASES}
    WHEN items IS NULL AND json_type(doc -> 'block') != 'OBJECT' THEN 'bad_block'
    WHEN json_type(items) != 'ARRAY' THEN 'not_list'
    WHEN coalesce(json_array_length(items), 0) = 0 THEN 'empty'
    WHEN list_bool_or(list_transform(json_extract(items, '$[*]'), lambda item: json_type(item) != 'OBJECT'
        OR json_type(item, 'quantity_sold') != 'OBJECT' AND {truthy("json_extract(item, 'quantity_sold')")}
        OR json_type(item, 'primary_category_path') != 'VARCHAR'
    )) THEN 'bad_item'
    ELSE 'ok' END AS outcome
FROM unwrapped"""

LATEST_FIRST_PAGES = f"""
FROM ({CLASSIFIED_LISTINGS}) WHERE page_no = 1 QUALIFY row_number() OVER (PARTITION BY category_id {ORDER_BY_LATEST}) = 1"""

LATEST_OK_FIRST_PAGES = f"""
FROM ({CLASSIFIED_LISTINGS}) WHERE page_no = 1 AND outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY category_id {ORDER_BY_LATEST}) = 1"""

_LATEST_OK_PAGES = f"""
FROM ({CLASSIFIED_LISTINGS}) WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY category_id, run_no, page_no {ORDER_BY_LATEST}) = 1"""

LISTING_OUTCOMES = f"""
SELECT response_id, run_no, category_id, page_no, outcome,
    if(outcome = 'ok', json_array_length(items), 0)::INT AS item_count
FROM ({CLASSIFIED_LISTINGS})"""

FLATTEN_LISTINGS = f"""
WITH items AS (
    SELECT response_id, run_no, category_id AS listing_category_id, page_no, fetched_at, {elements("items", "item")}
    FROM ({CLASSIFIED_LISTINGS}) WHERE outcome = 'ok'
), typed AS (
    SELECT *, {", ".join(f"{convert(_ITEM_FIELD_EXPRS[name], to_type)} AS {name}" for name, to_type in _TYPED_FIELDS.items())},
        string_split(coalesce(item ->> 'primary_category_path', ''), '/')[-1] AS category_id
    FROM items
)
SELECT response_id, pos, run_no, listing_category_id, page_no, fetched_at, {PRODUCT_COLUMNS},
    {" AND ".join(f"{name} IS NOT NULL" for name in PRODUCTS.required)}
    AND {" AND ".join(f"({name} IS NOT NULL OR (({expr}) ->> '$') IS NULL)" for name, expr in _ITEM_FIELD_EXPRS.items())}
    AND {integer("to_json(category_id)")} IS NOT NULL AS loadable
FROM typed"""

PRODUCT_OBSERVATIONS = f"SELECT * REPLACE (category_id::BIGINT AS category_id) FROM ({FLATTEN_LISTINGS}) WHERE loadable"

_LATEST_OK_ROWS = (
    f"FROM ({FLATTEN_LISTINGS}) SEMI JOIN ({_LATEST_OK_PAGES}) USING (response_id)"
)

FIRST_LISTING_PAGE = f"""
SELECT listing_category_id, run_no,
    (row_number() OVER (PARTITION BY listing_category_id, run_no ORDER BY page_no, pos))::INT AS listing_rank,
    page_no, pos, id, name, price
FROM ({_LATEST_OK_ROWS}) QUALIFY listing_rank <= 40"""

ALL_CAPTURES = """
SELECT DISTINCT *, error IS NULL AND status IS NOT DISTINCT FROM 200 AS succeeded FROM (
    SELECT 'children' AS kind, * FROM category_responses
    UNION ALL BY NAME SELECT 'listing' AS kind, * FROM listing_responses)"""


def build_pending_requests_sql(categories_sql: str) -> str:
    """Build SQL that lists missing or failed requests for the (`category_id`, `is_leaf`) rows of `categories_sql`."""
    return f"""
    WITH tried AS (
        SELECT *, count(*) OVER (PARTITION BY kind, category_id) AS tries
        FROM ({ALL_CAPTURES}) WHERE coalesce(page_no, 1) = 1
        QUALIFY row_number() OVER (PARTITION BY kind, category_id {ORDER_BY_LATEST}) = 1
    )
    SELECT category_id, kind,
        format(if(is_leaf, 'https://shop.example/api/listings?limit=40&category={{}}&page=1',
            'https://shop.example/api/categories?include=children&parent_id={{}}'), category_id) AS url,
        CASE WHEN tries IS NULL THEN 'missing' WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN NOT succeeded THEN 'http_status' WHEN json_valid(body) IS NOT TRUE THEN 'bad_json' END AS reason,
        coalesce(tries, 0) AS attempts, fetched_at AS last_fetched_at
    FROM (SELECT *, if(is_leaf, 'listing', 'children') AS kind FROM ({categories_sql}))
    LEFT JOIN tried USING (category_id, kind) WHERE reason IS NOT NULL"""


PENDING_REQUESTS = build_pending_requests_sql("FROM dim_category")

CRAWL_RUN_HEALTH = f"""
WITH tries AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, response_id) = 1 AS is_first,
        bool_or(succeeded) OVER request AS ever
    FROM ({ALL_CAPTURES}) WINDOW request AS (PARTITION BY kind, run_no, category_id, page_no)
)
SELECT kind, run_no, count(*) AS capture_count, count(*) FILTER (is_first) AS request_count,
    count(*) FILTER (is_first AND succeeded) AS first_try_count,
    count(*) FILTER (is_first AND ever AND NOT succeeded) AS recovered_count,
    count(*) FILTER (is_first AND NOT ever) AS lost_count,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM tries GROUP BY kind, run_no"""

FAILURE_STREAKS = f"""
WITH fetches AS (
    SELECT *, lead(fetched_at) OVER in_time AS next_at, count(*) FILTER (succeeded) OVER in_time AS stretch
    FROM ({ALL_CAPTURES}) WHERE page_no = 1
    WINDOW in_time AS (PARTITION BY category_id ORDER BY fetched_at, response_id)
)
SELECT category_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    count(*) AS failure_count, min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
    first(next_at {ORDER_BY_LATEST}) AS recovered_at
FROM fetches WHERE NOT succeeded GROUP BY category_id, stretch HAVING count(*) >= 2"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY run_no) AS in_run
    FROM (SELECT run_no, {elements("items", "item")} FROM ({CLASSIFIED_LISTINGS}) WHERE outcome IN ('ok', 'bad_item'))
    WHERE json_type(item) = 'OBJECT'
), members AS (
    SELECT run_no, in_run, key AS field,
        CASE WHEN type IN {NUMBER_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END
            AS json_kind
    FROM objects, json_each(item)
)
SELECT run_no, field, json_kind, count(*) AS item_count, count(*) / max(in_run) AS item_share,
    min(run_no) OVER (PARTITION BY field, json_kind) AS first_run_no
FROM members GROUP BY run_no, field, json_kind"""

PAGE_ONE_SHORTFALL = f"""
WITH counted AS (
    SELECT listing_category_id, run_no, max(response_id) FILTER (page_no = 1) AS response_id,
        count(*) FILTER (page_no = 1) AS first_page_items, count(DISTINCT page_no) - 1 AS later_pages,
        count(DISTINCT id) - count(DISTINCT id) FILTER (page_no = 1) AS missed_products
    FROM ({_LATEST_OK_ROWS}) WHERE page_no >= 1 GROUP BY ALL
)
SELECT listing_category_id, run_no, first_page_items, {integer("doc -> '$.paging.total'")} AS stated_total,
    later_pages, missed_products
FROM counted JOIN ({CLASSIFIED_LISTINGS}) USING (response_id, run_no)
WHERE stated_total > first_page_items OR missed_products > 0"""

LISTING_CATEGORY_MISMATCH = f"""
SELECT listing_category_id, s.category_id AS primary_category_id,
    count(*) AS sighting_count, count(DISTINCT id) AS product_count,
    CASE WHEN l.category_id IS NULL OR p.category_id IS NULL THEN 'unknown'
        WHEN l.parent_id = p.category_id OR p.parent_id = l.category_id THEN 'parent_child'
        WHEN l.parent_id = p.parent_id THEN 'siblings' ELSE 'other' END AS relation
FROM ({PRODUCT_OBSERVATIONS}) s
LEFT JOIN dim_category l ON l.category_id = s.listing_category_id
LEFT JOIN dim_category p ON p.category_id = s.category_id
WHERE listing_category_id != s.category_id GROUP BY ALL"""

TAXONOMY_CHANGES = f"""
WITH answers AS (
    FROM ({CLASSIFIED_CHILDREN}) WHERE outcome IN ('ok', 'empty')
    QUALIFY row_number() OVER (PARTITION BY category_id, run_no {ORDER_BY_LATEST}) = 1
), pairs AS (
    SELECT run_no, lag(run_no) OVER runs AS previous_run_no, response_id AS later, lag(response_id) OVER runs AS earlier
    FROM answers WINDOW runs AS (PARTITION BY category_id ORDER BY run_no) QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT requested_id, run_no, id, previous_run_no,
        CASE WHEN bool_and(response_id = later) THEN 'added' WHEN bool_and(response_id = earlier) THEN 'removed'
            ELSE 'renamed' END AS change,
        first(name ORDER BY pos) FILTER (response_id = earlier) AS old_name,
        first(name ORDER BY pos) FILTER (response_id = later) AS new_name
    FROM (SELECT *, unnest([earlier, later]) AS response_id FROM pairs) JOIN ({CHILDREN}) USING (response_id)
    GROUP BY requested_id, run_no, id, previous_run_no
)
SELECT * REPLACE (CASE
    WHEN change = 'added' AND bool_or(change = 'removed') OVER child THEN 'moved_in'
    WHEN change = 'removed' AND bool_or(change = 'added') OVER child THEN 'moved_out'
    ELSE change END AS change)
FROM compared WHERE change != 'renamed' OR old_name IS DISTINCT FROM new_name
WINDOW child AS (PARTITION BY run_no, id)"""

LISTING_RANK_CHANGES = f"""
WITH pairs AS (
    SELECT run_no, lag(run_no) OVER runs AS previous_run_no, response_id AS later, lag(response_id) OVER runs AS earlier
    FROM ({_LATEST_OK_PAGES}) WHERE page_no = 1
    WINDOW runs AS (PARTITION BY category_id ORDER BY run_no) QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT listing_category_id, pair.run_no, id, previous_run_no,
        min(pos + 1) FILTER (response_id = earlier) AS old_rank, min(pos + 1) FILTER (response_id = later) AS new_rank
    FROM (SELECT *, unnest([earlier, later]) AS response_id FROM pairs) pair
    JOIN ({FLATTEN_LISTINGS}) USING (response_id)
    WHERE id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
    WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END AS movement
FROM compared"""

PRICE_HISTORY = f"""
WITH changes AS (
    SELECT id, price, fetched_at, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY id) AS seen
    FROM ({PRODUCT_OBSERVATIONS}) WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at, response_id, pos)
    QUALIFY price IS DISTINCT FROM lag(price) OVER in_time
)
SELECT id, (row_number() OVER versions)::INT AS version_no, price, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to, coalesce(lead(place) OVER versions, seen + 1) - place AS sighting_count
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY place)"""

UNITS_SOLD_BETWEEN_RUNS = f"""
WITH counters AS (
    FROM ({PRODUCT_OBSERVATIONS}) WHERE quantity_sold > 0
    QUALIFY row_number() OVER (PARTITION BY id, run_no {ORDER_BY_LATEST}, pos DESC) = 1
)
SELECT id, run_no, lag(run_no) OVER runs AS previous_run_no,
    quantity_sold::BIGINT - lag(quantity_sold) OVER runs AS units_sold,
    (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER runs)) / 86400e6 AS elapsed_days,
    CASE WHEN elapsed_days > 0 THEN units_sold / elapsed_days END AS units_per_day
FROM counters WINDOW runs AS (PARTITION BY id ORDER BY run_no) QUALIFY previous_run_no IS NOT NULL"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS (
    FROM ({PRODUCT_OBSERVATIONS}) WHERE price > 0 QUALIFY row_number() OVER (PARTITION BY id, run_no {ORDER_BY_LATEST}, pos DESC) = 1
)
SELECT later.category_id, later.run_no, count(*) AS matched_count,
    count(*) FILTER (later.price > earlier.price) AS raised_count,
    count(*) FILTER (later.price < earlier.price) AS lowered_count,
    geomean(later.price::DOUBLE / earlier.price::DOUBLE) AS price_index
FROM prices later JOIN prices earlier ON earlier.id = later.id AND earlier.run_no = later.run_no - 1 GROUP BY 1, 2"""

STALE_PRODUCTS = f"""
WITH newest AS (
    SELECT max(run_no) FROM listing_responses
), seen AS (
    SELECT id, max(run_no) AS last_seen_run, max(fetched_at) AS last_seen_at FROM ({FLATTEN_LISTINGS}) GROUP BY id
), checked AS (
    SELECT category_id FROM ({CLASSIFIED_LISTINGS})
    WHERE page_no = 1 AND run_no = (FROM newest) AND outcome IN ('ok', 'empty')
)
SELECT id, category_id, last_seen_run, last_seen_at, (category_id IN (FROM checked)) IS TRUE AS category_checked
FROM products LEFT JOIN seen USING (id) WHERE (last_seen_run = (FROM newest)) IS NOT TRUE"""
