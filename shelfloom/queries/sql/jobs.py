"""DuckDB SQL for the expected output of the batch jobs."""

from shelfloom.queries.sql import captures, files
from shelfloom.queries.sql.captures import ORDER_BY_LATEST, PRODUCT_COLUMNS
from shelfloom.queries.sql.json_values import elements, integer, text

# Maps a validated taxonomy file record to the category dimension's columns.
DIMENSION_COLUMNS = """id AS category_id, name, level, parent_id, url_path,
    if(json_exists(element, 'is_leaf'), is_leaf, false) AS is_leaf"""


def _build_traversal_sql(runs: str, edges: str) -> str:
    """Build a query for all paths from a root, using each `run_no`'s own edges. A path's last edge may form a cycle."""
    return f"""
    WITH RECURSIVE edges AS MATERIALIZED ({edges}), walk AS (
        SELECT run_no, [id] AS visit_order, id, name, NULL::BIGINT AS parent_id, 1 AS level, false AS is_leaf,
            NULL::VARCHAR AS url_path, [id] AS path, false AS closes_cycle
        FROM (SELECT id, name, unnest((SELECT list(run_no) FROM ({runs}))) AS run_no FROM ({captures.DISCOVER_ROOTS}))
        UNION ALL
        SELECT walk.run_no, list_append(visit_order, pos), e.id, e.name, e.parent_id, level + 1, e.is_leaf,
            e.url_path, list_append(path, e.id), e.is_leaf IS NOT TRUE AND list_contains(path, e.id)
        FROM walk JOIN edges e ON e.run_no = walk.run_no AND e.requested_id = walk.id
        WHERE walk.is_leaf IS NOT TRUE AND NOT closes_cycle
    ) FROM walk"""


TRAVERSAL_PATHS = _build_traversal_sql(
    "SELECT 0 AS run_no", f"SELECT 0 AS run_no, * FROM ({captures.CATEGORY_EDGES})"
)

BUILD_TAXONOMY = f"""
SELECT visit_order, id, name, parent_id, level, is_leaf, url_path FROM ({TRAVERSAL_PATHS}) WHERE NOT closes_cycle"""

INDEX_FLAT_CATEGORIES = f"""
SELECT file_id, pos, {integer("element -> 'catid'")} AS catid, {text("element -> 'name'")} AS name,
    {text("element -> 'image'")} AS image, {text("element -> 'aasd'")} AS aasd,
    (count(*) OVER (PARTITION BY file_id))::INT AS record_count
FROM (SELECT file_id, {elements("try_cast(content AS JSON)", "element")} FROM flat_category_files)
QUALIFY bool_and(list_has_all(json_keys(element), ['catid', 'name', 'image', 'aasd'])) OVER (PARTITION BY file_id)"""

_LEAF_VISITS = f"""
SELECT id AS listing_category_id, (row_number() OVER (ORDER BY file_id, pos))::INT AS place
FROM ({files.FILE_VISITS}) WHERE leaf AND id IS NOT NULL"""

STAGE_LEAF_PRODUCTS = f"""
SELECT listing_category_id, pos, {PRODUCT_COLUMNS} FROM ({captures.FLATTEN_LISTINGS})
SEMI JOIN ({captures.LATEST_FIRST_PAGES}) USING (response_id) SEMI JOIN ({_LEAF_VISITS}) USING (listing_category_id)"""

STAGE_FIRST_LEAVES = f"""
WITH leaves AS (SELECT listing_category_id, min(place) AS leaf_rank FROM ({_LEAF_VISITS}) WHERE place <= 10 GROUP BY 1)
SELECT listing_category_id, pos, leaf_rank, {PRODUCT_COLUMNS}
FROM ({STAGE_LEAF_PRODUCTS}) JOIN leaves USING (listing_category_id)"""

RESTAGE_PRODUCT_FOLDER = f"""
WITH starting AS (
    FROM ({files.SCAN_PRODUCT_FILES}) JOIN product_files USING (file_id) WHERE listing_category_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_category_id ORDER BY written_at DESC, file_id DESC) = 1
), fetched AS (
    SELECT category_id AS listing_category_id, response_id, items FROM ({captures.LATEST_OK_FIRST_PAGES})
)
SELECT listing_category_id,
    CASE WHEN response_id IS NULL THEN 'kept' WHEN file_id IS NULL THEN 'created' ELSE 'replaced' END AS action,
    file_id, response_id, coalesce(json_array_length(items)::INT, record_count) AS record_count
FROM starting FULL JOIN fetched USING (listing_category_id)"""

INSERTED_CATEGORY_RECORDS = f"""
FROM (FROM ({files.CATEGORY_RECORDS}) QUALIFY bool_and(problems = []) OVER (PARTITION BY file_id))
WHERE id NOT IN (SELECT category_id FROM dim_category)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id, pos) = 1"""

LOAD_DIM_CATEGORY = f"""
SELECT * FROM dim_category UNION ALL SELECT {DIMENSION_COLUMNS} FROM ({INSERTED_CATEGORY_RECORDS})"""

LOAD_PRODUCTS = f"""
SELECT * FROM products UNION ALL
SELECT {PRODUCT_COLUMNS} FROM ({files.PRODUCT_RECORDS})
ANTI JOIN ({files.REJECTED_BATCHES}) USING (batch_id) ANTI JOIN products USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, file_id, pos) = 1"""

LOAD_PRODUCTS_QUARANTINE = f"""
SELECT {PRODUCT_COLUMNS}, file_id, pos FROM ({files.PRODUCT_RECORDS}) ANTI JOIN products USING (id) WHERE problems = []
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, file_id, pos) = 1"""

LOAD_CATALOG_DATABASE = f"""
SELECT 'dim_category' AS table_name, category_id AS id, name, parent_id, NULL::DECIMAL(38,6) AS price
FROM ({LOAD_DIM_CATEGORY})
UNION ALL SELECT 'products', id, name, category_id, price FROM ({LOAD_PRODUCTS})"""

UPSERT_PRODUCTS = f"""
WITH source AS (
    SELECT {PRODUCT_COLUMNS} FROM ({captures.PRODUCT_OBSERVATIONS})
    QUALIFY row_number() OVER (PARTITION BY id {ORDER_BY_LATEST}, pos DESC) = 1
)
SELECT source.*, CASE WHEN products.id IS NULL THEN 'inserted'
    WHEN source IS DISTINCT FROM products THEN 'updated' ELSE 'unchanged' END AS action
FROM source LEFT JOIN products ON products.id = source.id
UNION ALL SELECT *, 'unseen' FROM products ANTI JOIN source USING (id)"""

_NAMED_VISITS = f"""
SELECT id AS category_id, name, level, parent_id, url_path, is_leaf, visit_order
FROM ({BUILD_TAXONOMY}) WHERE name IS NOT NULL"""

UPSERT_CATEGORIES = f"""
WITH source AS (
    SELECT * EXCLUDE visit_order FROM ({_NAMED_VISITS})
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY level = 1, visit_order) = 1
), written AS (
    SELECT source.*, if(kept.category_id IS NULL, 'inserted', 'updated') AS action
    FROM source LEFT JOIN dim_category kept ON kept.category_id = source.category_id
    WHERE kept.category_id IS NULL OR source.level > 1 AND source IS DISTINCT FROM kept
)
SELECT * FROM written UNION ALL
SELECT *, if(category_id IN (SELECT category_id FROM source), 'unchanged', 'unseen')
FROM dim_category ANTI JOIN written USING (category_id)"""

REFRESH_CATEGORIES = f"""
SELECT *, false AS is_new FROM dim_category UNION ALL
SELECT * EXCLUDE visit_order, true FROM ({_NAMED_VISITS}) ANTI JOIN dim_category USING (category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY visit_order) = 1"""

REFRESH_CATALOG = f"""
WITH refreshed AS (
    SELECT *, false AS is_new FROM products UNION ALL
    SELECT {PRODUCT_COLUMNS}, true FROM ({captures.PRODUCT_OBSERVATIONS})
    SEMI JOIN ({captures.LATEST_FIRST_PAGES}) USING (response_id) ANTI JOIN products USING (id)
    WHERE listing_category_id IN (SELECT id FROM ({BUILD_TAXONOMY}) WHERE is_leaf)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_category_id, pos) = 1
)
SELECT refreshed.*, category.name AS category_name
FROM refreshed LEFT JOIN ({REFRESH_CATEGORIES}) category USING (category_id)"""

_RUNS = (
    "SELECT run_no FROM category_responses UNION SELECT run_no FROM listing_responses"
)
_QUALIFY_LATEST_PER_RUN = f"QUALIFY row_number() OVER (PARTITION BY run_no, category_id {ORDER_BY_LATEST}) = 1"
_EDGES_PER_RUN = f"""
FROM ({captures.CHILDREN})
JOIN (SELECT response_id, run_no FROM category_responses {_QUALIFY_LATEST_PER_RUN}) USING (response_id)"""

_RUN_CTES = f"""
WITH visits AS MATERIALIZED (
    FROM ({_build_traversal_sql(_RUNS, _EDGES_PER_RUN)}) WHERE NOT closes_cycle
), leaves AS (
    SELECT DISTINCT run_no, id AS listing_category_id FROM visits WHERE is_leaf
), staged AS MATERIALIZED (
    FROM ({captures.FLATTEN_LISTINGS}) SEMI JOIN leaves USING (run_no, listing_category_id)
    SEMI JOIN (FROM listing_responses WHERE page_no = 1 {_QUALIFY_LATEST_PER_RUN}) USING (response_id)
)"""

SCHEDULED_DATABASE_REFRESH = f"""{_RUN_CTES}
SELECT 'product' AS kind, id, name, category_id AS parent_id, price, NULL::INT AS run_no, NULL::INT AS record_count
FROM products
UNION ALL SELECT 'category', category_id, name, parent_id, NULL, NULL, NULL FROM dim_category
UNION ALL SELECT 'product', id, name, category_id::BIGINT, price, run_no, NULL
FROM staged ANTI JOIN products USING (id) WHERE loadable
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no, listing_category_id, pos) = 1
UNION ALL SELECT 'category', id, name, parent_id, NULL, run_no, NULL
FROM visits WHERE name IS NOT NULL AND id NOT IN (SELECT category_id FROM dim_category)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no, visit_order) = 1
UNION ALL SELECT 'file', listing_category_id, NULL, NULL, NULL, run_no, pos + 1 FROM staged
QUALIFY row_number() OVER (PARTITION BY listing_category_id ORDER BY run_no DESC, pos DESC) = 1"""

SCHEDULED_REFRESH = f"""{_RUN_CTES}, new_categories AS (
    SELECT min(run_no) AS run_no FROM visits
    WHERE name IS NOT NULL AND id NOT IN (SELECT category_id FROM dim_category) GROUP BY id
), new_products AS (
    SELECT min(run_no) AS run_no FROM staged ANTI JOIN products USING (id) WHERE loadable GROUP BY id
), counted AS (
    SELECT run_no,
        (SELECT count(*) FROM visits WHERE run_no = runs.run_no) AS visit_count,
        (SELECT count(*) FROM leaves WHERE run_no = runs.run_no) AS leaf_count,
        (SELECT count(*) FROM staged WHERE run_no = runs.run_no) AS staged_rows,
        (SELECT count(*) FROM new_categories WHERE run_no = runs.run_no) AS categories_added,
        (SELECT count(*) FROM new_products WHERE run_no = runs.run_no) AS products_added
    FROM ({_RUNS}) runs
)
SELECT *,
    (SELECT count(*) FROM dim_category) + (sum(categories_added) OVER (ORDER BY run_no))::BIGINT AS category_total,
    (SELECT count(*) FROM products) + (sum(products_added) OVER (ORDER BY run_no))::BIGINT AS product_total
FROM counted"""

REJECT_REPORT = f"""
SELECT 'children' AS stage, response_id AS source_id, category_id::VARCHAR AS source_key, outcome AS reason, status,
    left(body, 200) AS excerpt
FROM ({captures.CLASSIFIED_CHILDREN}) WHERE outcome NOT IN ('ok', 'empty')
UNION ALL SELECT 'listing', response_id, category_id::VARCHAR, outcome, status, left(body, 200)
FROM ({captures.CLASSIFIED_LISTINGS}) WHERE outcome != 'ok'
UNION ALL SELECT 'taxonomy_file', file_id, NULL, outcome, NULL, left(content, 200)
FROM ({files.CLASSIFIED_TAXONOMY_FILES}) WHERE outcome IN ('bad_json', 'not_array')
UNION ALL SELECT 'product_file', file_id, file_name, outcome, NULL, left(content, 200)
FROM ({files.CLASSIFIED_PRODUCT_FILES}) WHERE outcome IN ('bad_json', 'not_array')"""
