"""DuckDB SQL reference queries for the category tree."""

from shelfloom.queries.sql import captures
from shelfloom.queries.sql.jobs import (
    BUILD_TAXONOMY,
    INDEX_FLAT_CATEGORIES,
    TRAVERSAL_PATHS,
)
from shelfloom.queries.sql.json_values import elements, integer

INFER_MISSING_CATEGORIES = f"""
WITH paths AS (
    SELECT fetched_at, response_id, pos,
        list_transform(string_split(item ->> 'primary_category_path', '/'), lambda id: {integer("to_json(id)")}) AS ids
    FROM (SELECT *, {elements("items", "item")} FROM ({captures.CLASSIFIED_LISTINGS}) WHERE outcome = 'ok')
), missing AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS sighting_count
    FROM (SELECT *, unnest(ids) AS category_id, generate_subscripts(ids, 1)::INT AS level FROM paths)
    ANTI JOIN dim_category USING (category_id) WHERE list_unique(ids) = len(ids)
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY (level > 1, fetched_at, response_id, pos) DESC) = 1
)
SELECT category_id, level, ids[level - 1] AS parent_id,
    ids[(SELECT max(list_position(ids[:missing.level], d.category_id)) FROM dim_category d)] AS stored_ancestor_id,
    sighting_count, (SELECT count(*) FROM products WHERE category_id = missing.category_id) AS product_count
FROM missing"""

CRAWL_REJECTS = f"""
WITH steps AS MATERIALIZED ({TRAVERSAL_PATHS}), latest AS ({captures.LATEST_CHILDREN})
SELECT 'children' AS stage, response_id AS source_id, id::VARCHAR AS source_key, coalesce(outcome, 'missing') AS reason,
    status, left(body, 200) AS excerpt
FROM steps LEFT JOIN latest ON category_id = id WHERE is_leaf IS NOT TRUE AND reason NOT IN ('ok', 'empty')
UNION SELECT 'children', response_id, category_id::VARCHAR, 'cycle', NULL, 'child ' || id || ' is already on the path'
FROM steps JOIN latest ON category_id = path[-2] WHERE closes_cycle"""

CRAWL_FRONTIER = captures.build_pending_requests_sql(
    f"SELECT DISTINCT id AS category_id, is_leaf IS TRUE AS is_leaf FROM ({BUILD_TAXONOMY})"
)

TAXONOMY_PREORDER = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY visit_order) - 1 AS visit_no FROM ({BUILD_TAXONOMY})
), subtrees AS (
    SELECT visit_order[:depth] AS top, max(visit_no) AS last_visit_no
    FROM (SELECT *, generate_subscripts(visit_order, 1) AS depth FROM numbered) GROUP BY top
)
SELECT v.visit_no, v.id, v.level, parent.visit_no AS parent_visit_no, last_visit_no
FROM numbered v JOIN subtrees ON top = v.visit_order
LEFT JOIN numbered parent ON parent.visit_order = array_pop_back(v.visit_order)"""

REPEATED_VISITS = f"""
SELECT id, count(*) AS visit_count, count(DISTINCT visit_order[1]) AS root_count,
    first(name ORDER BY visit_order) AS first_name, first(level ORDER BY visit_order) AS first_level,
    min(level) AS min_level, max(level) AS max_level,
    CASE WHEN first_level = 1 THEN 'first' WHEN min_level = 1 THEN 'later' ELSE 'none' END AS placeholder
FROM ({BUILD_TAXONOMY}) GROUP BY id HAVING count(*) > 1"""

UNREACHED_CATEGORIES = f"""
WITH visited AS MATERIALIZED (SELECT id, bool_and(is_leaf IS TRUE) AS only_as_leaf FROM ({BUILD_TAXONOMY}) GROUP BY id)
SELECT d.category_id, name, parent_id,
    CASE WHEN parent_id IS NULL THEN 'no_parent' WHEN visited.id IS NULL THEN 'parent_unreached'
        WHEN only_as_leaf THEN 'parent_is_leaf' WHEN outcome IN ('ok', 'empty') THEN 'dropped'
        ELSE 'parent_failed' END AS cause,
    (SELECT count(*) FROM products WHERE category_id = d.category_id) AS product_count
FROM dim_category d LEFT JOIN visited ON visited.id = parent_id
LEFT JOIN ({captures.LATEST_CHILDREN}) latest ON latest.category_id = parent_id
WHERE d.category_id NOT IN (SELECT id FROM visited)"""

LEAF_COVERAGE = f"""
SELECT root_id, count(DISTINCT leaf) AS leaf_count,
    count(DISTINCT leaf) FILTER (outcome = 'ok') AS ok_leaves,
    count(DISTINCT leaf) FILTER (outcome = 'empty') AS empty_leaves,
    count(DISTINCT leaf) FILTER (outcome NOT IN ('ok', 'empty')) AS failed_leaves,
    count(DISTINCT leaf) FILTER (outcome IS NULL) AS missing_leaves,
    count(DISTINCT id) AS product_count
FROM (SELECT DISTINCT visit_order[1] AS root_id, if(is_leaf, id, NULL) AS leaf FROM ({BUILD_TAXONOMY}))
LEFT JOIN ({captures.LATEST_FIRST_PAGES}) latest ON latest.category_id = leaf
LEFT JOIN ({captures.FLATTEN_LISTINGS}) USING (response_id) GROUP BY root_id"""

TAXONOMY_CYCLES = f"""
WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT requested_id AS src, id AS dst FROM ({captures.CATEGORY_EDGES}) WHERE is_leaf IS NOT TRUE
), reach AS (
    FROM arcs UNION SELECT reach.src, arcs.dst FROM reach JOIN arcs ON arcs.src = reach.dst
)
SELECT there.src AS category_id, min(there.dst) AS group_id, count(*) AS group_size
FROM reach there JOIN reach back ON back.src = there.dst AND back.dst = there.src GROUP BY 1"""

_ANCESTOR_PATHS = """
WITH RECURSIVE up AS (
    SELECT category_id, parent_id AS above, [category_id] AS path, name AS trail FROM dim_category
    UNION ALL
    SELECT up.category_id, parent_id, list_prepend(above, path), name || ' > ' || trail
    FROM up JOIN dim_category d ON d.category_id = above WHERE NOT list_contains(path, above)
) FROM up"""

CATEGORY_BREADCRUMBS = f"""
SELECT category_id,
    CASE WHEN above IS NULL THEN 'root' WHEN list_contains(path, above) THEN 'cycle' ELSE 'orphan' END AS chain_end,
    if(chain_end = 'cycle', NULL, path[1]) AS top_id, if(chain_end = 'cycle', NULL, len(path))::INT AS depth,
    if(chain_end = 'cycle', NULL, path) AS path_ids, if(chain_end = 'cycle', NULL, trail) AS breadcrumb
FROM ({_ANCESTOR_PATHS}) QUALIFY len(path) = max(len(path)) OVER (PARTITION BY category_id)"""

CATEGORY_CLOSURE = f"""
SELECT path[1] AS ancestor_id, category_id AS descendant_id, (len(path) - 1)::INT AS distance FROM ({_ANCESTOR_PATHS})"""

DIMENSION_INTEGRITY = """
WITH c AS (
    SELECT *, category_id IN (SELECT parent_id FROM dim_category WHERE parent_id != category_id) AS has_children
    FROM dim_category
)
SELECT c.category_id, unnest(list_distinct([
    if(c.parent_id IS NOT NULL AND parent.category_id IS NULL, 'unknown_parent', NULL),
    if(c.parent_id = c.category_id, 'own_parent', NULL),
    if(c.parent_id IS NULL AND c.level != 1, 'missing_parent', NULL),
    if(c.parent_id != c.category_id AND c.level != parent.level::BIGINT + 1, 'wrong_level', NULL),
    if(c.is_leaf AND has_children, 'leaf_with_children', NULL),
    if(c.is_leaf IS NOT TRUE AND NOT has_children, 'childless_branch', NULL),
    if(c.is_leaf IS NULL, 'null_leaf_flag', NULL),
    if(c.name = 'ROOT_' || c.category_id, 'placeholder_name', NULL)])) AS issue
FROM c LEFT JOIN dim_category parent ON parent.category_id = c.parent_id"""

SUBTREE_PRODUCT_ROLLUP = f"""
SELECT ancestor_id AS category_id, count(DISTINCT descendant_id) AS category_count,
    count(id) FILTER (distance = 0) AS direct_products, count(id) AS product_count,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold, coalesce(sum(price * quantity_sold), 0) AS revenue,
    min(price) AS min_price, max(price) AS max_price
FROM ({CATEGORY_CLOSURE}) LEFT JOIN products ON products.category_id = descendant_id GROUP BY ancestor_id"""

RECONCILE_FLAT_CATEGORIES = f"""
WITH flat AS (
    FROM ({INDEX_FLAT_CATEGORIES}) JOIN flat_category_files USING (file_id) WHERE catid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catid ORDER BY written_at DESC, file_id DESC, pos DESC) = 1
)
SELECT coalesce(d.category_id, catid) AS category_id,
    CASE WHEN d.category_id IS NULL THEN 'flat_only' WHEN catid IS NULL THEN 'stored_only'
        WHEN d.name = flat.name THEN 'same' WHEN d.name = 'ROOT_' || catid THEN 'placeholder'
        ELSE 'different' END AS state,
    d.name AS stored_name, flat.name AS flat_name, image
FROM dim_category d FULL JOIN flat ON catid = d.category_id"""
