"""DuckDB SQL for queries on the products table."""

from shelfloom.queries.sql.categories import CATEGORY_BREADCRUMBS, CATEGORY_CLOSURE

PRODUCTS_WITH_CATEGORIES = f"""
SELECT id, p.name, price, quantity_sold, category_id,
    if(category_id IS NULL, 'none', coalesce(chain_end, 'unknown')) AS category_state,
    d.name AS category_name, top_id, breadcrumb
FROM products p LEFT JOIN dim_category d USING (category_id) LEFT JOIN ({CATEGORY_BREADCRUMBS}) USING (category_id)"""

BEST_SELLERS = f"""
SELECT ancestor_id AS category_id,
    (row_number() OVER (PARTITION BY ancestor_id ORDER BY quantity_sold DESC, id))::INT AS sales_rank,
    id, name, price, quantity_sold
FROM ({CATEGORY_CLOSURE}) JOIN products ON products.category_id = descendant_id
WHERE quantity_sold > 0 QUALIFY sales_rank <= 10"""

CATEGORY_STATS = """
SELECT category_id, d.name AS category_name, count(*) AS product_count,
    min(price) AS min_price, max(price) AS max_price,
    sum(price)::DOUBLE / count(*) AS mean_price, median(2 * price)::DOUBLE / 2 AS median_price,
    count(*) FILTER (discount_rate > 0) AS discounted_count, coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
    (sum(rating_average * review_count) FILTER (review_count > 0))::DOUBLE
        / sum(review_count) FILTER (review_count > 0 AND rating_average IS NOT NULL) AS weighted_rating
FROM products LEFT JOIN dim_category d USING (category_id) GROUP BY 1, 2"""

DISCOUNT_AUDIT = """
SELECT id, CASE
        WHEN price <= 0 THEN 'bad_price'
        WHEN implied_rate IS NULL THEN if(discount_rate > 0, 'no_original_price', NULL)
        WHEN implied_rate < 0 THEN 'above_original'
        WHEN abs(100 * (original_price - price) - coalesce(discount_rate, 0) * original_price) > original_price
            THEN 'rate_mismatch' END AS issue,
    price, original_price, discount_rate, implied_rate
FROM (
    SELECT *, if(original_price > 0, 100 * (original_price - price)::DOUBLE / original_price, NULL) AS implied_rate
    FROM products)
WHERE issue IS NOT NULL"""

PRICE_OUTLIERS = """
SELECT id, category_id, price, quantile_disc(price, 0.5) OVER peers AS median_price, count(*) OVER peers AS peer_count,
    CASE WHEN price > 10 * median_price THEN 'high' WHEN 10 * price < median_price THEN 'low' END AS direction
FROM products WHERE category_id IS NOT NULL AND price > 0
WINDOW peers AS (PARTITION BY category_id) QUALIFY peer_count >= 5 AND direction IS NOT NULL"""

REVENUE_CONCENTRATION = """
SELECT id, revenue, row_number() OVER ranking AS revenue_rank,
    (sum(revenue) OVER ranking)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT id, price * quantity_sold AS revenue FROM products WHERE price > 0 AND quantity_sold > 0)
WINDOW ranking AS (ORDER BY revenue DESC, id)"""

PRODUCT_COLUMN_PROFILE = """
WITH cells AS (
    SELECT *, column_name IN ('sku', 'name', 'thumbnail_url', 'url_path') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT *, if(is_text, length(value), try_cast(value AS DECIMAL(38,6))) AS measure FROM cells
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (if(is_text, trim(value, ' ') = '', measure = 0)) AS blank_count,
    min(measure) AS min_value, max(measure) AS max_value
FROM measured GROUP BY column_name"""

PRODUCT_FAMILIES = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM products a JOIN products b USING (sku) WHERE sku != ''
    UNION SELECT a.id, b.id FROM products a JOIN products b USING (thumbnail_url) WHERE thumbnail_url != ''
), relatives AS (
    FROM links UNION SELECT relatives.id, links.other FROM relatives JOIN links ON links.id = relatives.other
)
SELECT relatives.id, min(other) AS family_id, count(*) AS family_size, first(other ORDER BY price, other) AS cheapest_id
FROM relatives JOIN products ON products.id = other GROUP BY 1 HAVING count(*) > 1"""

MATCH_RELISTED_PRODUCTS = r"""
WITH worded AS (
    SELECT *, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{N}]+')) AS words FROM products
)
SELECT a.id AS id_a, b.id AS id_b, category_id,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
    b.price - a.price AS price_gap
FROM worded a JOIN worded b USING (category_id) WHERE a.id < b.id AND len(a.words) > 0 AND similarity >= 0.8"""
