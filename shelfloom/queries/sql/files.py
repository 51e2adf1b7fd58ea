"""DuckDB SQL reference queries for staged files."""

from collections.abc import Collection

from shelfloom.queries.sql.json_values import convert, elements, truthy
from shelfloom.schemas import CATEGORY_RECORD, PRODUCTS, Columns

_ARRAY_OUTCOME_CASES = """
    WHEN doc IS NULL THEN 'bad_json' WHEN json_type(doc) != 'ARRAY' THEN 'not_array'
    WHEN json_array_length(doc) = 0 THEN 'empty' ELSE 'ok'"""


def _build_records_sql(
    files_sql: str,
    schema: Columns,
    required_keys: Collection[str],
    not_null: Collection[str],
) -> str:
    """Build SQL that unnests readable files into typed records, with validation errors listed in `problems`."""
    validation_exprs = ", ".join(f"""{{field: '{name}', problem: CASE
            WHEN {name in required_keys} AND NOT json_exists(element, '{name}') THEN 'missing_key'
            WHEN (element ->> '{name}') IS NULL THEN if({name in not_null}, 'null_required', NULL)
            WHEN {name} IS NULL THEN 'bad_value' END}}""" for name in schema)
    fields = ", ".join(
        convert(f"element -> '{name}'", to_type) + f" AS {name}"
        for name, to_type in schema.items()
    )
    return f"""
    SELECT *, if(json_type(element) = 'OBJECT', list_filter([{validation_exprs}], lambda found: found.problem IS NOT NULL),
        [{{field: '*', problem: 'not_object'}}]) AS problems
    FROM (SELECT *, {fields} FROM (
        SELECT * EXCLUDE (content, doc), {elements("doc", "element")} FROM ({files_sql}) WHERE outcome = 'ok'))"""


def _build_matching_fields_sql(condition: str) -> str:
    """Build SQL for the sorted list of product attributes matching `condition`, where `{0}` is the column name."""
    match_exprs = ", ".join(
        f"if({condition.format(name)}, '{name}', NULL)" for name in PRODUCTS.attributes
    )
    return f"list_sort(list_distinct([{match_exprs}]))"


CLASSIFIED_TAXONOMY_FILES = f"""
SELECT *, try_cast(content AS JSON) AS doc, CASE {_ARRAY_OUTCOME_CASES} END AS outcome FROM taxonomy_files"""

CLASSIFIED_PRODUCT_FILES = f"""
SELECT *, try_cast(content AS JSON) AS doc,
    CASE WHEN contains(file_name, '/') OR NOT ends_with(file_name, '.json') THEN 'ignored' {_ARRAY_OUTCOME_CASES} END AS outcome
FROM product_files"""

CATEGORY_RECORDS = _build_records_sql(
    CLASSIFIED_TAXONOMY_FILES, CATEGORY_RECORD, ("id", "name"), ("id", "name", "level")
)
PRODUCT_RECORDS = _build_records_sql(
    CLASSIFIED_PRODUCT_FILES, PRODUCTS.columns, PRODUCTS.columns, PRODUCTS.required
)

REJECTED_BATCHES = f"""
SELECT batch_id FROM ({CLASSIFIED_PRODUCT_FILES}) WHERE outcome = 'not_array'
UNION SELECT batch_id FROM ({PRODUCT_RECORDS}) WHERE problems != []"""

SCAN_PRODUCT_FILES = rf"""
SELECT file_id, batch_id, file_name,
    try_cast(regexp_extract(file_name, '^(0|[1-9][0-9]*)\.json$', 1) AS BIGINT) AS listing_category_id,
    outcome, if(outcome IN ('ok', 'empty'), json_array_length(doc), NULL)::INT AS record_count
FROM ({CLASSIFIED_PRODUCT_FILES})"""

CHECK_PRODUCT_RECORDS = (
    f"SELECT file_id, pos, unnest(problems, recursive := true) FROM ({PRODUCT_RECORDS})"
)

CHECK_CATEGORY_RECORDS = f"SELECT file_id, pos, unnest(problems, recursive := true) FROM ({CATEGORY_RECORDS})"

FILE_VISITS = f"""SELECT file_id, pos, id, level, {truthy("element -> 'is_leaf'")} AS leaf FROM ({CATEGORY_RECORDS})"""

SNAPSHOT_COUNTS = f"""
SELECT file_id, outcome IN ('ok', 'empty') AS readable,
    if(readable, count(pos), NULL) AS visit_count, if(readable, count(*) FILTER (leaf), NULL) AS leaf_visits,
    if(readable, count(DISTINCT id), NULL) AS category_count,
    if(readable, count(DISTINCT id) FILTER (leaf), NULL) AS leaf_count, max(level) AS max_level
FROM ({CLASSIFIED_TAXONOMY_FILES}) LEFT JOIN ({FILE_VISITS}) USING (file_id) GROUP BY file_id, outcome"""

CATEGORY_LOAD_LEDGER = f"""
WITH records AS (
    SELECT *, bool_and(problems = []) OVER (PARTITION BY file_id) AS sound FROM ({CATEGORY_RECORDS})
), fates AS (
    SELECT file_id, problems, CASE
        WHEN NOT sound THEN 'refused'
        WHEN id IN (SELECT category_id FROM dim_category) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY id, sound ORDER BY file_id, pos) = 1 THEN 'inserted'
        ELSE 'duplicate' END AS fate
    FROM records
)
SELECT file_id, outcome IN ('ok', 'empty') AND count(*) FILTER (fate = 'refused') = 0 AS accepted,
    count(fate) AS record_count, count(*) FILTER (problems != []) AS bad_records,
    count(*) FILTER (fate = 'stored') AS already_stored, count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'duplicate') AS duplicates
FROM ({CLASSIFIED_TAXONOMY_FILES}) LEFT JOIN fates USING (file_id) GROUP BY file_id, outcome"""

PRODUCT_LOAD_LEDGER = f"""
WITH folders AS (
    SELECT batch_id, batch_id NOT IN ({REJECTED_BATCHES}) AS accepted,
        count(*) FILTER (outcome = 'ignored') AS files_ignored, count(*) FILTER (outcome = 'bad_json') AS files_corrupt,
        count(*) - files_ignored - files_corrupt AS files_read
    FROM ({CLASSIFIED_PRODUCT_FILES}) GROUP BY batch_id
), fates AS (
    SELECT batch_id, problems, CASE
        WHEN NOT accepted THEN 'refused'
        WHEN id IN (SELECT id FROM products) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY id, accepted ORDER BY batch_id, file_id, pos) = 1 THEN 'inserted'
        ELSE 'duplicate' END AS fate
    FROM ({PRODUCT_RECORDS}) JOIN folders USING (batch_id)
)
SELECT folders.*, count(fate) AS record_count, count(*) FILTER (problems != []) AS bad_records,
    count(*) FILTER (fate = 'stored') AS already_stored, count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'duplicate') AS duplicates
FROM folders LEFT JOIN fates USING (batch_id) GROUP BY ALL"""

CONFLICTING_PRODUCT_RECORDS = f"""
SELECT batch_id, id, count(*) AS record_count, count(DISTINCT file_id) AS file_count,
    {_build_matching_fields_sql("count(DISTINCT [{0}]) > 1")} AS differing_fields, min(price) AS min_price, max(price) AS max_price
FROM ({PRODUCT_RECORDS}) WHERE problems = [] GROUP BY batch_id, id HAVING differing_fields != []"""

IGNORED_PRODUCT_CHANGES = f"""
WITH staged AS (
    FROM ({PRODUCT_RECORDS}) WHERE problems = []
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, file_id DESC, pos) = 1
)
SELECT id, file_id, {_build_matching_fields_sql("products.{0} IS DISTINCT FROM staged.{0}")} AS changed_fields,
    products.price AS stored_price, staged.price AS staged_price
FROM products JOIN staged USING (id) WHERE changed_fields != []"""
