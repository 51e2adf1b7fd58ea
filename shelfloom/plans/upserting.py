"""Jobs that upsert crawl results into the target tables. Unlike the insert-only loads, they update existing rows.

The merged table is written as a new version alongside the previous one, so an interruption causes no data loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfloom.catalog.listings import OBSERVATION_ORDER, sightings
from shelfloom.operators.merging import merge_rows
from shelfloom.operators.picking import first_per_key, last_per_key
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.schemas import DIM_CATEGORY, PRODUCTS, TargetSchema
from shelfloom.sources.warehouse import Warehouse


def upsert_products(
    listing_responses: DataFrame,
    warehouse: Warehouse,
    seed_rows: DataFrame | None = None,
) -> JobResult:
    """Upsert each product from its latest valid observation. Returns the table with each row's `action`."""
    observations = sightings(listing_responses).select(
        *PRODUCTS.columns, *OBSERVATION_ORDER
    )
    return _upsert(
        "upsert_products",
        last_per_key(observations, ["id"], OBSERVATION_ORDER),
        warehouse,
        PRODUCTS,
        seed_rows,
    )


def upsert_categories(
    visits: DataFrame, warehouse: Warehouse, seed_rows: DataFrame | None = None
) -> JobResult:
    """Upsert each category from its first visit with a non-null name. Returns the table with each row's `action`.

    Root visits contain only placeholder values, so they are used as a fallback and never update an existing row.
    """
    named_visits = visits.filter("name IS NOT NULL").withColumnRenamed(
        "id", "category_id"
    )
    is_root = col("level") == 1
    source = first_per_key(named_visits, ["category_id"], [is_root, "visit_order"])
    return _upsert(
        "upsert_categories",
        source,
        warehouse,
        DIM_CATEGORY,
        seed_rows,
        may_update=~is_root,
    )


def _upsert(
    job: str,
    source: DataFrame,
    warehouse: Warehouse,
    schema: TargetSchema,
    seed_rows: DataFrame | None,
    may_update: Column | None = None,
) -> JobResult:
    if warehouse.database:
        raise ValueError(
            "upserts need Parquet targets; database targets are insert-only"
        )
    target = warehouse.table(schema.name, schema.columns)
    target.create_if_absent(seed_rows)
    merged = target.overwrite(merge_rows(target.read(), source, schema.key, may_update))
    return finish_job(job, merged.rows, table_rows=merged.count)
