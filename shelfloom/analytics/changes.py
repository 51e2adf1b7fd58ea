"""Change detection between crawl runs, recovering the history that insert-only loading discards.

Windows over a product's or category's runs need no skew handling: their input is first reduced to one
row per key and run, regardless of how often the key was captured.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from shelfloom.catalog.captures import CAPTURE_ORDER, first_pages, get_latest_captures
from shelfloom.catalog.children import CHILD_FIELDS, parse_children
from shelfloom.catalog.listings import (
    OBSERVATION_ORDER,
    get_latest_ok_pages,
    build_products_array_sql,
    parse_listings,
    sightings,
)
from shelfloom.operators.lineage import materialize
from shelfloom.operators.ordered import SLICE_COLUMN, SlicedWindow
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import skew_safe_join, repartition_if_small

# An interval takes the `valid_to` of its last observation, which is null (open-ended) if none follows.
_MERGED_VALID_TO = "if(count(valid_to) = count(*), max(valid_to), NULL) AS valid_to"


def detect_taxonomy_changes(category_responses: DataFrame) -> DataFrame:
    """Detect child categories added, removed, moved or renamed since the parent's previous usable response."""
    children_expr = f"transform(children, child -> struct({CHILD_FIELDS['id']} AS id, {CHILD_FIELDS['name']} AS name))"
    valid_responses = (
        parse_children(category_responses)
        .filter("outcome IN ('ok', 'empty')")
        .selectExpr(
            "category_id AS requested_id",
            "run_no",
            *CAPTURE_ORDER,
            f"{children_expr} AS entries",
        )
    )
    changes = materialize(
        _compare_entries(
            get_latest_captures(valid_responses, ["requested_id", "run_no"]),
            "requested_id",
            "name",
        )
        .withColumn(
            "change",
            expr(
                "if(old_pos IS NULL, 'added', if(new_pos IS NULL, 'removed', 'renamed'))"
            ),
        )
        .filter("change != 'renamed' OR NOT old_name <=> new_name")
    )
    moves = (
        changes.groupBy("run_no", "id")
        .agg(expr("bool_or(change = 'added') AND bool_or(change = 'removed') AS moved"))
        .filter("moved")
    )
    change_expr = """CASE
        WHEN moved AND change = 'added' THEN 'moved_in'
        WHEN moved AND change = 'removed' THEN 'moved_out'
        ELSE change END AS change"""
    return skew_safe_join(
        changes, moves, ["run_no", "id"], "left", salt_by=["requested_id"]
    ).selectExpr(
        "requested_id",
        "run_no",
        "id",
        "previous_run_no",
        change_expr,
        "old_name",
        "new_name",
    )


def listing_rank_changes(listing_responses: DataFrame) -> DataFrame:
    """Compare each product's rank on a category's first page with the category's previous usable run."""
    pages = get_latest_ok_pages(
        first_pages(listing_responses), ["id"]
    ).withColumnRenamed("products", "entries")
    movement_expr = """CASE
        WHEN old_pos IS NULL THEN 'entered'
        WHEN new_pos IS NULL THEN 'left'
        WHEN new_pos < old_pos THEN 'up'
        WHEN new_pos > old_pos THEN 'down'
        ELSE 'same' END AS movement"""
    return _compare_entries(pages, "listing_category_id").selectExpr(
        "listing_category_id",
        "run_no",
        "id",
        "previous_run_no",
        "old_pos + 1 AS old_rank",
        "new_pos + 1 AS new_rank",
        movement_expr,
    )


def price_history(listing_responses: DataFrame) -> DataFrame:
    """Collapse each product's consecutive observations at the same price into validity intervals (SCD Type 2).

    Sponsored products appear in most listings, so observations are sorted in slices to avoid a skewed task.
    Each slice builds its own intervals. Only its first and last can extend across a slice boundary.
    """
    observations = (
        sightings(listing_responses)
        .select("id", *OBSERVATION_ORDER, "price")
        .distinct()
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, "id").orderBy(*OBSERVATION_ORDER)
    intervals = materialize(
        SlicedWindow(["id"], OBSERVATION_ORDER)
        .with_slices(observations)
        .withColumns(
            {
                "before": lag("price").over(slice_window),
                "valid_to": lead("fetched_at").over(slice_window),
            }
        )
        .withColumn(
            "stretch", count_if(expr("NOT price <=> before")).over(slice_window)
        )
        .groupBy(SLICE_COLUMN, "id", "stretch", "price")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            expr(_MERGED_VALID_TO),
            count("*").alias("sighting_count"),
        )
    )
    merged_exprs = (
        f"if(edge IS NULL, {name}, edge.{name}) AS {name}"
        for name in ("valid_to", "sighting_count")
    )
    return (
        intervals.join(
            broadcast(_reconcile_slice_boundaries(intervals)),
            [SLICE_COLUMN, "id"],
            "left",
        )
        .withColumn("edge", expr("try_element_at(edges, stretch)"))
        .filter("edge.continues IS NOT TRUE")
        .selectExpr(
            "id",
            "int(stretch + coalesce(shift, 0)) AS version_no",
            "price",
            "valid_from",
            *merged_exprs,
        )
    )


def _reconcile_slice_boundaries(intervals: DataFrame) -> DataFrame:
    """Return up to two rows per slice with a product's version offset (`shift`) and boundary intervals (`edges`).

    `edges` is keyed by `stretch`. Each entry either `continues` the previous version, or starts a new one
    and holds the `valid_to` and `sighting_count` of that entire version.
    """
    interval_struct = struct(
        "id", "stretch", "price", "valid_from", "valid_to", "sighting_count"
    )
    boundaries = intervals.groupBy(SLICE_COLUMN).agg(
        array_distinct(array(F.min(interval_struct), F.max(interval_struct))).alias(
            "ends"
        )
    )
    product_window = Window.partitionBy("id").orderBy(SLICE_COLUMN, "stretch")
    version_window = Window.partitionBy("id", "version_no")
    is_same_slice = lag(SLICE_COLUMN).over(product_window).eqNullSafe(col(SLICE_COLUMN))
    is_continuation = ~is_same_slice & lag("price").over(product_window).eqNullSafe(
        col("price")
    )
    version_increment = col("stretch") - when(
        is_same_slice, lag("stretch").over(product_window)
    ).otherwise(is_continuation.cast("int"))
    interval_end = coalesce("valid_to", lead("valid_from").over(product_window))
    version_summary = struct(
        "continues",
        max_by("until", struct(SLICE_COLUMN, "stretch"))
        .over(version_window)
        .alias("valid_to"),
        F.sum("sighting_count").over(version_window).alias("sighting_count"),
    )
    return (
        boundaries.select(SLICE_COLUMN, inline("ends"))
        .withColumns(
            {
                "continues": is_continuation,
                "step": version_increment,
                "until": interval_end,
            }
        )
        .withColumn("version_no", F.sum("step").over(product_window))
        .withColumn("edge", version_summary)
        .groupBy(SLICE_COLUMN, "id")
        .agg(
            expr("max(version_no - stretch) AS shift"),
            expr("map_from_entries(collect_list((stretch, edge))) AS edges"),
        )
    )


def units_sold_between_runs(listing_responses: DataFrame) -> DataFrame:
    """Compute each product's `quantity_sold` delta between runs, ignoring zeros, which may mean missing data."""
    sales_counters = _get_latest_observation_per_run(
        sightings(listing_responses), "quantity_sold"
    )
    return (
        _with_previous_run(sales_counters, "id", "quantity_sold", "fetched_at")
        .selectExpr(
            "id",
            "run_no",
            "previous.run_no AS previous_run_no",
            "bigint(quantity_sold) - previous.quantity_sold AS units_sold",
            "(unix_micros(fetched_at) - unix_micros(previous.fetched_at)) / 86400e6 AS elapsed_days",
        )
        .withColumn(
            "units_per_day",
            expr("if(elapsed_days > 0, units_sold / elapsed_days, NULL)"),
        )
    )


def compute_category_price_index(listing_responses: DataFrame) -> DataFrame:
    """Compute the geometric mean price ratio per category and run, over products also seen one run earlier."""
    prices = _get_latest_observation_per_run(
        sightings(listing_responses), "price", "category_id"
    )
    return (
        _with_previous_run(prices, "id", "price")
        .filter("previous.run_no + 1 = run_no")
        .groupBy("category_id", "run_no")
        .agg(
            count("*").alias("matched_count"),
            expr("count_if(price > previous.price) AS raised_count"),
            expr("count_if(price < previous.price) AS lowered_count"),
            expr("exp(avg(ln(double(price) / double(previous.price)))) AS price_index"),
        )
    )


def find_stale_products(listing_responses: DataFrame, products: DataFrame) -> DataFrame:
    """Find stored products absent from the latest run, and flag whether it captured their category's first page."""
    latest_run_no = lit(listing_responses.agg(F.max("run_no")).first()[0]).cast("int")
    valid_pages = materialize(
        parse_listings(repartition_if_small(listing_responses), ["id"])
        .filter("outcome IN ('ok', 'empty')")
        .selectExpr(
            "run_no",
            "category_id",
            "page_no",
            "fetched_at",
            f"{build_products_array_sql(['id'])} AS products",
        )
    )
    last_seen = (
        valid_pages.selectExpr("run_no", "fetched_at", "inline(products)")
        .groupBy("id")
        .agg(
            F.max("run_no").alias("last_seen_run"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    latest_pages = first_pages(valid_pages).filter(col("run_no") == latest_run_no)
    checked_categories = latest_pages.selectExpr(
        "category_id", "true AS checked"
    ).distinct()
    return (
        skew_safe_join(
            products.select("id", "category_id"),
            checked_categories,
            ["category_id"],
            "left",
            salt_by=["id"],
        )
        .join(last_seen, "id", "left")
        .filter(col("last_seen_run").isNull() | (col("last_seen_run") < latest_run_no))
        .selectExpr(
            "id",
            "category_id",
            "last_seen_run",
            "last_seen_at",
            "checked IS TRUE AS category_checked",
        )
    )


def _get_latest_observation_per_run(
    observations: DataFrame, measure_col: str, *extra_cols: str
) -> DataFrame:
    """Return the latest observation with a positive `measure_col` for each product and run."""
    valid_observations = observations.filter(f"{measure_col} > 0").select(
        "id", "run_no", *OBSERVATION_ORDER, measure_col, *extra_cols
    )
    return last_per_key(valid_observations, ["id", "run_no"], OBSERVATION_ORDER)


def _with_previous_run(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add a `previous` struct with `run_no` and `columns` from the key's previous run; drop rows without one."""
    previous_run = lag(struct("run_no", *columns)).over(
        Window.partitionBy(key).orderBy("run_no")
    )
    return df.withColumn("previous", previous_run).filter("previous IS NOT NULL")


def _compare_entries(snapshots: DataFrame, key: str, *fields: str) -> DataFrame:
    """Compare each `entries` array with the one from the key's previous run, matching on `id`.

    Returns `old_pos`, `new_pos` and the `old_` and `new_` values of `fields`, using each id's first occurrence.
    """
    field_exprs = {"pos": "pos"} | {name: f"entry.{name}" for name in fields}
    return (
        _with_previous_run(snapshots, key, "entries")
        .selectExpr(
            key,
            "run_no",
            "previous.run_no AS previous_run_no",
            "stack(2, 'old', previous.entries, 'new', entries) AS (side, listed)",
        )
        .selectExpr("* EXCEPT (listed)", "posexplode(listed) AS (pos, entry)")
        .filter("entry.id IS NOT NULL")
        .groupBy(key, "run_no", "previous_run_no", col("entry.id").alias("id"))
        .agg(
            *(
                expr(
                    f"min_by({field_expr}, pos) FILTER (WHERE side = '{side}') AS {side}_{name}"
                )
                for side in ("old", "new")
                for name, field_expr in field_exprs.items()
            )
        )
    )
