"""Jobs that load the category dimension and the product table, from JSON files or from the warehouse.

Loads are insert-only: each id missing from the target is inserted from its first accepted record. All records
are validated before deduplication. Loads are idempotent, so an interrupted load can be completed by
rerunning it. A missing target table is created and initialized with `seed_rows`, if provided.
Each job returns the inserted rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from shelfloom.catalog.records import (
    FILE_ORDER,
    FOLDER_ORDER,
    FAILS_LOAD,
    UNREADABLE,
    filter_accepted_records,
    category_records,
    product_records,
    filter_valid_records,
)
from shelfloom.catalog.rejects import build_file_rejects, build_reject_rows
from shelfloom.errors import InvalidRecordError
from shelfloom.functions.json_values import serialize
from shelfloom.operators.lineage import materialize
from shelfloom.operators.merging import find_new_rows
from shelfloom.operators.picking import first_per_key
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.schemas import (
    DIM_CATEGORY,
    PRODUCTS,
    QUARANTINE,
    TargetSchema,
    build_cast_exprs,
)
from shelfloom.session import run_concurrently
from shelfloom.sources.tables import Table, WriteResult
from shelfloom.sources.warehouse import Warehouse

_ERROR_CAUSE_EXPR = "if(pos IS NULL, outcome, concat('record ', pos, ': ', violations))"


class OnError(StrEnum):
    """How a file load handles a record that violates the target schema.

    REFUSE rejects the record's entire file or folder and loads the rest. QUARANTINE quarantines only the
    invalid record. FAIL raises an error and loads nothing.
    """

    REFUSE = "refuse"
    QUARANTINE = "quarantine"
    FAIL = "fail"


@dataclass(frozen=True)
class FileLoadConfig:
    """Configuration for loading one type of JSON file.

    `unit` is the column that groups rows to be accepted or rejected together. `fatal` is the SQL predicate
    on validated records that aborts the load under `OnError.FAIL`.
    """

    job: str
    schema: TargetSchema
    stage: str
    read_records: Callable[[DataFrame], DataFrame]
    order: Sequence[str]
    unit: str
    fatal: str

    def run(
        self,
        files: DataFrame,
        warehouse: Warehouse,
        seed_rows: DataFrame | None,
        on_error: OnError,
        label: str = "",
    ) -> JobResult:
        """Load the files and write this run's rejects and quarantined records. See `Table.append` for `label`."""
        spark = warehouse.spark
        target = warehouse.target(self.schema)
        records, _ = run_concurrently(
            spark, lambda: self.check(files), lambda: target.create_if_absent(seed_rows)
        )
        if on_error == OnError.FAIL:
            errors = (
                records.filter(self.fatal)
                .orderBy(*self.order)
                .selectExpr("file_id", f"{_ERROR_CAUSE_EXPR} AS cause")
            )
            if first_error := errors.first():
                raise InvalidRecordError(
                    f"file {first_error.file_id}: {first_error.cause}"
                )
        writes = {
            "inserted": lambda: self.insert(records, warehouse, on_error, label),
            "rejects": lambda: _write_report(
                warehouse.rejects(self.job), self.rejects(records, on_error), label
            ),
        }
        if on_error == OnError.QUARANTINE:
            invalid = (
                records.filter("violations != ''")
                .withColumnRenamed("file_id", "source_id")
                .select(*QUARANTINE)
            )
            writes["quarantined"] = lambda: _write_report(
                warehouse.quarantine(self.job), invalid, label
            )
        results = dict(
            zip(writes, run_concurrently(spark, *writes.values()), strict=True)
        )
        return finish_job(
            self.job,
            results["inserted"].rows,
            **{name: result.count for name, result in results.items()},
        )

    def check(self, files: DataFrame) -> DataFrame:
        """Parse and validate the files, materializing the result for reuse by downstream steps."""
        return materialize(
            self.read_records(files).withColumnRenamed("id", self.schema.key)
        )

    def insert(
        self,
        records: DataFrame,
        warehouse: Warehouse,
        on_error: OnError = OnError.REFUSE,
        label: str = "",
    ) -> WriteResult:
        """Append accepted records whose ids are not yet in the target."""
        candidates = (
            filter_accepted_records(records, self.unit)
            if on_error == OnError.REFUSE
            else filter_valid_records(records)
        )
        return _insert_new_rows(candidates, warehouse, self.schema, self.order, label)

    def rejects(
        self, records: DataFrame, on_error: OnError = OnError.REFUSE
    ) -> DataFrame:
        """Return one row per unreadable file, plus one per rejected file and folder with its first error."""
        rejects = build_file_rejects(records.filter(UNREADABLE), self.stage).distinct()
        if on_error != OnError.REFUSE:
            return rejects
        errors = records.filter(FAILS_LOAD).selectExpr(
            *(
                name
                for name in ("batch_id", "file_id", "file_name", "pos")
                if name in records.columns
            ),
            "'refused' AS outcome",
            f"{_ERROR_CAUSE_EXPR} AS excerpt",
        )
        file_errors = first_per_key(errors, ["file_id"], ["pos"])
        rejects = rejects.union(
            build_file_rejects(file_errors.filter("pos IS NOT NULL"), self.stage)
        )
        if self.unit == "file_id":
            return rejects
        folder_errors = first_per_key(file_errors, [self.unit], ["file_id"])
        return rejects.union(
            build_reject_rows(
                folder_errors,
                "folder",
                source_id=self.unit,
                source_key="file_name",
                reason="outcome",
                excerpt="excerpt",
            )
        )


@dataclass(frozen=True)
class RowLoadConfig:
    """Configuration for loading typed warehouse rows, which must have `response_id`, `pos` and `violations`."""

    job: str
    schema: TargetSchema
    order: Sequence[str]

    def run(
        self,
        rows: DataFrame,
        warehouse: Warehouse,
        seed_rows: DataFrame | None,
        strict: bool,
        label: str,
    ) -> JobResult:
        """Load valid rows and quarantine invalid ones."""
        record_expr = (
            "record"
            if "record" in rows.columns
            else serialize(f"struct({', '.join(self.schema.columns)})")
        )
        invalid = rows.filter("violations != ''").selectExpr(
            "response_id AS source_id", "pos", "violations", f"{record_expr} AS record"
        )
        if strict and (first_error := invalid.first()):
            raise InvalidRecordError(
                f"response {first_error.source_id}, item {first_error.pos}: {first_error.violations}"
            )

        def insert() -> WriteResult:
            warehouse.target(self.schema).create_if_absent(seed_rows)
            return _insert_new_rows(
                filter_valid_records(rows), warehouse, self.schema, self.order, label
            )

        quarantine = warehouse.quarantine(self.job)
        inserted, quarantined = run_concurrently(
            warehouse.spark, insert, lambda: _write_report(quarantine, invalid, label)
        )
        return finish_job(
            self.job,
            inserted.rows,
            inserted=inserted.count,
            quarantined=quarantined.count,
        )


CATEGORY_LOAD = FileLoadConfig(
    job="load_categories",
    schema=DIM_CATEGORY,
    stage="taxonomy_file",
    read_records=category_records,
    order=FILE_ORDER,
    unit="file_id",
    fatal=f"{FAILS_LOAD} OR {UNREADABLE}",
)
PRODUCT_LOAD = FileLoadConfig(
    job="load_products",
    schema=PRODUCTS,
    stage="product_file",
    read_records=product_records,
    order=FOLDER_ORDER,
    unit="batch_id",
    fatal=FAILS_LOAD,
)
_VISIT_LOAD = RowLoadConfig("load_visits", DIM_CATEGORY, order=("visit_order",))
_STAGED_LOAD = RowLoadConfig(
    "load_staged_products", PRODUCTS, order=("listing_category_id", "pos")
)


def load_categories(
    files: DataFrame,
    warehouse: Warehouse,
    seed_rows: DataFrame | None = None,
    on_error: OnError = OnError.REFUSE,
) -> JobResult:
    """Load taxonomy files into `dim_category`. By default, each file is accepted or rejected as a whole."""
    return CATEGORY_LOAD.run(files, warehouse, seed_rows, OnError(on_error))


def load_products(
    files: DataFrame,
    warehouse: Warehouse,
    seed_rows: DataFrame | None = None,
    on_error: OnError = OnError.REFUSE,
) -> JobResult:
    """Load product files into `products`. By default, each folder (`batch_id`) is accepted or rejected as a whole.

    A file that cannot be parsed as JSON is reported and skipped without rejecting its folder.
    """
    return PRODUCT_LOAD.run(files, warehouse, seed_rows, OnError(on_error))


def load_visits(
    visits: DataFrame,
    warehouse: Warehouse,
    seed_rows: DataFrame | None = None,
    strict: bool = False,
    label: str = "",
) -> JobResult:
    """Load a crawl snapshot into `dim_category`, using the first visit with a non-null name for each id.

    Visits with a null name are quarantined, or fail the load if `strict` is set. See `Table.append` for `label`.
    """
    validated = visits.withColumnRenamed("id", "category_id").selectExpr(
        "*",
        "element_at(visit_order, -1) AS pos",
        "if(name IS NULL, 'name:null_required', '') AS violations",
    )
    return _VISIT_LOAD.run(validated, warehouse, seed_rows, strict, label)


def load_staged_products(
    staged: DataFrame,
    warehouse: Warehouse,
    seed_rows: DataFrame | None = None,
    strict: bool = False,
    label: str = "",
) -> JobResult:
    """Load staged rows into `products`, deduplicating by lowest listing category id. See `load_visits` for options."""
    return _STAGED_LOAD.run(staged, warehouse, seed_rows, strict, label)


def load_staging_folder(
    warehouse: Warehouse, seed_rows: DataFrame | None = None, strict: bool = False
) -> JobResult:
    """Run `load_staged_products` on all files in the warehouse's staging folder and report unreadable files."""
    records = materialize(product_records(warehouse.staging.files()))
    unreadable = build_reject_rows(
        records.filter(UNREADABLE),
        "product_file",
        source_key="file_name",
        reason="outcome",
        excerpt="excerpt",
    )
    warehouse.rejects(_STAGED_LOAD.job).overwrite(unreadable)
    return load_staged_products(records, warehouse, seed_rows, strict)


def _write_report(table: Table, rows: DataFrame, label: str) -> WriteResult:
    """Append to the report if `label` is set, so that scheduled runs accumulate. Otherwise overwrite it."""
    return table.append(rows, label) if label else table.overwrite(rows)


def _insert_new_rows(
    candidates: DataFrame,
    warehouse: Warehouse,
    schema: TargetSchema,
    order_by: Sequence[str],
    label: str = "",
) -> WriteResult:
    """Append the first candidate row for each key missing from the target. The `order_by` columns give its provenance."""
    target = warehouse.target(schema)
    typed = candidates.selectExpr(*build_cast_exprs(schema.columns), *order_by)
    return target.append(
        find_new_rows(typed, target.read(), schema.key, order_by), label
    )
