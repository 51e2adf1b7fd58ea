"""End-to-end refresh pipeline: crawl and load the taxonomy, then stage and load the products of its leaf categories."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfloom.catalog.crawl import (
    MAX_LEVEL,
    CrawlResult,
    ListingsResult,
    crawl_from_roots,
    crawl_taxonomy,
    fetch_listings,
)
from shelfloom.catalog.links import extract_root_ids
from shelfloom.functions.text import CATEGORY_LINK
from shelfloom.operators.lineage import materialize, scratch_scope
from shelfloom.plans.loading import (
    CATEGORY_LOAD,
    OnError,
    load_staged_products,
    load_visits,
)
from shelfloom.plans.results import JobResult, finish_job
from shelfloom.plans.staging import write_listings
from shelfloom.plans.taxonomy import export_taxonomy_files, write_snapshot
from shelfloom.schemas import DIM_CATEGORY, PRODUCTS, Columns
from shelfloom.session import WaitForPrevious, run_concurrently, run_pipelined, no_wait
from shelfloom.sources.files import with_content
from shelfloom.sources.warehouse import Warehouse

REFRESH_RUNS: Columns = {
    "run_no": "int",
    "visit_count": "bigint",
    "leaf_count": "bigint",
    "staged_rows": "bigint",
    "categories_added": "bigint",
    "products_added": "bigint",
    "category_total": "bigint",
    "product_total": "bigint",
}


@dataclass(frozen=True)
class Refresh:
    """Refresh a warehouse from captured responses.

    Missing target tables are created, seeded from `start_categories` or `start_products` if given. Invalid
    rows are quarantined; with `strict` they fail the affected load before it writes.
    Every step is idempotent: it either overwrites its output or inserts only missing rows, so rerunning
    after an interruption at any point produces the same tables.

    Product files are always written. With `through_files` the snapshot is also exported as JSON files, and
    both loads read from the files instead of the source DataFrames.
    """

    warehouse: Warehouse
    start_categories: DataFrame | None = None
    start_products: DataFrame | None = None
    strict: bool = False
    link_pattern: str = CATEGORY_LINK
    max_level: int = MAX_LEVEL
    through_files: bool = False

    def categories(self, pages: DataFrame, category_responses: DataFrame) -> JobResult:
        """Crawl the taxonomy, write the snapshot and load it. Returns the inserted categories."""
        load_result = self._store_categories(
            crawl_taxonomy(pages, category_responses, self.link_pattern, self.max_level)
        )
        return finish_job("refresh_categories", load_result.rows, **load_result.counts)

    def catalog(
        self,
        pages: DataFrame,
        category_responses: DataFrame,
        listing_responses: DataFrame,
    ) -> JobResult:
        """Refresh the categories, then stage and load the products of all leaves. Returns the inserted products."""
        crawl = crawl_taxonomy(
            pages, category_responses, self.link_pattern, self.max_level
        )
        refresh_result = self._store_catalog(crawl, listing_responses)
        return finish_job(
            "refresh_catalog", refresh_result.rows, **refresh_result.counts
        )

    def each_run(
        self,
        pages: DataFrame,
        category_responses: DataFrame,
        listing_responses: DataFrame,
        last_run: int | None = None,
    ) -> JobResult:
        """Refresh the catalog from each pending run's responses, oldest first. Returns the full run history.

        A run is complete once it has a row in the `refresh_runs` table. Appends are tagged with the run number,
        so a resumed run finds the rows it already inserted and reports the same counts as an uninterrupted run.
        If a crawl is still being captured, pass the previous run number as `last_run`.

        Runs are pipelined: a run's responses are traversed and parsed while the previous run is being stored,
        but it writes to the warehouse only after the previous run completes.
        """
        spark = self.warehouse.spark
        unseeded_refresher = replace(self, start_categories=None, start_products=None)
        runs_table = self.warehouse.table("refresh_runs", REFRESH_RUNS)
        captured_runs = (
            category_responses.select("run_no")
            .union(listing_responses.select("run_no"))
            .distinct()
        )
        if last_run is not None:
            captured_runs = captured_runs.filter(f"run_no <= {last_run}")
        # Safe to collect: one run number per crawl, regardless of data volume.
        pending_runs = sorted(
            row.run_no
            for row in captured_runs.join(
                runs_table.read(), "run_no", "left_anti"
            ).collect()
        )
        roots = (
            materialize(extract_root_ids(pages, self.link_pattern))
            if pending_runs
            else None
        )

        def refresh_run(run: int, wait_for_previous: WaitForPrevious) -> None:
            run_categories, run_listings = (
                df.filter(f"run_no = {run}")
                for df in (category_responses, listing_responses)
            )
            with scratch_scope(spark):
                crawl = crawl_from_roots(roots, run_categories, self.max_level)
                run_metrics = unseeded_refresher._store_run(
                    run, crawl, run_listings, wait_for_previous
                )
            runs_table.append(
                spark.sql(
                    "SELECT " + ", ".join(f":{name} AS {name}" for name in run_metrics),
                    run_metrics,
                )
            )

        run_pipelined(
            spark,
            lambda _: self._create_targets(),
            *(partial(refresh_run, run) for run in pending_runs),
        )
        return finish_job(
            "scheduled_refresh", runs_table.read(), runs_finished=len(pending_runs)
        )

    def _create_targets(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.target(DIM_CATEGORY).create_if_absent(
                self.start_categories
            ),
            lambda: self.warehouse.target(PRODUCTS).create_if_absent(
                self.start_products
            ),
        )

    def _store_run(
        self,
        run: int,
        crawl: CrawlResult,
        listing_responses: DataFrame,
        wait_for_previous: WaitForPrevious,
    ) -> dict[str, int]:
        counts = self._store_catalog(
            crawl, listing_responses, f"run-{run}", wait_for_previous
        ).counts
        leaf_count, category_total, product_total = run_concurrently(
            self.warehouse.spark,
            crawl.visits.filter("is_leaf").select("id").distinct().count,
            *(
                self.warehouse.target(schema).read().count
                for schema in (DIM_CATEGORY, PRODUCTS)
            ),
        )
        return {
            "run_no": run,
            "visit_count": counts["visits"],
            "leaf_count": leaf_count,
            "staged_rows": counts["staged_rows"],
            "categories_added": counts["categories_inserted"],
            "products_added": counts["products_inserted"],
            "category_total": category_total,
            "product_total": product_total,
        }

    def _store_catalog(
        self,
        crawl: CrawlResult,
        listing_responses: DataFrame,
        label: str = "",
        wait_for_previous: WaitForPrevious = no_wait,
    ) -> JobResult:
        """Load categories and parse listings concurrently. Listings are written only if the category load succeeds."""

        def store_categories() -> JobResult:
            wait_for_previous()
            return self._store_categories(crawl, label)

        category_result, listings = run_concurrently(
            self.warehouse.spark,
            store_categories,
            lambda: fetch_listings(crawl.visits.filter("is_leaf"), listing_responses),
        )
        product_result = self._store_products(listings, label)
        return JobResult(
            product_result.rows, category_result.counts | product_result.counts
        )

    def _store_categories(self, crawl: CrawlResult, label: str = "") -> JobResult:
        snapshot = write_snapshot(crawl, self.warehouse)
        if self.through_files:
            folder = self.warehouse.snapshot_folder(label)
            export_result = export_taxonomy_files(snapshot.rows, self.warehouse, folder)
            files = with_content(
                export_result.rows.select("file_id", "file_name"),
                export_result.counts["files"],
                folder,
            )
            on_error = OnError.FAIL if self.strict else OnError.QUARANTINE
            load_result = CATEGORY_LOAD.run(
                files, self.warehouse, self.start_categories, on_error, label
            )
        else:
            load_result = load_visits(
                snapshot.rows, self.warehouse, self.start_categories, self.strict, label
            )
        return JobResult(
            load_result.rows,
            snapshot.counts
            | {f"categories_{name}": n for name, n in load_result.counts.items()},
        )

    def _store_products(self, listings: ListingsResult, label: str = "") -> JobResult:
        staging_result = write_listings(listings, self.warehouse)
        products = (
            materialize(staging_result.rows)
            if self.through_files
            else listings.products
        )
        load_result = load_staged_products(
            products, self.warehouse, self.start_products, self.strict, label
        )
        return JobResult(
            load_result.rows,
            staging_result.counts
            | {f"products_{name}": n for name, n in load_result.counts.items()},
        )
