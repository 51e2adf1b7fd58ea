"""Turn captured shop pages and API responses into category and product tables.

Each job prints its figures as one line of JSON. The exit status is 1 if bad input ended it.
"""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfloom.catalog.crawl import MAX_LEVEL
from shelfloom.catalog.snapshots import DEFAULT_LEAF_LIMIT
from shelfloom.errors import CatalogError
from shelfloom.functions.text import CATEGORY_LINK
from shelfloom.operators.lineage import release_scratch
from shelfloom.plans import loading, staging, taxonomy, upserting
from shelfloom.plans.loading import OnError
from shelfloom.plans.refreshing import Refresh
from shelfloom.plans.results import JobResult
from shelfloom.queries import all_queries
from shelfloom.session import build_session
from shelfloom.sources.database import Database
from shelfloom.sources.files import read_json_files, read_saved_pages
from shelfloom.sources.inputs import read_table, stream_table
from shelfloom.sources.staging import StagingFolder
from shelfloom.sources.tables import Table
from shelfloom.sources.warehouse import Warehouse
from shelfloom.streaming import listings as listing_streams
from shelfloom.streaming import loading as load_streams
from shelfloom.streaming import monitoring
from shelfloom.streaming.watching import WatchedFolder

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "SHELFLOOM_JDBC_USER",
    "password": "SHELFLOOM_JDBC_PASSWORD",
}


def leaf_limit(text: str) -> int | None:
    """Parse the --limit argument, where "none" means no limit."""
    return None if text.lower() == "none" else int(text)


OPTIONS: dict[str, dict[str, Any]] = {
    "data": dict(metavar="DIR", help="folder of input tables"),
    "warehouse": dict(
        metavar="DIR", required=True, help="folder that the jobs write to"
    ),
    "files": dict(
        metavar="PATH",
        nargs="+",
        help="read these files or folders; each path is one batch",
    ),
    "from-data": dict(
        action="store_true", help="read the data folder's table of files"
    ),
    "seed": dict(
        action="store_true",
        help="start a new target from the data folder's table of that name",
    ),
    "strict": dict(
        action="store_true", help="fail on malformed input instead of reporting it"
    ),
    "on-error": dict(
        type=OnError,
        choices=list(OnError),
        help="what to do about a bad record (default: refuse for files, quarantine for the warehouse's rows)",
    ),
    "limit": dict(
        type=leaf_limit,
        default=DEFAULT_LEAF_LIMIT,
        help="leaf visits to take: N, -N or none (default: %(default)s)",
    ),
    "link-pattern": dict(
        default=CATEGORY_LINK,
        help="regular expression whose first group is a category id",
    ),
    "max-level": dict(
        type=int,
        default=MAX_LEVEL,
        help="fail if the tree is deeper (default: %(default)s)",
    ),
    "last-run": dict(
        type=int,
        metavar="N",
        help="leave later crawls, which may still be running, for next time",
    ),
    "through-files": dict(
        action="store_true",
        help="also write the snapshot as JSON files, and load from the files",
    ),
    "to": dict(
        metavar="DIR", help="also write the output to this folder as JSON files"
    ),
    "jdbc-url": dict(
        metavar="URL", help="keep the targets in this database instead of the warehouse"
    ),
    "watch": dict(
        metavar="DIR", help="follow the JSON files that appear in this folder"
    ),
    "files-per-batch": dict(
        type=int,
        metavar="N",
        help="deliveries per micro-batch (default: all that have arrived)",
    ),
    "name": dict(
        required=True,
        choices=list(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
}
REFRESH_OPTIONS = (
    "seed",
    "strict",
    "link-pattern",
    "max-level",
    "through-files",
    "jdbc-url",
)


@dataclass(frozen=True)
class Call:
    """Resolves a command's CLI options into DataFrames and tables."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def data_dir(self) -> str:
        """Return the input table directory, raising CatalogError if --data is not set."""
        if not self.options.data:
            raise CatalogError("this needs --data, the folder of input tables")
        return self.options.data

    @property
    def warehouse(self) -> Warehouse:
        """Return the warehouse, with JDBC target tables if --jdbc-url is set."""
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        url = getattr(self.options, "jdbc_url", None)
        return Warehouse(
            self.spark,
            self.options.warehouse,
            Database(self.spark, url, credentials) if url else None,
        )

    @property
    def reads_files(self) -> bool:
        """Return whether the input is JSON files rather than an upstream job's warehouse output."""
        return bool(self.options.files or self.options.from_data)

    @property
    def refresh(self) -> Refresh:
        """Return a Refresh configured from the CLI options."""
        options = self.options
        seeds = map(self.seed, ("dim_category", "products"))
        settings = (
            options.strict,
            options.link_pattern,
            options.max_level,
            options.through_files,
        )
        return Refresh(self.warehouse, *seeds, *settings)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self.spark, self.data_dir, name, self.options.files_per_batch
        )

    def arriving_files(self, name: str) -> DataFrame | WatchedFolder:
        """Return the --watch folder if set, otherwise stream the named input table."""
        if self.options.watch:
            return WatchedFolder(self.options.watch, self.options.files_per_batch)
        return self.stream(name)

    def json_files(self, name: str) -> DataFrame:
        """Read the --files paths if set, otherwise the named input table."""
        return (
            read_json_files(self.spark, *self.options.files)
            if self.options.files
            else self.table(name)
        )

    def seed(self, name: str) -> DataFrame | None:
        """Return the seed rows for a new target table, or None if --seed is not set."""
        return self.table(name) if self.options.seed else None


COMMANDS: list[tuple[Callable[[Call], JobResult], Sequence[str]]] = []


def command(*options: str) -> Callable:
    """Register a function as a subcommand of the same name, accepting `options` plus --data and --warehouse."""

    def register(handler: Callable[[Call], JobResult]) -> Callable[[Call], JobResult]:
        COMMANDS.append((handler, ("data", "warehouse", *options)))
        return handler

    return register


@command("files", "strict", "link-pattern", "max-level")
def build_taxonomy(ctx: Call) -> JobResult:
    """Crawl the category tree from captured or saved pages, and write the snapshot."""
    options = ctx.options
    pages_df = (
        read_saved_pages(ctx.spark, *options.files)
        if options.files
        else ctx.table("shop_pages")
    )
    return taxonomy.build_taxonomy(
        pages_df,
        ctx.table("category_responses"),
        ctx.warehouse,
        options.strict,
        options.link_pattern,
        options.max_level,
    )


@command("files", "from-data", "limit", "to")
def stage_products(ctx: Call) -> JobResult:
    """Stage page 1 of the leaves in the snapshot, or in taxonomy files."""
    if ctx.reads_files:
        stage_fn = staging.stage_products_from_files
        snapshot_df = ctx.json_files("taxonomy_files")
    else:
        stage_fn = staging.stage_products
        snapshot_df = _read_required_output(ctx.warehouse.snapshot)
    return stage_fn(
        snapshot_df,
        ctx.table("listing_responses"),
        ctx.warehouse,
        ctx.options.limit,
        folder=ctx.options.to,
    )


@command("files", "from-data", "seed", "on-error", "jdbc-url")
def load_categories(ctx: Call) -> JobResult:
    """Insert the new categories of the snapshot, or of taxonomy files."""
    target_args = (ctx.warehouse, ctx.seed("dim_category"))
    on_error = ctx.options.on_error
    if ctx.reads_files:
        return loading.load_categories(
            ctx.json_files("taxonomy_files"), *target_args, on_error or OnError.REFUSE
        )
    return loading.load_visits(
        _read_required_output(ctx.warehouse.snapshot),
        *target_args,
        strict=_is_strict_load(on_error),
    )


@command("files", "from-data", "seed", "on-error", "jdbc-url")
def load_products(ctx: Call) -> JobResult:
    """Insert the new products of the staging folder, or of product files."""
    target_args = (ctx.warehouse, ctx.seed("products"))
    on_error = ctx.options.on_error
    if ctx.reads_files:
        return loading.load_products(
            ctx.json_files("product_files"), *target_args, on_error or OnError.REFUSE
        )
    _require_output(ctx.warehouse.staging)
    return loading.load_staging_folder(*target_args, strict=_is_strict_load(on_error))


@command(*REFRESH_OPTIONS)
def refresh_categories(ctx: Call) -> JobResult:
    """Build the taxonomy and load it."""
    return ctx.refresh.categories(*map(ctx.table, ("shop_pages", "category_responses")))


@command(*REFRESH_OPTIONS)
def refresh_catalog(ctx: Call) -> JobResult:
    """Build and load the taxonomy, then stage and load the products of all leaves."""
    return ctx.refresh.catalog(
        *map(ctx.table, ("shop_pages", "category_responses", "listing_responses"))
    )


@command(*REFRESH_OPTIONS, "last-run")
def scheduled_refresh(ctx: Call) -> JobResult:
    """Refresh the catalog from each crawl that has not been applied yet."""
    input_dfs = map(
        ctx.table, ("shop_pages", "category_responses", "listing_responses")
    )
    return ctx.refresh.each_run(*input_dfs, last_run=ctx.options.last_run)


@command("seed")
def upsert_categories(ctx: Call) -> JobResult:
    """Merge the snapshot into the category dimension, applying renames and moves."""
    return upserting.upsert_categories(
        _read_required_output(ctx.warehouse.snapshot),
        ctx.warehouse,
        ctx.seed("dim_category"),
    )


@command("seed")
def upsert_products(ctx: Call) -> JobResult:
    """Merge each product's newest captured values into the product table."""
    return upserting.upsert_products(
        ctx.table("listing_responses"), ctx.warehouse, ctx.seed("products")
    )


@command("to")
def export_taxonomy(ctx: Call) -> JobResult:
    """Write the snapshot as JSON array files."""
    return taxonomy.export_taxonomy_files(
        _read_required_output(ctx.warehouse.snapshot), ctx.warehouse, ctx.options.to
    )


@command("to")
def export_listings(ctx: Call) -> JobResult:
    """Write each category's last usable first page as a JSON array file."""
    return staging.export_listing_files(
        ctx.table("listing_responses"), ctx.warehouse, ctx.options.to
    )


@command("files", "to")
def restage_folder(ctx: Call) -> JobResult:
    """Apply the captured listings to a folder of category files."""
    files_df = ctx.json_files("product_files")
    responses_df = ctx.table("listing_responses")
    return staging.restage_product_folder(
        files_df, responses_df, ctx.warehouse, ctx.options.to
    )


@command("files")
def index_flat_categories(ctx: Call) -> JobResult:
    """Write the flat category feed's records as a table."""
    return taxonomy.index_flat_categories(
        ctx.json_files("flat_category_files"), ctx.warehouse
    )


@command("watch", "seed", "jdbc-url", "files-per-batch")
def stream_load_categories(ctx: Call) -> JobResult:
    """Load the taxonomy files that have arrived since the last run."""
    source = ctx.arriving_files("taxonomy_files")
    return load_streams.stream_load_categories(
        source, ctx.warehouse, ctx.seed("dim_category")
    )


@command("watch", "seed", "jdbc-url", "files-per-batch")
def stream_load_products(ctx: Call) -> JobResult:
    """Load the product files that have arrived since the last run."""
    source = ctx.arriving_files("product_files")
    return load_streams.stream_load_products(
        source, ctx.warehouse, ctx.seed("products")
    )


@command("files-per-batch")
def stream_stage_listings(ctx: Call) -> JobResult:
    """Bring the staging folder up to date with the listings that have arrived."""
    return listing_streams.stream_stage_listings(
        ctx.stream("listing_responses"), ctx.warehouse
    )


@command("files-per-batch")
def stream_latest_offers(ctx: Call) -> JobResult:
    """Bring the table of current offers up to date."""
    return listing_streams.stream_latest_offers(
        ctx.stream("listing_responses"), ctx.warehouse
    )


@command("files-per-batch")
def stream_price_drops(ctx: Call) -> JobResult:
    """Raise an alert for each price drop in the listings that have arrived."""
    return listing_streams.stream_price_drops(
        ctx.stream("listing_responses"), ctx.warehouse
    )


@command("files-per-batch")
def stream_fetch_health(ctx: Call) -> JobResult:
    """Bring the hourly counts of successes and failures up to date."""
    streams = map(ctx.stream, ("category_responses", "listing_responses"))
    return monitoring.stream_fetch_health(*streams, ctx.warehouse)


@command("name")
def query(ctx: Call) -> JobResult:
    """Run a named query on the data folder, and publish its result under reports/ in the warehouse."""
    name = ctx.options.name
    published = ctx.warehouse.publish(
        f"reports/{name}", all_queries()[name](ctx.spark, ctx.data_dir)
    )
    return JobResult(published.rows, {"rows": published.count})


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="shelfloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfloom").setLevel(logging.INFO)
    try:
        with _get_or_create_session() as spark:
            counts = options.run(Call(spark, options)).counts
    except CatalogError as error:
        print(f"shelfloom: {error}", file=sys.stderr)
        return 1
    print(json.dumps(counts))
    return 0


@contextmanager
def _get_or_create_session() -> Iterator[SparkSession]:
    """Yield the active SparkSession, or create one and clean up its intermediate results on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    with build_session() as spark:
        try:
            yield spark
        finally:
            release_scratch(spark)


def _read_required_output(table: Table) -> DataFrame:
    """Read an upstream job's output table, raising CatalogError if it does not exist."""
    _require_output(table)
    return table.read()


def _require_output(output: Table | StagingFolder) -> None:
    if not output.exists():
        raise CatalogError(f"{output.path} has not been written yet")


def _is_strict_load(on_error: OnError | None) -> bool:
    """Return True for REFUSE or FAIL, which are equivalent because warehouse rows load as a single batch."""
    return on_error in (OnError.REFUSE, OnError.FAIL)
