"""Queries on staged files: what a load would read, reject and ignore."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.analytics import staged_files
from shelfloom.catalog import records, snapshots
from shelfloom.sources.inputs import read_table


def scan_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would read, ignore or skip each staged product file."""
    return records.scan_product_files(read_table(spark, data_dir, "product_files"))


def check_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing keys, null required fields and invalid values in the staged product files."""
    return records.explode_record_violations(_read_product_records(spark, data_dir))


def check_category_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all missing keys, null required fields and invalid values in the taxonomy files."""
    return records.explode_record_violations(
        records.category_records(read_table(spark, data_dir, "taxonomy_files"))
    )


def snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits, leaf visits and distinct categories in each taxonomy file."""
    return snapshots.compute_snapshot_counts(
        read_table(spark, data_dir, "taxonomy_files")
    )


def category_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each taxonomy file's load: whether it is accepted or rejected, and records inserted and ignored."""
    validated = records.category_records(read_table(spark, data_dir, "taxonomy_files"))
    return staged_files.audit_category_load(
        validated, read_table(spark, data_dir, "dim_category")
    )


def product_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each folder's load: files read and skipped, and records inserted and ignored."""
    return staged_files.audit_product_load(
        _read_product_records(spark, data_dir), read_table(spark, data_dir, "products")
    )


def conflicting_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products staged more than once in the same folder with conflicting values."""
    return staged_files.conflicting_product_records(
        _read_product_records(spark, data_dir)
    )


def ignored_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products whose latest staged changes would be ignored by an insert-only load."""
    stored_products = read_table(spark, data_dir, "products")
    return staged_files.ignored_product_changes(
        _read_product_records(spark, data_dir), stored_products
    )


def _read_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.product_records(read_table(spark, data_dir, "product_files"))
