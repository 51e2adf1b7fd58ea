"""Readers for the input tables in a data directory. Each is a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shelfloom.schemas import INPUT_TABLES, to_ddl

# Spark skips files older than maxFileAge relative to the newest file. The one-week default could drop copied files,
# which keep their original modification time.
_UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that ingests each Parquet file added to its directory.

    Spark tracks processed files by name, so file names must not be reused. Files are processed regardless of age.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can also be a single file; a literal path would have to be a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
