"""Shared conventions for corpus operators: table locations, the word pattern, and document keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from shelfloom.operators.skew import repartition_if_small

WORD = r"[^\x20\x09-\x0D]+"

_LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies and orders documents even if `doc_id` is null or duplicated.

    Rows with the same id and text share a key. Different texts with the same id are distinguished by their
    hash, and rows with a null id sort last.
    """
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(_LAST_ID))
    return struct(sort_id.alias("id"), xxhash64(text_or_empty()).alias("version"))


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample at most `size` rows by `hash_col`. A map-side filter keeps about twice that many before the sort."""
    candidates_df = df.filter(pmod(hash_col, lit(max(df.count(), 1))) < 2 * size + 64)
    return candidates_df.orderBy(hash_col).limit(size)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files once its table has been written.

    A multi-step job then only needs disk space for its largest step, rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
