"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve
the input columns. `run` writes each stage's output as Parquet to the shared checkpoint directory and reads
it back for the next stage, so losing an executor never forces a completed stage to be recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelfloom.llm.bpe import ByteBpe, encode_documents
from shelfloom.llm.corpus import freeing_shuffles, read_corpus
from shelfloom.llm.jaccard import drop_near_duplicates
from shelfloom.llm.mixing import mix_sources
from shelfloom.llm.pii import bootstrap_pii_model, redact_pii
from shelfloom.llm.quality import filter_quality_documents
from shelfloom.llm.queries import TRAINING_MIX, with_token_digests
from shelfloom.operators.lineage import materialize_steps, release_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source.

    Rows with null or empty text are dropped. Nulls in other columns are allowed, and duplicates are preserved.
    """
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows count as duplicates, and null ids sort last. A text with no words never matches another text.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and update `n_chars` to the new length.

    No rows are dropped. Rows without PII, including those with null text, are returned unchanged.
    """
    redacted = docs.select(
        struct("*").alias("row"),
        redact_pii("text", bootstrap_pii_model(docs)).alias("text"),
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("bigint"))
    output_row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted.select(output_row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. Each document yields zero to three identical rows.

    A null source is treated as a separate source, and null or empty text has zero weight.
    """
    return mix_sources(docs, TRAINING_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids`, the token count, and token and text digests.

    Duplicate rows are preserved. Null or empty text produces no tokens.
    """
    return with_token_digests(encode_documents(docs, ByteBpe()))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("pii", redact_personal_data),
    ("source_mix", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Texts are processed in full; empty input returns no rows."""
    docs = read_corpus(spark, sf_dir)
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_steps(
                spark, partial(stage, spark, docs, sf_dir)
            )
            release_materialized(previous_docs)
    return docs
