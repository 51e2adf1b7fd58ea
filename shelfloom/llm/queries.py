"""Queries that run each corpus operator with production settings, given a SparkSession and a data directory.

Each query reads a full table and returns one row per document or vector, replacing long values with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    zeroifnull,
)

from shelfloom.llm.bpe import ByteBpe, encode_documents
from shelfloom.llm.corpus import read_corpus
from shelfloom.llm.embeddings import cluster_embeddings
from shelfloom.llm.jaccard import cluster_by_jaccard
from shelfloom.llm.licenses import scan_licenses
from shelfloom.llm.mixing import MixConfig, plan_mix
from shelfloom.llm.pii import bootstrap_pii_model, find_pii
from shelfloom.llm.pii_patterns import PATTERN_KINDS
from shelfloom.llm.quality import evaluate_document_quality
from shelfloom.llm.substrings import remove_duplicate_substrings
from shelfloom.llm.token_counts import count_tokens, read_piece_scores

TRAINING_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model over the 32k SentencePiece vocabulary."""
    return count_tokens(read_corpus(spark, data_dir), read_piece_scores())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and `kept` flag, using its source as the host."""
    quality_df = evaluate_document_quality(read_corpus(spark, data_dir))
    return quality_df.withColumn("failed_rules", array_join("failed_rules", ","))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus(spark, data_dir), TRAINING_MIX)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and summarize the result per document."""
    deduped_df = remove_duplicate_substrings(read_corpus(spark, data_dir), window=20)
    spans = _format_spans(col("removed"), "start", "stop").alias("removed_spans")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"), spans
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with their spans."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        zeroifnull(array_max("matches.coverage")).alias("best_coverage"),
        _format_spans(col("matches"), "license", "start", "end").alias("spans"),
    )


def bpe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the 50k byte-level BPE vocabulary, returning counts and digests."""
    return with_token_digests(
        encode_documents(read_corpus(spark, data_dir), ByteBpe())
    ).drop("token_ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least 0.95."""
    return cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. The counts and digest cover regex matches only."""
    docs_df = read_corpus(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(docs_df, bootstrap_pii_model(docs_df)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(
            _format_spans(filter_spans(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, with a token count and SHA-256 digests for verifying a copy."""
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize an array of structs to a string, separating fields with colons and structs with commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
