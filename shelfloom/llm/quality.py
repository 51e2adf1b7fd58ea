"""Document-level and host-level quality filtering.

Rule failures are counted per host. Failure rates of small hosts are noisy, so each rate is shrunk towards
a beta prior fitted to all hosts. If a host's lower credible bound is too high, all of its documents are
rejected, including those that passed the rules.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    trim,
    try_parse_url,
    when,
)

from shelfloom.llm.arrays import Pieces, map_texts, find_runs, make_struct_array
from shelfloom.llm.corpus import WORD, text_or_empty
from shelfloom.operators.lineage import materialize
from shelfloom.operators.skew import skew_safe_join

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first two fields define the base rules."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 40
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    # Posterior standard deviations by which a host must exceed both that rate and the corpus rate to be rejected.
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        num_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "too_short": num_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_word_percent * num_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * num_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * num_words, max_length * num_words
            ),
        }


DEFAULT_RULES = QualityRules()


def evaluate_document_quality(
    docs_df: DataFrame, origin_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `failed_rules`, host statistics and `kept` flag.

    `origin_col` is a column of URLs or host names. A document is kept if it passes every rule and its host is
    not rejected. `n_dup_lines` counts lines that contain a word and duplicate an earlier line.
    `n_repeat_words` counts words covered by a word trigram that occurs more than once in the text.

    Null or empty text has no words and fails as too short; long text is not truncated. Rows without an origin
    are evaluated on their text alone. Values exactly at a threshold pass. Duplicate rows are each counted and
    returned, null ids are preserved, and other columns are ignored.
    """
    return _apply_quality_rules(
        docs_df, struct("doc_id"), origin_col, rules
    ).selectExpr("carried.doc_id", "* EXCEPT (carried)")


def filter_quality_documents(
    docs_df: DataFrame, origin_col: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `evaluate_document_quality` marks as `kept`, with only their original columns."""
    return (
        _apply_quality_rules(docs_df, struct("*"), origin_col, rules)
        .filter("kept")
        .select("carried.*")
    )


def extract_host(origin_col: str) -> Column:
    """Return the lowercase host of a URL or bare host name without a leading `www.`, or null if it is empty."""
    origin = trim(col(origin_col).cast("string"))
    host = lower(coalesce(try_parse_url(origin, lit("HOST")), origin))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def evaluate_hosts(hosts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the posterior `host_failure_rate` and `host_rejected`, computed from `host_docs` and `host_failures`."""
    prior_mean, prior_strength = fit_beta_prior(hosts_df)
    posterior_strength = col("host_docs") + prior_strength
    rate = (col("host_failures") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = lower_bound > max(rules.max_host_failure_rate, prior_mean)
    return hosts_df.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the host failure rate prior by the method of moments.

    The strength is derived from the overdispersion of the rates relative to binomial variance (Kleinman, 1973).
    """
    num_hosts, num_docs, num_failures, sum_sq_docs, weighted_sum_sq_rates = (
        hosts_df.selectExpr(
            "count(*)",
            "sum(host_docs)",
            "sum(host_failures)",
            "sum(pow(host_docs, 2))",
            "sum(pow(host_failures, 2) / host_docs)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    if not num_hosts:
        return 0.0, max_strength
    mean = num_failures / num_docs
    excess_dispersion = (
        weighted_sum_sq_rates - num_docs * mean**2 - mean * (1 - mean) * (num_hosts - 1)
    )
    max_excess_dispersion = (
        mean * (1 - mean) * (num_docs - sum_sq_docs / num_docs - (num_hosts - 1))
    )
    if excess_dispersion <= 0 or max_excess_dispersion <= 0:
        return mean, max_strength
    return mean, min(
        max(max_excess_dispersion / excess_dispersion - 1, min_strength), max_strength
    )


def _apply_quality_rules(
    docs_df: DataFrame, passthrough: Column, origin_col: str, rules: QualityRules
) -> DataFrame:
    metrics_df = materialize(
        _compute_quality_metrics(docs_df, passthrough, origin_col, rules)
    )
    has_failures = size("failed_rules") > 0
    aggs = [
        count("*").alias("host_docs"),
        count_if(has_failures).alias("host_failures"),
    ]
    hosts_df = materialize(
        metrics_df.filter("host IS NOT NULL").groupBy("host").agg(*aggs)
    )
    joined_df = skew_safe_join(
        metrics_df,
        evaluate_hosts(hosts_df, rules),
        ["host"],
        "left",
        salt_by=["carried.doc_id", "word_chars"],
    )
    is_rejected = coalesce("host_rejected", lit(False))
    return joined_df.select(
        *"carried n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        (~has_failures & ~is_rejected).alias("kept"),
        *"failed_rules host host_docs host_failure_rate".split(),
        is_rejected.alias("host_rejected"),
    )


def _compute_quality_metrics(
    docs_df: DataFrame, passthrough: Column, origin_col: str, rules: QualityRules
) -> DataFrame:
    texts_df = docs_df.select(
        passthrough.alias("carried"),
        extract_host(origin_col).alias("host"),
        text_or_empty().alias("text"),
    )
    parsed_df = texts_df.select(
        "carried",
        "host",
        map_texts(
            "text",
            _compute_word_stats,
            "n_words bigint, word_chars bigint, n_repeat_words bigint",
        ).alias("words"),
        regexp_count("text", lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    metrics_df = parsed_df.selectExpr(
        "* EXCEPT (words, lines)",
        "words.*",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )
    failures = rules.failures()
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in failures.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "failed_rules": failed_rules,
        }
    )


def _compute_word_stats(texts: pa.Array) -> pa.Array:
    words = Pieces.words(texts)
    ngram_starts = words.gram_starts(REPEAT_WINDOW)
    ngram_hashes = (
        words.gram_hashes(REPEAT_WINDOW) + words.owners().astype(np.uint64)
    )[ngram_starts]
    order = np.argsort(ngram_hashes)
    _, run_lengths = find_runs(ngram_hashes[order])
    repeated_starts = ngram_starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return make_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=words.totals(pc.utf8_length(words.values).to_numpy()),
        n_repeat_words=words.totals(is_repeated),
    )
