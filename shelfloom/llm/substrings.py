"""Remove passages that already occurred earlier in the corpus, with an FM-index per shard.

Querying every shard with every document would be quadratic, so passages are sharded by content to co-locate
identical windows:

1. A window's *anchor* is its minimizer: the lowest hash among its n-grams of half its length. Neighbouring
   windows usually share one. A window whose anchor occurs once in the corpus is unique and is filtered out.
2. An anchor's partition key (`home`) is the lowest id of any document containing it. All anchors of a copied
   passage have the same key, so the whole passage is routed to one shard.
3. Each shard indexes its passages and queries the index with them. A window is a duplicate if the matching
   statistics reach the window's length and the match starts earlier.

A hot key with too many words is salted across several shards. The first occurrence of a window in each salt
bucket goes into another pass, partitioned by the window's own hash. Hashes are only used for routing:
duplicates are always confirmed by comparing the words.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfloom.llm.arrays import (
    Pieces,
    map_texts,
    prefix_sums,
    concat_ranges,
    find_runs,
    make_struct_array,
    iter_text_slices,
)
from shelfloom.llm.corpus import document_key, freeing_shuffles, text_or_empty
from shelfloom.llm.fm_index import FmIndex
from shelfloom.operators.lineage import (
    materialize,
    materialize_measured,
    materialize_steps,
)
from shelfloom.operators.skew import skew_safe_join

# The target word count per shard, and the word count above which a partition key is salted.
SHARD_WORDS = 400_000
HOME_WORDS = 100_000
# Passages are split at every multiple of this many windows, so a long document can span many shards.
SECTION_WINDOWS = 4_096

_TEXT_END = 2**31 - 1


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the `removed` spans and the deduplicated `text` for each row.

    A word is removed if it lies in `window` consecutive words that also occur earlier: in a document with a
    smaller id, or earlier in the same one. Windows are compared before any removal. Spans are zero-based word
    offsets with an exclusive `stop`. The remaining words are joined by single spaces.

    A null or empty text has no words, and long texts are not truncated. Rows with the same id and text count
    as one document, and each gets the same result. Different texts with the same id are ordered by their hash,
    and null ids sort last. Other columns are ignored.
    """
    if not 1 <= window <= HOME_WORDS // 2:
        raise ValueError(f"the window must be between 1 and {HOME_WORDS // 2} words")
    texts = docs.select("doc_id", document_key().alias("doc"), "text")

    def find_spans_to_remove() -> DataFrame:
        duplicates = _find_duplicate_windows(
            _shard_candidate_passages(texts, window), window
        )
        merged_spans = _merge_spans(
            duplicates.withColumn("stop", col("stop") + (window - 1)), "doc"
        )
        return merged_spans.groupBy("doc").agg(
            expr("sort_array(collect_list((start, stop))) AS spans")
        )

    with freeing_shuffles(docs.sparkSession):
        removed_spans = materialize_steps(docs.sparkSession, find_spans_to_remove)
    # Tables with a row per document grow with the corpus; the hints keep Spark from ever broadcasting them.
    joined = texts.join(removed_spans.hint("merge"), "doc", "left").withColumn(
        "removed", coalesce("spans", array())
    )
    gaps = _extract_word_spans(
        array_prepend("removed.stop", 0), array_append("removed.start", _TEXT_END)
    )
    return joined.select("doc_id", "removed", gaps.alias("gaps")).select(
        "doc_id",
        "gaps.n_words",
        expr(
            "aggregate(removed, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed"
        ),
        "removed",
        array_join(array_remove("gaps.stretches", ""), " ").alias("text"),
    )


def _shard_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate passages: their `doc`, window range [`start`, `stop`), partition key `home` and `text`."""
    anchor_runs = map_texts(
        "text",
        lambda batch: _find_anchor_runs(batch, window),
        "array<struct<anchor bigint, start int, stop int, uses int>>",
    )
    anchors = materialize(
        texts.select("doc", anchor_runs.alias("found")).select("doc", inline("found"))
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc.id").alias("home"), F.sum("uses").alias("uses")
    )
    partition_keys = materialize(anchor_stats.filter("uses > 1").drop("uses"))
    # Both sides are plain scans, so AQE can split the skewed partition of a hot anchor.
    routed = anchors.join(partition_keys, "anchor").withColumn(
        "section", floor(col("start") / SECTION_WINDOWS)
    )
    routes = _merge_spans(routed.repartition("doc"), "doc", "home", "section")
    routes = materialize(
        routes.groupBy("doc").agg(expr("collect_list((start, stop, home)) AS routes"))
    )
    passages = _extract_word_spans(
        col("routes.start"), transform("routes.stop", lambda stop: stop + (window - 1))
    )
    return (
        texts.join(routes.hint("merge"), "doc")
        .select("doc", "routes", passages["stretches"].alias("text"))
        .select("doc", inline(arrays_zip("routes", "text")))
        .select("doc", "routes.*", "text")
    )


def _find_duplicate_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return the runs (`doc`, `start`, `stop`) of windows that duplicate an earlier window."""
    word_count = F.sum(
        when(col("home").isNotNull(), col("stop") - col("start") + (window - 1))
    )
    passages, metrics = materialize_measured(passages, words=word_count)
    duplicates = [passages.filter("false")]
    while metrics["words"]:
        hot_keys = (
            passages.groupBy("home")
            .agg(ceil(word_count / HOME_WORDS).alias("parts"))
            .filter("parts > 1")
        )
        joined = skew_safe_join(
            passages, materialize(hot_keys), ["home"], "left", salt_by=["doc", "start"]
        )
        salt = pmod(xxhash64("doc", "start"), "parts")
        shard_id = pmod(
            xxhash64("home", salt), lit(math.ceil(metrics["words"] / SHARD_WORDS))
        )
        results = joined.groupBy(shard_id.alias("shard")).applyInArrow(
            lambda shard: _search_shard(shard, window), passages.schema
        )
        results, metrics = materialize_measured(results, words=word_count)
        duplicates.append(results.filter("home IS NULL"))
        passages = results.filter("home IS NOT NULL")
    return reduce(DataFrame.union, duplicates).select("doc", "start", "stop")


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping spans (`start`, `stop`) per key. The keys must include the document."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("island", count_if("after_gap").over(window_spec))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )


def _extract_word_spans(starts: Column, stops: Column) -> Column:
    """Return a struct with the word count of `text` (`n_words`) and the text of each [start, stop) span (`stretches`).

    The words of a span are joined by single spaces. A stop may lie beyond the last word.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, size in iter_text_slices(batch.field("text")):
                yield _extract_word_spans_batch(*batch.slice(start, size).flatten())

    extract_udf = arrow_udf(
        extract_batches, "n_words bigint, stretches array<string>"
    ).asNondeterministic()
    return extract_udf(
        struct(
            text_or_empty().alias("text"), starts.alias("starts"), stops.alias("stops")
        )
    )


def _extract_word_spans_batch(
    texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    words = Pieces.words(texts)
    spans = Pieces.of_lists(starts)
    n_words = np.diff(words.offsets)
    row_ids = spans.owners()
    span_starts = spans.values.to_numpy()
    sizes = np.minimum(stops.flatten().to_numpy(), n_words[row_ids]) - span_starts
    span_words = words.values.take(
        concat_ranges(words.offsets[row_ids] + span_starts, sizes)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(prefix_sums(sizes), span_words),
        pa.scalar(" ", span_words.type),
    )
    return make_struct_array(
        n_words=n_words, stretches=pa.ListArray.from_arrays(spans.offsets, joined)
    )


def _find_anchor_runs(texts: pa.Array, window: int) -> pa.Array:
    """Return each text's runs of windows that share an anchor. `uses` is above 1 if the anchor recurs in the run."""
    words = Pieces.words(texts)
    ngram_size = (window + 1) // 2
    window_offsets = words.gram_starts(window)
    hashes = words.gram_hashes(ngram_size)
    min_hashes = hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    anchors = min_hashes[window_offsets]
    row_ids = words.owners()[window_offsets]
    starts = (window_offsets - words.offsets[row_ids]).astype(np.int32)
    run_starts, run_lengths = find_runs(anchors, row_ids, starts // SECTION_WINDOWS)
    is_new_occurrence = hashes[window_offsets + window - ngram_size] == anchors
    is_new_occurrence[run_starts] = True
    runs = make_struct_array(
        anchor=anchors[run_starts].view(np.int64),
        start=starts[run_starts],
        stop=starts[run_starts + run_lengths - 1] + 1,
        uses=np.add.reduceat(is_new_occurrence, run_starts, dtype=np.int32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[run_starts], np.arange(len(texts) + 1)), runs
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the shard's duplicate runs (with a null `home`) and the windows of salted keys that need another pass."""
    keys = [
        shard.flatten()[name].to_numpy() for name in ("start", "doc.version", "doc.id")
    ]
    order = np.lexsort(keys)
    shard = shard.take(order[find_runs(*(key[order] for key in keys))[0]])
    words = Pieces.words(shard["text"].combine_chunks())
    row_ids, window_offsets = words.owners(), words.gram_starts(window)
    positions = np.arange(len(row_ids)) + row_ids
    encoded_text = np.zeros(len(row_ids) + len(shard), np.int32)
    encoded_text[positions] = words.distinct()[1] + 1

    index = FmIndex(encoded_text, window)
    match_lengths, first_rows = index.matching_statistics(encoded_text, occurrences=2)
    row_ids, positions = row_ids[window_offsets], positions[window_offsets]
    is_duplicate = match_lengths[positions] == window
    is_duplicate[is_duplicate] = (
        index.earliest(first_rows[positions[is_duplicate]]) < positions[is_duplicate]
    )

    starts = (
        shard["start"].to_numpy()[row_ids] + window_offsets - words.offsets[row_ids]
    ).astype(np.int32)

    def build_runs(
        run_starts: np.ndarray, run_ends: np.ndarray, **extra_columns: pa.Array
    ) -> pa.Table:
        docs = shard["doc"].take(row_ids[run_starts])
        return pa.table(
            {
                "doc": docs,
                "start": starts[run_starts],
                "stop": starts[run_ends] + 1,
                **extra_columns,
            }
        )

    run_starts, run_lengths = find_runs(is_duplicate, row_ids)
    run_ends = (run_starts + run_lengths - 1)[is_duplicate[run_starts]]
    pending = np.flatnonzero(
        ~is_duplicate & shard["parts"].is_valid().to_numpy()[row_ids]
    )
    ngrams = words.values.take(
        concat_ranges(window_offsets[pending], np.full(len(pending), window))
    )
    ngrams = pa.ListArray.from_arrays(window * np.arange(len(pending) + 1), ngrams)
    hashes = words.gram_hashes(window)[window_offsets[pending]].view(np.int64)
    next_pass = build_runs(
        pending,
        pending,
        home=hashes,
        text=pc.binary_join(ngrams, pa.scalar(" ", words.values.type)),
    )
    return pa.concat_tables(
        [next_pass, build_runs(run_starts[is_duplicate[run_starts]], run_ends)],
        promote_options="default",
    )
