"""Cluster near-duplicate documents with a Jaccard similarity join on their word n-grams.

Documents with identical n-gram sets are deduplicated first. Chosen Path search groups candidate sets into
clusters, and pairs within each cluster are verified with exact Jaccard similarity. As a result, no link is
below the threshold, and a link is missed only if no path in the candidate graph connects its two sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)

from shelfloom.llm.arrays import (
    Pieces,
    map_texts,
    prefix_sums,
    find_runs,
    mix64,
    make_struct_array,
)
from shelfloom.llm.chosen_path import TOKENS, ChosenPathSearch, find_candidate_links
from shelfloom.llm.corpus import document_key, freeing_shuffles, text_or_empty
from shelfloom.llm.linking import (
    CORE_MARGIN,
    LINK_SUMMARY_SCHEMA,
    Tile,
    summarize_core_links,
    with_connected_components,
    with_tiles,
)
from shelfloom.operators.graphs import connected_components
from shelfloom.operators.lineage import (
    materialize,
    materialize_measured,
    materialize_steps,
)
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import skew_safe_join

DEFAULT_SEARCH = ChosenPathSearch(threshold=0.8, recall=0.999)

# Approximate maximum number of sets and n-grams per block when a cluster is split for pairwise comparison.
BLOCK_SETS = 768
BLOCK_GRAMS = 500_000

_GRAMS_AT_ONCE = 2_048


def cluster_by_jaccard(
    docs_df: DataFrame, ngram_size: int = 5, search: ChosenPathSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `class_id`, `n_links` and `kept` for each row.

    Two rows are linked if the Jaccard similarity of their word n-gram sets is at least `search.threshold`.
    `n_links` counts directly linked rows, `class_id` is the minimum id in the connected component, and `kept`
    marks the document with that id. N-grams are compared by their 64-bit hashes.

    A text shorter than `ngram_size` words is a single n-gram. Null and empty texts are never linked, and long
    texts are not truncated. Duplicate rows are linked and get the same result. A row with a null id represents
    a component only if all of that component's ids are null. Other columns are ignored.
    """
    return _classes(docs_df, ngram_size, search).selectExpr(
        "member.doc_id",
        "leader.doc_id AS class_id",
        "n_links",
        "member = leader AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, ngram_size: int = 5, search: ChosenPathSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return one row per component, the one `cluster_by_jaccard` marks as `kept`, with all its original columns."""
    representatives_df = (
        _classes(docs_df, ngram_size, search)
        .filter("member = leader")
        .select("member.doc.*")
    )
    # Flatten the join key into top-level columns so the window can reuse the join's partitioning.
    keyed_df = docs_df.select(
        struct("*").alias("row"), document_key().alias("doc")
    ).select("row", "doc.*")
    matched_df = keyed_df.join(
        representatives_df.hint("merge"), representatives_df.columns, "left_semi"
    )
    row_num = row_number().over(
        Window.partitionBy(representatives_df.columns).orderBy(
            to_json(matched_df.row.dropFields("text"))
        )
    )
    return matched_df.withColumn("repeat", row_num).filter("repeat = 1").select("row.*")


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    words = Pieces.words(texts)
    hashes = words.gram_hashes(ngram_size)
    ngram_sets = []
    for start, end in zip(words.offsets, words.offsets[1:], strict=False):
        if 0 < end - start < ngram_size:
            ngram_sets.append(
                np.array(
                    [
                        xxhash.xxh3_64_intdigest(
                            " ".join(words.values[start:end].to_pylist())
                        )
                    ],
                    np.uint64,
                )
            )
        else:
            ngrams = np.sort(hashes[start : max(start, end - ngram_size + 1)])
            ngram_sets.append(
                np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
            )
    return ngram_sets


def _classes(
    docs_df: DataFrame, ngram_size: int, search: ChosenPathSearch
) -> DataFrame:
    texts_df = docs_df.select(
        struct(document_key().alias("doc"), "doc_id").alias("member"),
        text_or_empty().alias("text"),
    )
    sketch_col = map_texts(
        "text",
        lambda texts: _compute_minhash_sketches(texts, ngram_size),
        "digest binary, grams bigint, tokens array<int>",
    )
    with freeing_shuffles(docs_df.sparkSession):
        sketches_df = materialize(
            texts_df.select("member", sketch_col.alias("sketch")).select(
                "member", "sketch.*"
            )
        )
        by_sketch = sketches_df.filter("grams > 0").groupBy("digest", "grams", "tokens")
        sets_df = by_sketch.agg(
            F.min("member").alias("member"), count("*").alias("copies")
        )
        sets_df = materialize(sets_df.withColumn("node", monotonically_increasing_id()))

        # Force a sort-merge join: Spark would broadcast the sets if their files are small, however large in memory.
        clustered_df = (
            _cluster_candidates(sets_df, search)
            .hint("merge")
            .join(texts_df, "member")
            .distinct()
        )
        return with_connected_components(
            sketches_df.select("member", "digest"),
            sets_df,
            _find_links_within_clusters(clustered_df, ngram_size, search),
            "member",
        )


def _cluster_candidates(sets_df: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return the sets that have candidate matches, with their `cluster` and its number of `blocks`."""

    def assign_clusters() -> DataFrame:
        clusters_df = connected_components(
            find_candidate_links(sets_df, search), salted=False
        ).toDF("node", "cluster")
        return sets_df.drop("digest", "tokens").join(clusters_df, "node")

    clustered_df = materialize_steps(sets_df.sparkSession, assign_clusters)
    block_counts_df = clustered_df.groupBy("cluster").agg(
        _count_blocks(lit(True)).alias("blocks")
    )
    return skew_safe_join(
        clustered_df, block_counts_df, ["cluster"], "inner", salt_by=["node"]
    )


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by a cluster's sets that satisfy `condition`."""
    num_sets = count_if(condition)
    num_ngrams = F.sum(when(condition, col("grams")))
    return least(
        num_sets, ceil(greatest(num_sets / BLOCK_SETS, num_ngrams / BLOCK_GRAMS))
    )


def _find_links_within_clusters(
    clustered_df: DataFrame, ngram_size: int, search: ChosenPathSearch
) -> DataFrame:
    """Return LINK_SUMMARY_SCHEMA rows for all clusters. A multi-block cluster's core pivot is its most frequent set."""
    members_df, metrics = materialize_measured(
        clustered_df, large=expr("count_if(blocks > 1)")
    )
    single_block_df = members_df.filter("blocks = 1").selectExpr(
        "*", "false AS in_core", "0L AS core_blocks"
    )
    if not metrics["large"]:
        return _compare_tiles(single_block_df, ngram_size, search)

    multi_block_df = members_df.filter("blocks > 1")
    pivots_df = last_per_key(multi_block_df, ["cluster"], ["copies", "member"])
    pivot_blocks_df = multi_block_df.selectExpr(
        "*", "1 AS side", "pmod(xxhash64(node), blocks) AS block"
    ).unionByName(
        pivots_df.selectExpr(
            "*", "-1 AS side", "explode(sequence(0, blocks - 1)) AS block"
        )
    )

    def mark_core_members(rows: pa.Table) -> pa.Table:
        tile = Tile.of(rows)
        is_outside_core = (
            _compute_similarities(tile, ngram_size)[0]
            < (1 + search.threshold) / 2 + CORE_MARGIN
        )
        pivot_ids = np.repeat(rows["node"].to_numpy()[tile.left], len(tile.right))
        member_rows = rows.select(["cluster", "node", "copies", "grams", "text"]).take(
            tile.right
        )
        return member_rows.append_column(
            "core", pa.array(pivot_ids, mask=is_outside_core)
        )

    schema = "cluster bigint, node bigint, copies bigint, grams bigint, text string, core bigint"
    marked_df = materialize(
        pivot_blocks_df.groupBy("cluster", "block").applyInArrow(
            mark_core_members, schema
        )
    )
    in_core = isnotnull("core")
    block_counts_df = marked_df.groupBy("cluster").agg(
        _count_blocks(~in_core).alias("blocks"),
        _count_blocks(in_core).alias("core_blocks"),
    )
    multi_block_df = skew_safe_join(
        marked_df, block_counts_df, ["cluster"], "inner", salt_by=["node"]
    ).withColumn("in_core", in_core)
    return _compare_tiles(
        single_block_df.unionByName(multi_block_df, allowMissingColumns=True),
        ngram_size,
        search,
    ).union(summarize_core_links(marked_df))


def _compare_tiles(
    members_df: DataFrame, ngram_size: int, search: ChosenPathSearch
) -> DataFrame:
    def compare_tile(rows: pa.Table) -> pa.Table:
        tile = Tile.of(rows)
        return tile.summarize(
            *tile.pairs(_compute_similarities(tile, ngram_size) >= search.threshold)
        )

    tiles_df = with_tiles(members_df, "cluster").select(
        "tile", "side", "node", "copies", "text"
    )
    return tiles_df.groupBy("tile").applyInArrow(compare_tile, LINK_SUMMARY_SCHEMA)


def _compute_minhash_sketches(texts: pa.Array, ngram_size: int) -> pa.Array:
    """Return the `digest`, size (`grams`) and MinHash signature (`tokens`, low 32 bits) of each text's n-gram set."""
    multipliers = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64))[:, None] | np.uint64(
        1
    )
    ngram_sets = build_ngram_sets(texts, ngram_size)
    signatures = np.full((len(ngram_sets), TOKENS), np.iinfo(np.uint64).max, np.uint64)
    for signature, ngrams in zip(signatures, ngram_sets, strict=True):
        for start in range(0, len(ngrams), _GRAMS_AT_ONCE):
            np.minimum(
                signature,
                (multipliers * ngrams[start : start + _GRAMS_AT_ONCE]).min(axis=1),
                out=signature,
            )
    return make_struct_array(
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
                for ngrams in ngram_sets
            ],
            pa.binary(),
        ),
        grams=np.array([len(ngrams) for ngrams in ngram_sets], np.int64),
        tokens=pa.ListArray.from_arrays(
            TOKENS * np.arange(len(ngram_sets) + 1), signatures.astype(np.int32).ravel()
        ),
    )


def _compute_similarities(tile: Tile, ngram_size: int) -> np.ndarray:
    """Return the Jaccard similarity matrix between the tile's left and right sets.

    Intersection sizes are computed by multiplying binary incidence matrices over the shared n-grams.
    """
    ngram_sets = build_ngram_sets(tile.rows["text"].combine_chunks(), ngram_size)
    set_sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    all_ngrams = np.concatenate(ngram_sets)
    order = np.argsort(all_ngrams)
    doc_freqs = find_runs(all_ngrams[order])[1]
    set_indices = np.repeat(np.arange(len(ngram_sets)), set_sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = prefix_sums(doc_freqs)
    intersections = np.zeros((len(tile.left), len(tile.right)))
    for start in range(0, len(doc_freqs), _GRAMS_AT_ONCE):
        counts = doc_freqs[start : start + _GRAMS_AT_ONCE]
        incidence = np.zeros((len(ngram_sets), len(counts)), np.float32)
        incidence[
            set_indices[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersections += incidence[tile.left] @ incidence[tile.right].T
    return intersections / (
        set_sizes[tile.left, None] + set_sizes[tile.right] - intersections
    )
