"""Near duplicates among embeddings: retrieve through Hamming tables, then rerank with the vectors.

Equal vectors count as one item. Every item's binary code goes into each table, and the items of a bucket
that lie within the Hamming radius of each other are candidates. Only items with a candidate fetch their
vector, and the exact cosine decides. A pair belongs to the first table in which it shares a bucket, so it
is counted once without ever becoming a row.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfloom.llm.arrays import Pieces, lists_to_matrix
from shelfloom.llm.binary_codes import CodeBook, find_first_shared_table, l2_normalize
from shelfloom.llm.corpus import sample_by_hash, freeing_shuffles
from shelfloom.llm.linking import (
    CORE_MARGIN,
    LINK_SUMMARY_SCHEMA,
    Tile,
    summarize_core_links,
    with_connected_components,
    with_tiles,
)
from shelfloom.operators.lineage import materialize, materialize_measured
from shelfloom.operators.skew import skew_safe_join

# A bucket is compared in blocks of about this many vectors at most.
BLOCK_VECTORS = 512


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """For each row: `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked if they are found and the cosine of their `embedding`, in double precision, is at
    least the threshold. A pair on the threshold is found with a chance of about `recall`, and closer pairs
    more surely. `n_links` counts the rows linked directly, `component_id` is the least id that links lead
    to, and the row with that id is `kept`. The codes are learnt from at most `sample_size` distinct
    vectors, and every vector is indexed.

    A vector that is null, empty or zero, or holds a null or non-finite value, links with nothing, and neither
    do vectors of different lengths. Repeated rows link with each other and get the same result. Null ids
    take part in links, but name no component. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    rows = vectors.select(
        "vec_id", "embedding", _hash_vector(col("embedding")).alias("digest")
    )
    copies = rows.filter("digest IS NOT NULL").groupBy("digest", "embedding")
    items = copies.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    with freeing_shuffles(vectors.sparkSession):
        items, measured = materialize_measured(
            items.withColumn("node", monotonically_increasing_id()), count=F.count("*")
        )
        summaries = vectors.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)
        if count := measured["count"]:
            book = CodeBook.fit(
                _sample_unit_vectors(items, sample_size), count, threshold, recall, seed
            )
            summaries = _find_similarity_links(items, book, threshold)
        classes = with_connected_components(
            materialize(rows.drop("embedding")), items, summaries, "vec_id"
        )
    return classes.selectExpr(
        "vec_id",
        "n_links",
        "bigint(leader) AS component_id",
        "vec_id <=> leader AS kept",
    )


def _hash_vector(vector: Column) -> Column:
    """A 128-bit hash of a vector that has a direction, and null for any other. NaN sorts above infinity."""
    lowest = array_min(vector)
    highest = array_max(vector)
    infinity = float("inf")
    finite = (
        (F.size(array_compact(vector)) == F.size(vector))
        & (lowest > -infinity)
        & (highest < infinity)
    )
    halves = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    return when(finite & ((lowest != 0) | (highest != 0)), halves)


def _sample_unit_vectors(items: DataFrame, size: int) -> np.ndarray:
    """The directions of at most `size` items, chosen by their digests, in their commonest length."""
    lists = (
        sample_by_hash(items, col("digest.low"), size)
        .select("embedding")
        .toArrow()[0]
        .combine_chunks()
    )
    return _to_unit_vectors(
        lists, pc.mode(pc.list_value_length(lists))[0]["mode"].as_py()
    )


def _find_similarity_links(
    items: DataFrame, book: CodeBook, threshold: float
) -> DataFrame:
    """The LINK_SUMMARY of all items."""
    codes = _encode(items, book)
    cores = _find_core_members(_assign_buckets(codes, book), items, threshold)
    entries = _assign_buckets(
        codes.join(cores.select("node", "core"), "node", "left"), book
    )
    main_core = "max(if(core IS NULL, NULL, (count, core))) AS main"
    sizes = materialize(
        entries.groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"), expr(main_core))
        .filter("count > 1")
    )
    shared = skew_safe_join(
        entries, sizes, ["bucket"], "inner", salt_by=["node"]
    ).selectExpr(
        "*",
        "coalesce(core = main.core, false) AS in_core",
        f"ceil((count - zeroifnull(main.count)) / {BLOCK_VECTORS}) AS blocks",
        f"ceil(zeroifnull(main.count) / {BLOCK_VECTORS}) AS core_blocks",
    )

    def with_candidates(rows: pa.Table) -> pa.Table:
        return rows.take(np.union1d(*_candidates(Tile.of(rows), book)))

    def rerank(rows: pa.Table) -> pa.Table:
        return _rerank(Tile.of(rows), book, threshold)

    tiles = with_tiles(shared, "bucket").selectExpr(
        "tile", "side", "node", "code", "coalesce(core, ~node) AS core"
    )
    candidates = tiles.groupBy("tile").applyInArrow(with_candidates, tiles.schema)
    with_vectors = candidates.join(
        items.select("node", "copies", "embedding").hint("merge"), "node"
    )
    return (
        with_vectors.groupBy("tile")
        .applyInArrow(rerank, LINK_SUMMARY_SCHEMA)
        .union(summarize_core_links(cores))
    )


def _encode(items: DataFrame, book: CodeBook) -> DataFrame:
    """Each item's `node`, random `lot`, `length` and `code`."""

    def encode(lists: pa.Array) -> pa.Array:
        codes = book.encode(_to_unit_vectors(lists, len(book.centre))).view(np.int64)
        return pa.ListArray.from_arrays(
            codes.shape[1] * np.arange(len(codes) + 1), codes.ravel()
        )

    code = arrow_udf(encode, "array<bigint>")("embedding")
    described = items.selectExpr(
        "node", "digest.low AS lot", "size(embedding) AS length", "embedding"
    )
    return materialize(described.withColumn("code", code).drop("embedding"))


def _assign_buckets(codes: DataFrame, book: CodeBook) -> DataFrame:
    """Each row with its `bucket` in every table."""
    keys = [
        xxhash64(
            *(get("code", word).bitwiseAND(bits) for word, bits in enumerate(mask))
        )
        for mask in book.masks.view(np.int64).tolist()
    ]
    keyed = codes.select("*", posexplode(array(*keys)).alias("table", "key"))
    return keyed.select(
        *codes.columns, struct("table", "key", "length").alias("bucket")
    )


def _find_core_members(
    entries: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """The `node`, `copies` and `core` of the items that lie close to the pivot of a bucket of several blocks."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), expr("min((lot, node)) AS pivot")
    )
    crowded, measured = materialize_measured(
        buckets.filter(f"count > {BLOCK_VECTORS}"), count=F.count("*")
    )
    if not measured["count"]:
        return items.filter("false").selectExpr("node", "copies", "node AS core")
    half_angle = math.sqrt((1 + threshold) / 2) + CORE_MARGIN

    def is_close(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        (own, owners), (other, _) = _scale_components(vectors), _scale_components(
            pivots
        )
        across, *squares = (
            np.bincount(owners, product) for product in (own * other, own**2, other**2)
        )
        return pa.array(across >= half_angle * np.sqrt(np.prod(squares, axis=0)))

    asked = (
        skew_safe_join(entries, crowded, ["bucket"], "inner", salt_by=["node"])
        .select("node", "pivot")
        .distinct()
    )
    pivots = items.selectExpr(
        "(digest.low AS lot, node) AS pivot", "embedding AS centre"
    )
    pivots = materialize(pivots.join(crowded, "pivot", "left_semi"))
    compared = skew_safe_join(
        asked.join(items.hint("merge"), "node"),
        pivots,
        ["pivot"],
        "inner",
        salt_by=["node"],
    )
    close = compared.filter(
        arrow_udf(is_close, "boolean").asNondeterministic()("embedding", "centre")
    )
    return materialize(
        close.groupBy("node", "copies").agg(F.min("pivot")["node"].alias("core"))
    )


def _candidates(tile: Tile, book: CodeBook) -> tuple[np.ndarray, np.ndarray]:
    """The tile's pairs that lie within the radius, share no core, and met in no earlier table."""
    codes = lists_to_matrix(tile.rows["code"]).view(np.uint64)
    distances = np.zeros((len(tile.left), len(tile.right)), np.uint16)
    for word in codes.T:
        distances += np.bitwise_count(word[tile.left, None] ^ word[tile.right])
    cores = tile.rows["core"].to_numpy()
    first, second = tile.pairs(
        (distances <= book.radius) & (cores[tile.left, None] != cores[tile.right])
    )
    table = tile.rows["tile"][0]["bucket"]["table"].as_py() if len(first) else 0
    new = (
        find_first_shared_table(codes[first] ^ codes[second], book.masks[:table])
        == table
    )
    return first[new], second[new]


def _rerank(tile: Tile, book: CodeBook, threshold: float) -> pa.Table:
    first, second = _candidates(tile, book)
    lists = tile.rows["embedding"].combine_chunks()
    vectors = _fold_to_matrix(lists, len(lists[0]))
    products = vectors @ vectors.T
    squares = products.diagonal()
    similar = (
        products[first, second] / np.sqrt(squares[first] * squares[second]) >= threshold
    )
    return tile.summarize(first[similar], second[similar])


def _to_unit_vectors(lists: pa.Array, length: int) -> np.ndarray:
    return l2_normalize(_fold_to_matrix(lists, length))


def _fold_to_matrix(lists: pa.Array, length: int) -> np.ndarray:
    """Scaled vectors as the rows of a matrix. A shorter one is padded, and a longer one wraps around and adds up."""
    values, owners = _scale_components(lists)
    places = np.arange(len(values)) - Pieces.of_lists(lists).offsets[owners]
    return np.bincount(
        owners * length + places % length, values, len(lists) * length
    ).reshape(-1, length)


def _scale_components(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components as doubles, and the vector that each belongs to.

    Each vector is scaled by a power of two, which is exact, so that its square neither overflows nor vanishes.
    """
    vectors = Pieces.of_lists(lists)
    values = vectors.values.to_numpy().astype(np.float64)
    owners = vectors.owners()
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]))[1]
    return np.ldexp(values, -exponents[owners]), owners
