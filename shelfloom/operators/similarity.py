"""An exact Jaccard self-join that avoids comparing all pairs.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007) with multi-token signatures (Wang et al., 2016).
Every set's tokens are sorted in the same order. If at most d of a set's tokens may be missing from a
matching set, their first k shared tokens lie within its first d + k. Each set is therefore indexed by
every k-token combination from that prefix, and only sets that share a signature are compared. Sorting the
rarest tokens first means candidates must share k of their rarest, however many sets contain a common token.

A large set would have too many combinations, so its tokens are hashed into groups and its prefix is extended
until some group must contain k shared tokens. Combining tokens only within a group keeps the number of
signatures linear in the set size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, min_by, sort_array, xxhash64

from shelfloom.operators.lineage import materialize
from shelfloom.operators.skew import skew_safe_join, get_shuffle_partitions, tiled_join

SIGNATURE_TOKENS = 3

# Sets of at least this size are bucketed by powers of two, with one token group per LONG_SET / 2 tokens.
LONG_SET = 16

# Rows with identical sets are paired in tiles of about TILE_SIZE x TILE_SIZE, each with its own join key.
TILE_SIZE = 256


def find_similar_pairs(rows: DataFrame, threshold: float) -> DataFrame:
    """Return all row pairs within a block whose token sets have a Jaccard `similarity` of at least `threshold`.

    `rows` must have a unique `id`, a `block`, an array of distinct `tokens` and a `payload`. The result has
    the `block` and structs `a` and `b` holding each row's ID and payload, with the lower ID in `a`. Empty sets
    never match. Identical sets are deduplicated before the search.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    rows = materialize(rows.withColumn("tokens", sort_array("tokens"))).filter(
        "size(tokens) > 0"
    )
    sets = materialize(
        rows.groupBy("block", "tokens").agg(
            F.min("id").alias("set_id"),
            min_by("payload", "id").alias("payload"),
            F.count("*").alias("copies"),
            expr(f"ceil(count(*) / {TILE_SIZE}) AS tiles"),
        )
    )
    unique_sets = sets.filter("copies = 1")
    duplicate_sets = sets.filter("copies > 1").drop("payload")
    members = skew_safe_join(
        rows, duplicate_sets, ["block", "tokens"], "inner", salt_by=["id"]
    )
    members = members.unionByName(unique_sets.withColumn("id", col("set_id")))
    self_pairs = duplicate_sets.selectExpr(
        "set_id AS set_a",
        "set_id AS set_b",
        "tiles AS tiles_a",
        "tiles AS tiles_b",
        "1D AS similarity",
    )
    return _expand_to_row_pairs(
        self_pairs.unionByName(_find_similar_sets(sets, Fraction(str(threshold)))),
        members,
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets whose Jaccard similarity meets the threshold."""
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    p, q = threshold.numerator, threshold.denominator
    # Each set is indexed once as the smaller of a pair, and probes once per size bucket of its smaller candidates.
    min_size = _ceil_fraction_sql(threshold, "size")
    candidate_sizes = f"filter(sequence({min_size}, size), n -> n IN ({min_size}, {_size_bucket_sql('n')}))"
    index = _generate_signatures(
        sorted_sets.withColumn("smaller_size", col("size")), threshold, "a"
    )
    probes = _generate_signatures(
        sorted_sets.withColumn("smaller_size", explode(expr(candidate_sizes))),
        threshold,
        "b",
    )
    # Names that differ only in a model code all share a signature, so spread its pairs across many tasks.
    candidates = materialize(
        tiled_join(index, probes, ["block", "signature"], "set_a", "set_b")
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .filter(
            f"bit_count(parity_a ^ parity_b) * {q + p} <= (size_a + size_b) * {q - p}"
        )
        .select("set_a", "set_b")
        .distinct()
    )
    for side in ("a", "b"):
        set_tokens = sets.selectExpr(
            f"set_id AS set_{side}",
            f"tokens AS tokens_{side}",
            f"tiles AS tiles_{side}",
        )
        candidates = skew_safe_join(
            candidates, set_tokens, [f"set_{side}"], "inner", salt_by=["set_a", "set_b"]
        )
    return (
        candidates.withColumn(
            "shared", expr("bigint(size(array_intersect(tokens_a, tokens_b)))")
        )
        .withColumn("either", expr("size(tokens_a) + size(tokens_b) - shared"))
        .filter(f"shared * {q} >= either * {p}")
        .selectExpr(
            "set_a", "set_b", "tiles_a", "tiles_b", "shared / either AS similarity"
        )
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size`, `parity` and tokens, sorted by ascending document frequency within the block.

    Each token flips one parity bit, so the Hamming distance between parities is a lower bound on differing tokens.
    Tokens are replaced by hashes. Collisions only add candidates, which are verified against the original tokens.
    """
    tokens = sets.selectExpr("block", "set_id", "explode(tokens) AS token").withColumn(
        "token", xxhash64("block", "token")
    )
    shared_tokens = materialize(tokens.groupBy("token").count().filter("count > 1"))
    return (
        skew_safe_join(tokens, shared_tokens, ["token"], "left", salt_by=["set_id"])
        .groupBy("block", "set_id")
        .agg(
            expr("sort_array(collect_list(struct(count, token))).token AS tokens"),
            expr("bit_xor(shiftleft(1L, int(token & 63))) AS parity"),
            F.count("*").alias("size"),
        )
    )


def _generate_signatures(sets: DataFrame, threshold: Fraction, side: str) -> DataFrame:
    """Generate each set's prefix signatures for pairs whose smaller set has `smaller_size` tokens."""
    # Two distinct sets that meet threshold t share at least t / (1 - t) tokens.
    signature_length = min(SIGNATURE_TOKENS, math.ceil(threshold / (1 - threshold)))
    size_bucket = _size_bucket_sql("smaller_size")
    max_unmatched = f"size - {_ceil_fraction_sql(threshold / (1 + threshold), 'size + smaller_size')}"
    num_groups = f"greatest({size_bucket} div {LONG_SET // 2}, 1)"
    signatures = sets.selectExpr(
        "*",
        f"{num_groups} AS groups",
        f"int(least({max_unmatched} + {num_groups} * {signature_length - 1} + 1, size)) AS prefix",
        f"{size_bucket} AS signature",
        "-1 AS place",
    )
    next_positions = expr(
        "if(place + 1 < prefix, sequence(place + 1, prefix - 1), NULL)"
    )
    for _ in range(signature_length):
        signatures = (
            signatures.withColumn("next", explode(next_positions))
            .filter(
                "if(place < 0, true, pmod(tokens[next], groups) = pmod(tokens[place], groups))"
            )
            .withColumns(
                {
                    "signature": expr("xxhash64(signature, tokens[next])"),
                    "place": col("next"),
                }
            )
        )
    return signatures.selectExpr(
        "block",
        "signature",
        f"set_id AS set_{side}",
        f"size AS size_{side}",
        f"parity AS parity_{side}",
    )


def _ceil_fraction_sql(share: Fraction, count: str) -> str:
    """Return SQL for `ceil(share * count)`, using integer arithmetic to avoid floating-point error."""
    return f"((({count}) * {share.numerator} + {share.denominator - 1}) div {share.denominator})"


def _size_bucket_sql(size: str) -> str:
    return f"if({size} < {LONG_SET}, {size}, shiftleft(1L, length(bin({size})) - 1))"


def _expand_to_row_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into row pairs, using tiles to spread heavily duplicated sets across many tasks."""
    members = materialize(
        members.selectExpr(
            "block",
            "set_id",
            "pmod(xxhash64(id), tiles) AS tile",
            "struct(id, payload) AS row",
        )
    )
    side_a = members.selectExpr(
        "set_id AS set_a", "tile AS tile_a", "row AS row_a", "block"
    )
    side_b = members.selectExpr("set_id AS set_b", "tile AS tile_b", "row AS row_b")
    # Each step fans out, so use an explicit partition count instead of one based on input size.
    num_partitions = get_shuffle_partitions(members)
    tiles = materialize(
        set_pairs.withColumn("tile_a", expr("explode(sequence(0L, tiles_a - 1))"))
        .repartition(num_partitions, "set_a", "tile_a", "set_b")
        .withColumn(
            "tile_b",
            expr("explode(sequence(if(set_a = set_b, tile_a, 0L), tiles_b - 1))"),
        )
    ).repartition(num_partitions, "set_a", "tile_a", "set_b", "tile_b")
    joined_a = skew_safe_join(
        tiles, side_a, ["set_a", "tile_a"], "inner", salt_by=["set_b", "tile_b"]
    )
    return (
        skew_safe_join(
            joined_a, side_b, ["set_b", "tile_b"], "inner", salt_by=["set_a", "tile_a"]
        )
        .filter("set_a != set_b OR tile_a != tile_b OR row_a.id < row_b.id")
        .selectExpr(
            "block",
            "least(row_a, row_b) AS a",
            "greatest(row_a, row_b) AS b",
            "similarity",
        )
    )
