"""Chosen-path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a fixed number of MinHash `tokens`. A run starts with all sets in one bucket. Each
bucket samples a few token positions, 1 / threshold on average, and groups its sets by the token at each one.
Splitting stops when a bucket is small enough to compare all pairs, or when it is dense: its sets are similar
on average and are all treated as candidates for each other. The probability that a similar pair survives a
run depends on the depth reached. The initial runs meet the recall target for pairs in which at least one set
stays within the planned depth. Extra runs process the remaining sets until they meet the target too.

Buckets that are too large for one task are split in Spark. The rest are searched within tasks, in batches.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfloom.llm.arrays import lists_to_matrix, concat_ranges, find_runs, mix64
from shelfloom.llm.linking import find_component_roots
from shelfloom.operators.lineage import materialize, materialize_measured

TOKENS = 128

# Maximum bucket sizes for all-pairs comparison and for processing in a single task, respectively.
SMALL_BUCKET = 64
TASK_BUCKET = 2_048
# Approximate number of sets in each batch of buckets that a task processes.
BATCH_SETS = 2_048
# Depth assumed when planning the initial runs. Deeper splits require extra runs.
EXPECTED_DEPTH = 8
# Standard deviations by which a pair's fraction of matching tokens may fall below the threshold.
TOKEN_SLACK = 4.0

# A set, a set connected to it, and the depth it reached. Tokens are needed only beyond the planned depth.
_OUTCOME = "node bigint, partner bigint, depth bigint, lot bigint, tokens array<int>"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search parameters. A pair with similarity exactly `threshold` is found with probability about `recall`."""

    threshold: float
    recall: float
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def least_shared(self) -> int:
        """The minimum number of matching tokens for two sets to be a candidate pair."""
        stddev = math.sqrt(TOKENS * self.threshold * (1 - self.threshold))
        return max(math.floor(TOKENS * self.threshold - TOKEN_SLACK * stddev), 1)

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to meet the recall target if no bucket is deeper than `depth`."""
        fraction, n_positions = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**n_positions * (
                1 - fraction + fraction * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
            if survival_prob < 1
            else 1
        )


def find_candidate_links(sets_df: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return edges (`src`, `dst`) that connect every candidate pair, given rows of `node`, `digest` and `tokens`."""
    sets_df = sets_df.select("node", xxhash64("digest").alias("lot"), "tokens")
    result_dfs = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < (required_runs := search.runs_needed(depth)):
        result_df, metrics = materialize_measured(
            _follow_paths(sets_df, range(completed_runs, required_runs), depth, search),
            depth=F.max("depth"),
        )
        sets_df = (
            result_df.filter(col("depth") > depth).select(*sets_df.columns).distinct()
        )
        result_dfs = [*result_dfs, result_df]
        completed_runs = required_runs
        depth = max(depth, metrics["depth"] or 0)
    edges_df = reduce(DataFrame.union, result_dfs).filter("node != partner")
    return edges_df.selectExpr("node AS src", "partner AS dst").distinct()


def _follow_paths(
    sets_df: DataFrame, runs: range, planned_depth: int, search: ChosenPathSearch
) -> DataFrame:
    """Execute the given search runs and return their combined results."""
    roots_df = sets_df.withColumn(
        "path", explode(array(*(xxhash64(lit(i), lit(search.seed)) for i in runs)))
    )
    # Most sets land in singleton buckets after the first split, so join tokens back only for the rest.
    df = _with_bucket_sizes(
        _split_buckets(roots_df, search).select("node", "path")
    ).join(sets_df.hint("merge"), "node")
    result_dfs = []
    task_dfs = []
    n_task_sets = 0
    is_large = col("count") > TASK_BUCKET
    for depth in count(1):
        df, metrics = materialize_measured(
            df.withColumn("depth", lit(depth)),
            large=count_if(is_large),
            small=count_if(~is_large),
        )
        task_dfs.append(df.filter(~is_large))
        n_task_sets += metrics["small"]
        if not metrics["large"]:
            break
        df = _with_bucket_density(df.filter(is_large), search)
        result_exprs = (
            "node",
            "if(dense, pivot, node)",
            "depth + int(NOT dense)",
            "lot",
            "tokens",
        )
        result_dfs.append(
            df.filter(f"dense OR depth >= {planned_depth}").selectExpr(*result_exprs)
        )
        df = _with_bucket_sizes(_split_buckets(df.filter("NOT dense"), search))

    batches = reduce(DataFrame.unionByName, task_dfs).groupBy(
        pmod("path", lit(n_task_sets // BATCH_SETS + 1))
    )
    task_results_df = batches.applyInArrow(
        lambda rows: _search_buckets(rows, planned_depth, search), _OUTCOME
    )
    return reduce(DataFrame.union, result_dfs, task_results_df)


def _split_buckets(members_df: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Assign each member a child bucket `path` for every token position that its current bucket samples."""

    def hash_path(modulus: int, *salt_cols: str) -> Column:
        return pmod(xxhash64("path", *salt_cols), lit(modulus)).cast("int")

    n_positions = floor(1 / search.threshold + hash_path(2**30) / 2**30)
    sampled_df = members_df.withColumn("draw", explode(sequence(lit(1), n_positions)))
    child_path = xxhash64("path", "draw", get("tokens", hash_path(TOKENS, "draw")))
    return sampled_df.select("node", child_path.alias("path"), "lot", "tokens")


def _with_bucket_sizes(members_df: DataFrame) -> DataFrame:
    """Add each member's bucket size as `count` and drop singleton buckets."""
    sizes_df = members_df.groupBy("path").count().filter("count > 1")
    return _join_buckets(members_df, sizes_df)


def _with_bucket_density(members_df: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Add a random `pivot` per bucket. A bucket is `dense` if its mean overlap with the pivot meets `least_shared`."""
    pivots_df = members_df.groupBy("path").agg(
        expr("min_by((node, tokens), lot) AS pivot")
    )
    n_matches = expr(
        "size(filter(zip_with(tokens, pivot.tokens, (own, other) -> own = other), equal -> equal))"
    )
    density_df = (
        _join_buckets(members_df, pivots_df)
        .groupBy("path", col("pivot.node").alias("pivot"))
        .agg((avg(n_matches) >= search.least_shared).alias("dense"))
    )
    return _join_buckets(members_df, density_df)


def _join_buckets(members_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Join per-bucket rows to their members. Materializing the buckets lets AQE split skewed join partitions."""
    return members_df.join(materialize(buckets_df).hint("merge"), "path")


def _search_buckets(
    rows: pa.Table, planned_depth: int, search: ChosenPathSearch
) -> pa.Table:
    """Search a batch of buckets to completion in memory and return one result row per set."""
    rows = rows.sort_by("lot")
    nodes, first_indices, members = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    tokens = lists_to_matrix(rows["tokens"].take(first_indices))
    paths = rows["path"].to_numpy().view(np.uint64)
    depths = rows["depth"].to_numpy()
    edges = []
    max_depths = np.zeros(len(nodes), np.int64)

    def count_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.count_nonzero(tokens[left] == tokens[right], axis=1)

    while len(members):
        np.maximum.at(max_depths, members, depths)
        order = np.argsort(paths, kind="stable")
        members = members[order]
        paths = paths[order]
        depths = depths[order]
        starts, sizes = find_runs(paths)
        ends = np.repeat(starts + sizes, sizes)
        pivots = np.repeat(members[starts], sizes)
        is_large = np.repeat(sizes > SMALL_BUCKET, sizes)
        is_similar = (
            np.add.reduceat(count_matches(members, pivots), starts)
            >= search.least_shared * sizes
        )
        is_dense = is_large & np.repeat(is_similar, sizes)
        edges.append([members[is_dense], pivots[is_dense]])

        compare_indices = np.flatnonzero(~is_large)
        for offset in range(1, SMALL_BUCKET):
            compare_indices = compare_indices[
                compare_indices + offset < ends[compare_indices]
            ]
            pairs = np.stack(
                [members[compare_indices], members[compare_indices + offset]]
            )
            edges.append(pairs[:, count_matches(*pairs) >= search.least_shared])

        split_indices = np.flatnonzero(is_large & ~is_dense)
        n_positions = (
            1 / search.threshold + mix64(paths[split_indices]) % 2**30 / 2**30
        ).astype(np.int64)
        split_indices = np.repeat(split_indices, n_positions)
        draws = mix64(
            paths[split_indices]
            + concat_ranges(np.ones_like(n_positions), n_positions).astype(np.uint64)
        )
        members = members[split_indices]
        depths = depths[split_indices] + 1
        paths = mix64(draws + tokens[members, draws % TOKENS].astype(np.uint64))

    roots = find_component_roots(len(nodes), *np.concatenate(edges, axis=1))
    rerun = rows.select(["lot", "tokens"]).take(
        pa.array(first_indices, mask=max_depths <= planned_depth)
    )
    return pa.table(
        [nodes, nodes[roots], max_depths, *rerun.columns],
        ["node", "partner", "depth", "lot", "tokens"],
    )
