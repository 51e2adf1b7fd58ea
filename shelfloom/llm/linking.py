"""Tiled pairwise comparison and clustering, shared by the two near-duplicate searches.

Exact duplicates are first collapsed into one *item* with a numeric `node` id. Matching pairs (links) are never
emitted as rows. Instead, each tile reports a link count and a component root per item, so a group of
near-duplicates produces a few rows per item rather than one row per pair.

Both distance metrics satisfy the triangle inequality, so items within half the distance threshold of a pivot
(its *core*) all match each other and need no comparison. A tight cluster of any size therefore takes linear time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, zeroifnull

from shelfloom.operators.graphs import connected_components
from shelfloom.operators.lineage import materialize
from shelfloom.operators.skew import skew_safe_join

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"

# Added to the core similarity threshold to guard against floating-point error.
CORE_MARGIN = 1e-9


def with_tiles(df: DataFrame, group_col: str) -> DataFrame:
    """Replicate each row to every `tile` it belongs to within its group.

    Each group is hash-partitioned by `node` into `blocks` blocks, or `core_blocks` for `in_core` rows. A tile
    is a pair of blocks that are not both core blocks, so every other pair of items is compared in exactly one
    tile. `side` is -1 or 1 for the tile's two blocks, and 0 when a block is paired with itself.
    """
    exploded_df = df.selectExpr(
        "*",
        "if(in_core, blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), blocks)) AS own",
        "explode(if(blocks > 0, sequence(0, blocks - 1 + if(in_core, 0, core_blocks)), NULL)) AS other",
    )
    tile_expr = f"struct({group_col}, least(own, other) AS low, greatest(own, other) AS high) AS tile"
    return exploded_df.selectExpr(
        *df.columns, tile_expr, "int(signum(own - other)) AS side"
    )


def summarize_core_links(members_df: DataFrame) -> DataFrame:
    """Summarize within-core links as LINK_SUMMARY_SCHEMA, given `node`, `copies` and a nullable `core` pivot."""
    members_df = members_df.filter("core IS NOT NULL").select("node", "copies", "core")
    totals_df = members_df.groupBy("core").agg(F.sum("copies").alias("total"))
    joined_df = skew_safe_join(
        members_df, totals_df, ["core"], "inner", salt_by=["node"]
    ).filter("total > copies")
    return joined_df.selectExpr("node", "core AS root", "total - copies AS links")


@dataclass(frozen=True)
class Tile:
    """The rows of one tile, with the row indices of its `left` and `right` sides."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Tile":
        side = rows["side"].to_numpy()
        return cls(rows, np.flatnonzero(side <= 0), np.flatnonzero(side >= 0))

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct row index pairs selected by a left-by-right mask."""
        left_idx, right_idx = np.nonzero(
            mask if self.rows["side"][0].as_py() else np.triu(mask, 1)
        )
        return self.left[left_idx], self.right[right_idx]

    def summarize(self, src: np.ndarray, dst: np.ndarray) -> pa.Table:
        """Summarize links between rows as LINK_SUMMARY_SCHEMA, weighting each by the linked item's `copies`."""
        nodes = self.rows["node"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = find_component_roots(len(nodes), src, dst)
        linked = links > 0
        return pa.table(
            {
                "node": nodes[linked],
                "root": nodes[roots[linked]],
                "links": links[linked].astype(np.int64),
            }
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given the edges `src` to `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def with_connected_components(
    df: DataFrame, items_df: DataFrame, summaries_df: DataFrame, id_col: str
) -> DataFrame:
    """Add each row's link count (`n_links`) and the minimum `id_col` in its connected component (`leader`).

    Rows join to items on `digest`, which is null for rows that cannot match anything. `items_df` also has
    a `node`, a `copies` count and each item's minimum `id_col`.
    """
    summaries_df = materialize(summaries_df)
    edges_df = (
        summaries_df.selectExpr("node AS src", "root AS dst")
        .filter("src != dst")
        .distinct()
    )
    components_df = connected_components(edges_df, salted=False)
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = link_counts_df.join(
        components_df.withColumnRenamed("id", "node"), "node"
    )
    clustered_df = materialize(
        items_df.join(linked_df, "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            f"{id_col} AS least",
            "copies - 1 + zeroifnull(links) AS n_links",
            "named_struct('component', component, 'alone', if(component IS NULL, node, NULL)) AS class",
        )
    )
    leaders_df = clustered_df.groupBy("class").agg(F.min("least").alias("leader"))
    lookup_df = skew_safe_join(
        clustered_df, leaders_df, ["class"], "inner", salt_by=["digest"]
    ).select("digest", "n_links", "leader")
    return skew_safe_join(
        df, materialize(lookup_df), ["digest"], "left", salt_by=[id_col]
    ).withColumns(
        {"n_links": zeroifnull("n_links"), "leader": coalesce("leader", id_col)}
    )
