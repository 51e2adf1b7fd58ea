"""Traverse a hierarchy with iterative joins, either down from its roots or up from every node.

Each iteration is materialized, so executor loss costs at most one iteration. An iteration is one salted or
tiled join, since any node may be a hot key. While the joined table is small enough to broadcast, each
iteration runs several joins.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr, size, struct

from shelfloom.errors import MaxDepthExceededError
from shelfloom.operators.lineage import (
    materialize,
    materialize_measured,
    release_materialized,
)
from shelfloom.operators.skew import (
    ROWS_PER_SHARD,
    fits_broadcast,
    skew_safe_join,
    get_shuffle_partitions,
    tiled_join,
)

# Number of joins per iteration when the joined table is broadcast.
STEPS_DOWN = 4
STEPS_UP = 3

_IS_OPEN = "is_leaf IS NOT TRUE AND NOT closes_cycle"


def expand_descendants(roots: DataFrame, edges: DataFrame, max_level: int) -> DataFrame:
    """Return one row per path from a root, equivalent to a depth-first traversal without a visited set.

    `roots` must have `id`. `edges` must have `requested_id` (the parent), `pos`, `id` (the child) and
    `is_leaf`. Any other edge columns are passed through.

    Each row is a path's last edge with its `level` (2 for a root's children) and its `visit_order`: the root's
    ID followed by each edge's `pos`, which sorts into pre-order. Leaves are not expanded. Neither is a branch
    that already appears on its path; its row has `closes_cycle` set.
    """
    root_paths = roots.selectExpr("id", "array(id) AS visit_order", "array(id) AS path")
    if fits_broadcast(edges):
        return _expand_frontier(
            root_paths, edges, _expand_levels_broadcast, max_level
        ).drop("path")
    # The traversal only needs branch IDs. Join leaves and pass-through columns once, at the end.
    branch_edges = edges.filter("is_leaf IS NOT TRUE").select(
        "requested_id", "pos", "id", "is_leaf"
    )
    branch_paths = _expand_frontier(
        root_paths,
        branch_edges,
        _expand_levels_broadcast if fits_broadcast(branch_edges) else _expand_one_level,
        max_level,
    )
    parent_paths = root_paths.union(
        branch_paths.filter(_IS_OPEN).select(*root_paths.columns)
    )
    paths, _ = _materialize_paths(_expand_one_level(parent_paths, edges), max_level)
    return paths.drop("path", "unfinished")


def _expand_frontier(
    frontier: DataFrame,
    edges: DataFrame,
    expand: Callable[[DataFrame, DataFrame], DataFrame],
    max_level: int,
) -> DataFrame:
    """Return all paths that extend the frontier along the edges."""
    results = []
    while True:
        paths, num_unfinished = _materialize_paths(expand(frontier, edges), max_level)
        results.append(paths.drop("unfinished"))
        if not num_unfinished:
            return reduce(DataFrame.union, results)
        frontier = paths.filter("unfinished")
        if num_unfinished > ROWS_PER_SHARD and expand is _expand_levels_broadcast:
            frontier = frontier.repartition(
                get_shuffle_partitions(frontier), "visit_order"
            )


def _materialize_paths(paths: DataFrame, max_level: int) -> tuple[DataFrame, int]:
    """Materialize paths with their `level` and enforce `max_level`. Return the paths and the unfinished count."""
    materialized, metrics = materialize_measured(
        paths.withColumn("level", size("visit_order")),
        unfinished=count_if("unfinished"),
        too_deep=expr(f"count_if(level > {max_level} AND NOT closes_cycle)"),
    )
    if metrics["too_deep"]:
        raise MaxDepthExceededError(f"the tree goes on below level {max_level}")
    return materialized, metrics["unfinished"]


def _expand_one_level(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the frontier's children. A tiled join handles parents with both many visits and many children."""
    parents = frontier.selectExpr(
        "id AS requested_id", "visit_order AS parent_order", "path AS parent_path"
    )
    children = tiled_join(
        parents, edges, ["requested_id"], "parent_order", "pos"
    ).selectExpr(
        *edges.columns,
        "concat(parent_order, array(bigint(pos))) AS visit_order",
        "concat(parent_path, array(id)) AS path",
        "is_leaf IS NOT TRUE AND array_contains(parent_path, id) AS closes_cycle",
    )
    return children.selectExpr("*", f"{_IS_OPEN} AS unfinished")


def _expand_levels_broadcast(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the next `STEPS_DOWN` levels, using one broadcast join per level.

    An unfinished row enters a join twice: with its ID to match its children, and with a null key to pass through.
    """
    children = broadcast(
        edges.selectExpr("requested_id AS wanted", "struct(*) AS child")
    )
    paths = frontier.selectExpr(
        "NULL AS edge", "visit_order", "path", "false AS closes_cycle", "id AS wanted"
    )
    for step in range(STEPS_DOWN):
        if step:
            paths = paths.selectExpr(
                "*",
                "explode(if(unfinished, array(NULL, edge.id), array(NULL))) AS wanted",
            )
        closes_cycle = "child.is_leaf IS NOT TRUE AND array_contains(path, child.id)"
        paths = (
            paths.join(children, "wanted", "left")
            .filter("wanted IS NULL OR child IS NOT NULL")
            .selectExpr(
                "coalesce(child, edge) AS edge",
                "if(child IS NULL, visit_order, concat(visit_order, array(bigint(child.pos)))) AS visit_order",
                "if(child IS NULL, path, concat(path, array(child.id))) AS path",
                f"if(child IS NULL, closes_cycle, {closes_cycle}) AS closes_cycle",
                f"child IS NOT NULL AND child.is_leaf IS NOT TRUE AND NOT ({closes_cycle}) AS unfinished",
            )
        )
    return paths.select("edge.*", "visit_order", "path", "closes_cycle", "unfinished")


def find_chain_ends(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each node's `chain_end` as in `build_ancestor_chains`, using linear space regardless of cycle length.

    Uses pointer jumping: each iteration doubles the distance to the ancestor a node points to. The unresolved
    node nearest a chain end always reaches it, so once an iteration resolves no nodes, the rest lead into a cycle.
    """
    pointers = nodes.selectExpr(
        key,
        f"{parent_key} AS next_node",
        f"if({parent_key} IS NULL, 'root', NULL) AS chain_end",
    )
    previous_unresolved = None
    while True:
        previous = pointers
        ancestors = pointers.selectExpr(
            f"{key} AS next_node", "struct(next_node, chain_end) AS above"
        )
        pointers, metrics = materialize_measured(
            skew_safe_join(
                pointers, ancestors, ["next_node"], "left", salt_by=[key]
            ).selectExpr(
                key,
                "above.next_node",
                "coalesce(chain_end, if(above IS NULL, 'orphan', above.chain_end)) AS chain_end",
            ),
            open=expr("count_if(chain_end IS NULL)"),
        )
        release_materialized(previous)
        if metrics["open"] in (0, previous_unresolved):
            return pointers.selectExpr(key, "coalesce(chain_end, 'cycle') AS chain_end")
        previous_unresolved = metrics["open"]


def build_acyclic_ancestor_chains(
    nodes: DataFrame, key: str, parent_key: str, label: str | None = None
) -> DataFrame:
    """Like `build_ancestor_chains`, but leave `chain` and `labels` null for cycles to avoid quadratic space."""
    cyclic_nodes = find_chain_ends(nodes, key, parent_key).filter("chain_end = 'cycle'")
    acyclic_nodes = materialize(
        nodes.select(key, parent_key, *([label] if label else [])).join(
            cyclic_nodes, key, "left_anti"
        )
    )
    return build_ancestor_chains(acyclic_nodes, key, parent_key, label).unionByName(
        cyclic_nodes, allowMissingColumns=True
    )


def build_ancestor_chains(
    nodes: DataFrame, key: str, parent_key: str, label: str | None = None
) -> DataFrame:
    """Build each node's `chain`: the node followed by its distinct ancestors, nearest first, with no depth limit.

    `chain_end` is root (a null parent), orphan (a parent missing from `nodes`) or cycle. Except for cycles,
    `labels` holds the `label` column of each node in the chain; it is empty if `label` is not given.

    Each step appends the next ancestor's partial chain, so the number of iterations is logarithmic in
    the depth.
    """
    chains = nodes.selectExpr(
        key,
        f"array({key}) AS chain",
        f"cast(array({label or ''}) AS array<string>) AS labels",
        f"{parent_key} AS next_node",
        f"if({parent_key} IS NULL, 'root', NULL) AS chain_end",
    )
    while True:
        ancestors = chains.select(
            col(key).alias("next_node"), struct(*chains.columns[1:]).alias("above")
        )
        previous = chains
        can_broadcast = fits_broadcast(ancestors)
        for _ in range(STEPS_UP if can_broadcast else 1):
            chains = _extend_chains(chains, ancestors, key, can_broadcast)
        chains, metrics = materialize_measured(
            chains, open=expr("count_if(chain_end IS NULL)")
        )
        release_materialized(previous)
        if not metrics["open"]:
            return chains.drop("next_node")


def _extend_chains(
    chains: DataFrame, ancestors: DataFrame, key: str, small: bool
) -> DataFrame:
    """Append the next ancestor's partial chain to each unresolved chain. Resolved chains get a null `next_node`."""
    keyed_chains = chains.withColumn(
        "next_node", expr("if(chain_end IS NULL, next_node, NULL)")
    )
    if small:
        joined = keyed_chains.join(broadcast(ancestors), "next_node", "left")
    else:
        joined = skew_safe_join(
            keyed_chains, ancestors, ["next_node"], "left", salt_by=[key]
        )
    return joined.selectExpr(
        key,
        "if(above IS NULL, chain, array_union(chain, above.chain)) AS chain",
        "if(above IS NULL, labels, concat(labels, above.labels)) AS labels",
        "above.next_node AS next_node",
        """CASE
            WHEN chain_end IS NOT NULL THEN chain_end
            WHEN above IS NULL THEN 'orphan'
            WHEN arrays_overlap(chain, above.chain) THEN 'cycle'
            ELSE above.chain_end END AS chain_end""",
    )
