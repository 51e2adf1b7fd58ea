"""Connected and strongly connected components, in space linear in the number of edges.

Both propagate labels until convergence, with no iteration limit. Nodes are bigint ids. Internally, each is
replaced by its xxhash64, which is a bijection on 64-bit values and gives an ordering independent of the graph.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, xxhash64

from shelfloom.operators.lineage import (
    materialize,
    materialize_measured,
    release_materialized,
)
from shelfloom.operators.skew import skew_safe_join

# Trimming is only an optimization. Edges that remain after this many passes are resolved by label propagation.
TRIM_PASSES = 16


def connected_components(links: DataFrame, salted: bool = True) -> DataFrame:
    """Return every node `id` in the undirected edges (`src`, `dst`) with an opaque `component` label.

    Each node takes the minimum label of its neighbours and its parent (the node its label points to), and
    propagates it to that parent (as in FastSV; Zhang, Azad and Hu, 2020). Whole subgraphs thus merge at once,
    and a path of length n converges in about log(n) iterations.

    If `salted` is false, skewed labels are left to AQE, which avoids counting them in every iteration.
    """
    bidirectional = materialize(links).selectExpr(
        "stack(2, src, dst, dst, src) AS (id, other)"
    )
    edges = bidirectional.selectExpr(
        "xxhash64(id) AS src", "xxhash64(other) AS dst", "bigint(NULL) AS old_label"
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        pairs = edges.union(labels.select("node", "label", "label"))
        lookup = labels.selectExpr("node AS dst", "label")
        joined = (
            skew_safe_join(pairs, lookup, ["dst"], "inner", ["src"])
            if salted
            else pairs.join(lookup.hint("merge"), "dst")
        )
        return (
            joined.groupBy("src")
            .agg(F.min("label").alias("best"), F.min("old_label").alias("named"))
            .selectExpr(
                "stack(2, src, best, named, named, best, NULL) AS (node, label, old_label)"
            )
            .groupBy("node")
            .agg(
                expr("min(label) AS label"),
                expr("min(label) < min(old_label) AS changed"),
            )
        )

    initial_labels = edges.groupBy(col("src").alias("node")).agg(
        expr("min(least(src, dst)) AS label")
    )
    labels = _iterate_until_converged(materialize(initial_labels), update_labels)
    node_ids = bidirectional.groupBy(xxhash64("id").alias("node")).agg(
        F.min("id").alias("id")
    )
    return node_ids.join(labels, "node").selectExpr("id", "label AS component")


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return every node `id` on a cycle of the directed edges (`src`, `dst`), with an opaque `component` label
    that identifies its strongly connected component.

    After trimming, every node is labelled with its minimum descendant (`ahead`) and minimum ancestor (`behind`).
    If the two are equal, that node identifies the component. An edge whose endpoints have different labels is on
    no cycle and is dropped, which splits the rest into ever smaller subgraphs that are processed in parallel.
    """
    remaining = edges.selectExpr(
        "src AS id", "xxhash64(src) AS src", "xxhash64(dst) AS dst"
    ).distinct()
    remaining, metrics = materialize_measured(remaining, open=F.count("*"))
    components = [remaining.selectExpr("id", "src AS component").filter("false")]
    while (
        metrics["open"]
        and (trimmed := _trim_acyclic_edges(remaining, metrics["open"])) is not None
    ):
        labelled, metrics = materialize_measured(
            _filter_edges_with_matching_labels(trimmed),
            open=expr("count_if(ahead != behind)"),
        )
        components.append(
            labelled.filter("ahead = behind").selectExpr("id", "ahead AS component")
        )
        remaining = labelled.filter("ahead != behind").select("id", "src", "dst")
    return reduce(DataFrame.union, components).distinct()


def _trim_acyclic_edges(edges: DataFrame, count: int) -> DataFrame | None:
    """Remove edges that can only come from a source or only lead to a sink. Return None if no edges remain.

    Each edge tracks a node `before` and a node `after` it that any cycle through it must visit. On non-branching
    paths these pointers double their distance each pass (pointer jumping), so even deep trees are trimmed quickly.
    """

    def get_next_pointers(endpoint: str, pointer: str) -> DataFrame:
        next_pointer = expr(
            f"if(min({pointer}) = max({pointer}), min({pointer}), {endpoint}) AS next_{pointer}"
        )
        return (
            edges.groupBy(endpoint)
            .agg(next_pointer)
            .withColumnRenamed(endpoint, pointer)
        )

    edges = edges.selectExpr("*", "src AS before", "dst AS after")
    for _ in range(TRIM_PASSES):
        remaining = skew_safe_join(
            edges,
            get_next_pointers("dst", "before"),
            ["before"],
            "inner",
            salt_by=["src", "dst"],
        )
        remaining = skew_safe_join(
            remaining,
            get_next_pointers("src", "after"),
            ["after"],
            "inner",
            salt_by=["src", "dst"],
        )
        edges, metrics = materialize_measured(
            remaining.selectExpr(
                "id", "src", "dst", "next_before AS before", "next_after AS after"
            ),
            count=F.count("*"),
        )
        if not metrics["count"]:
            return None
        if metrics["count"] == count:
            break
        count = metrics["count"]
    return edges.select("id", "src", "dst")


def _filter_edges_with_matching_labels(edges: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints have the same minimum descendant (`ahead`) and minimum ancestor (`behind`)."""
    labels = (
        _propagate_min_labels(edges)
        .groupBy("node")
        .agg(
            expr("min(if(forward, label, NULL)) AS ahead"),
            expr("min(if(forward, NULL, label)) AS behind"),
        )
    )
    labelled = skew_safe_join(
        edges,
        labels.withColumnRenamed("node", "src"),
        ["src"],
        "inner",
        salt_by=["dst"],
    )
    return skew_safe_join(
        labelled,
        labels.withColumnRenamed("node", "dst"),
        ["dst", "ahead", "behind"],
        "left_semi",
        ["src"],
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return the minimum node reachable from each `node` as its `label`, in both the `forward` and reverse directions.

    A node takes labels from its successors, from the node its label points to, and from a jump pointer (`scout`)
    whose distance doubles each iteration. A simple path or cycle of length n thus takes about log(n)
    iterations, and no graph takes more than its diameter.
    """
    bidirectional = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)",
        "'arc' AS via",
    )

    def update_labels(labels: DataFrame) -> DataFrame:
        shortcuts = labels.selectExpr(
            "forward", "node", "stack(2, label, 'label', scout, 'scout')"
        )
        lookup = labels.selectExpr("forward", "node AS dst", "label", "scout")
        return (
            skew_safe_join(
                bidirectional.union(shortcuts),
                lookup,
                ["forward", "dst"],
                "inner",
                salt_by=["src"],
            )
            .groupBy("forward", col("src").alias("node"))
            .agg(
                expr("min(label) AS label"),
                expr("min(scout) FILTER (WHERE via = 'scout') AS scout"),
                expr("min(label) < min(dst) FILTER (WHERE via = 'label') AS changed"),
            )
        )

    initial_labels = (
        bidirectional.selectExpr(
            "forward", "stack(2, src, dst, dst, NULL) AS (node, successor)"
        )
        .groupBy("forward", "node")
        .agg(
            expr("least(node, min(successor)) AS label"),
            expr("coalesce(min(successor), node) AS scout"),
        )
    )
    return _iterate_until_converged(initial_labels, update_labels)


def _iterate_until_converged(
    labels: DataFrame, update_labels: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `update_labels` until no row has `changed`, materializing each iteration."""
    while True:
        prev_labels = labels
        labels, metrics = materialize_measured(
            update_labels(prev_labels), changed=count_if("changed")
        )
        release_materialized(prev_labels)
        if not metrics["changed"]:
            return labels
