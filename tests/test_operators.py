"""Test the operators against plain Spark or Python reference implementations on skewed and worst-case inputs."""

import random
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, zeroifnull

from shelfloom.analytics.hierarchy import products_with_categories
from shelfloom.errors import MaxDepthExceededError
from shelfloom.operators import graphs, lineage, similarity, trees
from shelfloom.operators.lineage import (
    materialize,
    materialize_measured,
    release_scratch,
    new_scratch_path,
)
from shelfloom.operators.ordered import (
    SLICE_COLUMN,
    SlicedWindow,
    max_preceding,
    add_window_measures,
    sum_preceding,
    total,
)
from shelfloom.operators.similarity import find_similar_pairs
from shelfloom.operators.skew import (
    estimate_size_bytes,
    fits_broadcast,
    skew_safe_join,
    split_hot_keys,
    tiled_join,
)
from shelfloom.session import run_concurrently
from tests.brute_force.categories import find_reachable_nodes
from tests.brute_force.values import group_by
from tests.comparing import (
    assert_same_rows,
    collect_rows,
    settings,
    collect_sorted_values,
)


@pytest.fixture
def skewed(spark):
    """A 3,000-row DataFrame in which half the rows have key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 101 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 50), 0) AS value"
    )


@pytest.fixture
def passes(monkeypatch):
    """A list that records one entry per iteration of a tree or graph algorithm."""
    calls = []

    def materialize_spy(df, **measures):
        calls.append(None)
        return materialize_measured(df, **measures)

    for module in (trees, graphs):
        monkeypatch.setattr(module, "materialize_measured", materialize_spy)
    return calls


def get_max_partition_fraction(df, partition_col):
    sizes = collect_sorted_values(df.groupBy(partition_col).count(), "count")
    return max(sizes) / sum(sizes)


def collect_components(df):
    return sorted(
        sorted(row["id"] for row in rows)
        for rows in group_by(collect_rows(df), "component").values()
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "step")
    second_path = new_scratch_path(spark, "step")
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert first_path != second_path


def test_release_scratch_deletes_only_current_process_files(spark, monkeypatch):
    other_process_df = materialize(spark.range(3))
    monkeypatch.setattr(lineage, "_OWN_FOLDER_NAME", "shelfloom-second-process")
    scratch_path = Path(new_scratch_path(spark, "step"))
    spark.range(3).write.parquet(str(scratch_path))
    release_scratch(spark)
    assert not scratch_path.parent.exists()
    assert other_process_df.count() == 3


def test_scope_exit_and_release_delete_only_their_own_scratch_tables(spark, tmp_path):
    def files_exist(*dfs):
        return [Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs]

    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    stored_df, _ = lineage.write_measured(spark.range(3), str(tmp_path / "stored"))
    with lineage.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(retained_df))
        assert files_exist(scoped_df) == [True]
    for df in (released_df, stored_df, retained_df.select("id")):
        lineage.release_materialized(df)
    assert files_exist(retained_df, stored_df, released_df, scoped_df) == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("nesting", ["{}", "array(named_struct('inner', map(1, {})))"])
def test_large_highly_compressed_table_is_not_broadcast(spark, nesting):
    breadcrumb_expr = nesting.format("repeat('Home > Toys > ', 1000)")
    lookup_df = materialize(
        spark.range(20_000).selectExpr("id AS key", f"{breadcrumb_expr} AS breadcrumb")
    )
    assert estimate_size_bytes(lookup_df) < 2_000_000
    assert fits_broadcast(lookup_df.select("key")) and not fits_broadcast(lookup_df)
    joined_df = skew_safe_join(
        spark.range(10**9).selectExpr("id", "id AS key"),
        lookup_df,
        ["key"],
        "left",
        ["id"],
    )
    assert (
        "SortMergeJoin [key"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    def test_tiled_join_matches_plain_join(self, spark, skewed):
        lookup_df = spark.range(150).selectExpr(
            "if(id < 30, 7, nullif(id div 2, 20)) AS key", "id AS label"
        )
        expected_df = skewed.join(lookup_df, "key")
        actual_df = tiled_join(skewed, lookup_df, ["key"], "id", "label")
        assert_same_rows(
            collect_rows(actual_df), collect_rows(expected_df), expected_df.columns
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, spark, skewed, how):
        lookup_df = spark.range(120).selectExpr(
            "nullif(id div 2, 0) AS key", "id AS label"
        )
        expected_df = skewed.join(lookup_df, "key", how)
        assert_same_rows(
            collect_rows(skew_safe_join(skewed, lookup_df, ["key"], how, ["id"])),
            collect_rows(expected_df),
            expected_df.columns,
        )

    def test_salted_join_distributes_hot_and_null_keys_across_partitions(
        self, spark, skewed
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
            joined_df = skew_safe_join(
                skewed,
                skewed.groupBy("key").agg(F.max("value").alias("top")),
                ["key"],
                "left",
                ["id"],
            )
            partition_ids_df = joined_df.select(
                "top", spark_partition_id().alias("task")
            )
            assert (
                max(map(len, group_by(collect_rows(partition_ids_df), "task").values()))
                < 500
            )

    def test_split_isolates_all_rows_with_hot_or_null_keys(self, skewed):
        hot_df, other_df = split_hot_keys(skewed, ["key"])
        hot_keys = set(collect_sorted_values(hot_df, "key"))
        other_keys = set(collect_sorted_values(other_df, "key"))
        assert {7, None} <= hot_keys and hot_keys.isdisjoint(other_keys)
        assert len(other_keys) > 90
        assert_same_rows(
            collect_rows(hot_df.union(other_df)), collect_rows(skewed), skewed.columns
        )

    def test_window_measures_match_native_window_functions(self, skewed):
        value_col = col("value")
        window = Window.partitionBy("key").orderBy(desc("id"))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        expected_df = skewed.withColumns(
            {
                "so_far": zeroifnull(F.sum(value_col).over(preceding_window)),
                "record": F.max(value_col).over(preceding_window),
                "overall": F.sum(value_col).over(Window.partitionBy("key")),
            }
        )
        measures = dict(
            so_far=sum_preceding(value_col),
            record=max_preceding(value_col),
            overall=total(value_col),
        )
        actual_df = add_window_measures(skewed, ["key"], [desc("id")], **measures)
        assert_same_rows(
            collect_rows(actual_df), collect_rows(expected_df), expected_df.columns
        )

    def test_window_slices_are_balanced(self, skewed):
        assert (
            get_max_partition_fraction(
                SlicedWindow(["key"], ["id"]).cut(skewed), SLICE_COLUMN
            )
            < 0.3
        )


class TestTrees:
    @pytest.fixture(params=["10MB", "-1"])
    def walk(self, request, spark):
        """A function that traverses from root 0 to at most level 5, with and without broadcast joins."""
        schema = "requested_id bigint, pos int, id bigint, is_leaf boolean"
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
            yield lambda edges: trees.expand_descendants(
                spark.range(1), materialize(spark.createDataFrame(edges, schema)), 5
            )

    def test_non_leaf_at_max_depth_can_close_cycle(self, walk):
        descendants_df = walk([(node, 0, (node + 1) % 5, False) for node in range(5)])
        expected = [(2, False), (3, False), (4, False), (5, False), (6, True)]
        assert (
            collect_sorted_values(descendants_df, "level", "closes_cycle") == expected
        )

    def test_leaf_beyond_max_depth_raises(self, walk):
        with pytest.raises(MaxDepthExceededError):
            walk([(node, 0, node + 1, node == 4) for node in range(5)])

    def test_frequently_visited_high_fanout_parent_is_distributed_across_tasks(
        self, spark
    ):
        edges_df = spark.range(2_500).selectExpr(
            "if(id < 500, id, -1) AS requested_id",
            "int(id) AS pos",
            "if(id < 500, -1, id) AS id",
            "id >= 500 AS is_leaf",
        )
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16",
            },
        ):
            leaves_df = trees.expand_descendants(
                spark.range(500), materialize(edges_df), 5
            ).filter("is_leaf")
        written_df = spark.read.parquet(*leaves_df.inputFiles())
        assert leaves_df.count() == 1_000_000
        assert (
            get_max_partition_fraction(
                written_df.select(col("_metadata.file_name").alias("task")), "task"
            )
            < 0.25
        )

    def test_finds_chain_ends_without_building_chains(self, spark):
        parent_expr = "CASE id WHEN 0 THEN NULL WHEN 100 THEN 149 WHEN 160 THEN -9 WHEN 199 THEN id ELSE id - 1 END"
        chain_ends_df = trees.find_chain_ends(
            spark.range(200).selectExpr("id", f"{parent_expr} AS parent"),
            "id",
            "parent",
        )
        expected = ["root"] * 100 + ["cycle"] * 60 + ["orphan"] * 39 + ["cycle"]
        assert collect_sorted_values(chain_ends_df, "id", "chain_end") == list(
            enumerate(expected)
        )

    def test_detects_large_cycle_in_few_iterations(self, spark, passes):
        nodes_df = spark.range(100_000)
        categories_df = nodes_df.selectExpr(
            "id AS category_id", "(id + 1) % 100000 AS parent_id", "string(id) AS name"
        )
        products_df = nodes_df.selectExpr(
            "id",
            "'Thing' AS name",
            "1 AS price",
            "1 AS quantity_sold",
            "id AS category_id",
        )
        state_counts_df = (
            products_with_categories(products_df, categories_df)
            .groupBy("category_state", "breadcrumb")
            .count()
        )
        assert collect_sorted_values(state_counts_df, *state_counts_df.columns) == [
            ("cycle", None, 100_000)
        ]
        assert len(passes) <= 3

    def test_resolves_long_chains_and_cycles_in_few_iterations(self, spark, passes):
        parent_expr = "CASE id WHEN 0 THEN NULL WHEN 1000 THEN 1499 WHEN 1600 THEN -9 ELSE id - 1 END AS parent"
        chains_df = trees.build_ancestor_chains(
            spark.range(1700).selectExpr("id", parent_expr), "id", "parent"
        )
        expected = (
            [(node, node + 1, "root") for node in range(1000)]
            + [(node, max(500, node - 999), "cycle") for node in range(1000, 1600)]
            + [(node, node - 1599, "orphan") for node in range(1600, 1700)]
        )
        assert (
            collect_sorted_values(
                chains_df.withColumn("length", F.size("chain")),
                "id",
                "length",
                "chain_end",
            )
            == expected
        )
        assert len(passes) <= 5


class TestGraphs:
    def test_long_chain_converges_to_one_component_in_few_iterations(
        self, spark, passes
    ):
        edges_df = spark.createDataFrame(
            [*pairwise(range(3000)), (-1, -2), (-2, -1)], "src bigint, dst bigint"
        )
        assert collect_components(graphs.connected_components(edges_df)) == [
            [-2, -1],
            list(range(3000)),
        ]
        assert len(passes) <= 25

    def test_finds_long_cycle_between_acyclic_paths_in_few_iterations(
        self, spark, passes
    ):
        edges_df = spark.createDataFrame(
            [*pairwise(range(900)), (599, 300)], "src bigint, dst bigint"
        )
        assert collect_components(graphs.find_cyclic_components(edges_df)) == [
            list(range(300, 600))
        ]
        assert len(passes) <= 30

    @pytest.mark.parametrize("seed", [1, 2])
    def test_cyclic_components_match_brute_force_on_random_graphs(self, spark, seed):
        rng = random.Random(seed)
        successors = {
            node: {node + rng.randint(-3, 5) for _ in range(rng.randint(0, 3))}
            for node in range(150)
        }
        reachable = {
            node: find_reachable_nodes(successors, node) for node in successors
        }
        components = {
            tuple(
                sorted(
                    other
                    for other in reachable[node]
                    if node in reachable.get(other, ())
                )
            )
            for node in reachable
        }
        edges_df = spark.createDataFrame(
            [(src, dst) for src in successors for dst in successors[src]],
            "src bigint, dst bigint",
        )
        assert collect_components(graphs.find_cyclic_components(edges_df)) == sorted(
            list(component) for component in components if component
        )


@pytest.mark.parametrize(
    "tokens",
    [
        "array('phone', 'case', 'for', 'model', string(id))",
        "array_distinct(transform(sequence(1, 85), place -> string(pmod(hash(id, place), 3000))))",
    ],
)
def test_similarity_join_prunes_most_pairs_that_share_a_token(
    spark, monkeypatch, tokens
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    input_df = spark.range(2000).selectExpr(
        "id", "1 AS block", f"{tokens} AS tokens", "0 AS payload"
    )
    assert find_similar_pairs(input_df, 0.8).isEmpty()
    (candidates_df,) = (
        df for df in materialized_dfs if df.columns == ["set_a", "set_b"]
    )
    assert candidates_df.count() < 2000


def test_hot_signature_pairs_are_complete_and_distributed_across_tasks(
    spark, monkeypatch
):
    max_partition_fractions = []

    def tiled_join_spy(*args):
        joined_df = tiled_join(*args)
        max_partition_fractions.append(
            get_max_partition_fraction(
                joined_df.select(spark_partition_id().alias("task")), "task"
            )
        )
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", tiled_join_spy)
    tokens_expr = "array_append(split('soft slim clear phone case for the model', ' '), string(id)) AS tokens"
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs_df = find_similar_pairs(
            spark.range(2_000).selectExpr(
                "id", "1 AS block", tokens_expr, "0 AS payload"
            ),
            0.8,
        )
        assert pairs_df.count() == 2_000 * 1_999 // 2
    assert max(max_partition_fractions) < 0.25


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_similarity_join_matches_brute_force_across_set_sizes(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{number}" for number in range(90)]
    token_sets = []
    for size in [*range(19), 20, 27, 30, 31, 32, 33, 38, 62, 65, 70]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(10):
            num_dropped, num_added = (rng.randint(0, 1 + size // 6) for _ in range(2))
            token_sets.append(
                {
                    *rng.sample(base_tokens, max(size - num_dropped, 0)),
                    *rng.sample(vocabulary, num_added),
                }
            )
    rows = [(index, 1, list(tokens), 0) for index, tokens in enumerate(token_sets)]
    schema = "id bigint, block int, tokens array<string>, payload int"
    pairs_df = find_similar_pairs(spark.createDataFrame(rows, schema), threshold)
    scored_pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if a & b
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert (
        collect_sorted_values(
            pairs_df.selectExpr("a.id AS a", "b.id AS b", "similarity"),
            "a",
            "b",
            "similarity",
        )
        == expected
    )
