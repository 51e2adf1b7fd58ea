from collections import Counter
from itertools import combinations

from shelfloom.llm.linking import with_tiles
from tests.brute_force.values import group_by
from tests.comparing import collect_rows


def test_each_pair_is_compared_in_one_tile_unless_both_nodes_are_core(spark):
    nodes_df = spark.range(60).selectExpr(
        "id AS node",
        "1 AS key",
        "id < 40 AS in_core",
        "3 AS blocks",
        "4 AS core_blocks",
    )
    tiles = group_by(
        collect_rows(
            with_tiles(nodes_df, "key").select("node", "side", "tile.*").orderBy("node")
        ),
        "low",
        "high",
    )
    pair_counts = Counter(
        (left["node"], right["node"])
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if left["side"] == -right["side"]
    )
    assert pair_counts == {
        pair: 1 for pair in combinations(range(60), 2) if pair[1] >= 40
    }


def test_core_only_group_produces_no_tiles(spark):
    nodes_df = spark.range(60).selectExpr(
        "id AS node", "1 AS key", "true AS in_core", "0 AS blocks", "4 AS core_blocks"
    )
    assert with_tiles(nodes_df, "key").isEmpty()
