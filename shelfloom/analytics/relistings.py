"""Detection of duplicate products listed under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from shelfloom.functions.text import tokenize_name
from shelfloom.operators.graphs import connected_components
from shelfloom.operators.lineage import materialize
from shelfloom.operators.similarity import find_similar_pairs
from shelfloom.operators.skew import skew_safe_join, repartition_if_small
from shelfloom.schemas import DECIMAL


def group_product_families(products: DataFrame) -> DataFrame:
    """Group products transitively linked by SKU or image, with each family's size and cheapest product.

    Each product gets an edge only to the lowest id with the same value, so the edge count stays linear
    rather than quadratic when many products share a value such as a placeholder image.
    """
    match_keys = products.selectExpr(
        "id", "stack(2, 'sku', sku, 'image', thumbnail_url) AS (kind, value)"
    ).filter("value != ''")
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("id").alias("dst"), count("*").alias("holders")
    )
    edges = skew_safe_join(
        match_keys,
        key_stats.filter("holders > 1"),
        ["kind", "value"],
        "inner",
        salt_by=["id"],
    )
    components = connected_components(
        edges.filter("id != dst").selectExpr("id AS src", "dst")
    )
    members = materialize(components.join(products.select("id", "price"), "id"))
    families = members.groupBy("component").agg(
        F.min("id").alias("family_id"),
        count("*").alias("family_size"),
        min_by("id", struct("price", "id")).alias("cheapest_id"),
    )
    return skew_safe_join(
        members, families, ["component"], "inner", salt_by=["id"]
    ).drop("component", "price")


def match_relisted_products(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all product pairs within a category whose name token similarity is at least `threshold`."""
    tokenized_products = repartition_if_small(
        products.filter("category_id IS NOT NULL").select(
            "id", "category_id", "name", "price"
        )
    ).select(
        "id",
        col("category_id").alias("block"),
        tokenize_name("name").alias("tokens"),
        col("price").alias("payload"),
    )
    return find_similar_pairs(tokenized_products, threshold).selectExpr(
        "a.id AS id_a",
        "b.id AS id_b",
        "block AS category_id",
        "similarity",
        f"CAST(b.payload - a.payload AS {DECIMAL}) AS price_gap",
    )
