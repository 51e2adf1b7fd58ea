"""Cluster the catalog into commercial segments."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from shelfloom.operators.lineage import materialize

log = logging.getLogger("shelfloom")

# Null and negative inputs count as 0. Prices and counts are long-tailed, so they are log-transformed.
FEATURES = {
    "log_price": "log1p(greatest(price, 0))",
    "discount_rate": "double(greatest(discount_rate, 0))",
    "rating_average": "double(greatest(rating_average, 0))",
    "log_reviews": "log1p(greatest(review_count, 0))",
    "log_units": "log1p(greatest(quantity_sold, 0))",
}


@dataclass(frozen=True)
class Segmentation:
    """Each product's `segment`, and each segment's size and centroid in unstandardized feature units."""

    rows: DataFrame
    centres: DataFrame


def product_segments(
    products: DataFrame, n_segments: int = 8, seed: int = 1
) -> Segmentation:
    """Run k-means on standardized price, discount, rating, review count and units sold."""
    features = products.selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )
    moments = features.selectExpr(
        *(
            f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), NULL) AS {name}"
            for name in FEATURES
        )
    ).first()
    scaled = [
        (col(name) - moments[name][0]) / moments[name][1]
        for name in FEATURES
        if moments[name]
    ]
    if scaled:
        points = features.withColumn("point", array_to_vector(array(*scaled)))
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=100,
            tol=0.01,
            featuresCol="point",
            predictionCol="segment",
        )
        assignments = materialize(kmeans.fit(points).transform(points).drop("point"))
    else:
        assignments = features.withColumn("segment", lit(0))

    means = (avg(name).alias(name) for name in FEATURES)
    centroids = assignments.groupBy("segment").agg(count("*").alias("size"), *means)
    for centroid in centroids.orderBy("segment").take(n_segments):
        log.info("product_segments: %s", centroid.asDict())
    return Segmentation(assignments.select("id", "segment"), centroids)
