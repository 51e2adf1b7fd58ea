"""Tests for sketch error bounds and model accuracy on held-out products."""

import math
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfloom.models.categorizing import predict_product_category
from shelfloom.models.estimating import estimate_product_price, estimate_units_sold
from shelfloom.models.segmenting import product_segments
from shelfloom.queries import captures, products
from shelfloom.sources.inputs import read_table
from tests.brute_force.products import group_priced_by_category
from tests.brute_force.values import key_by, group_by, words
from tests.builders import stored_product
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample_products(spark, sample_shop):
    return read_table(spark, sample_shop.data_dir, "products")


def test_approx_distinct_counts_are_within_five_percent(spark, shop):
    sightings = [row for row in shop.flattened if row["id"] is not None]
    columns = {"category": "listing_category_id", "run": "run_no"}
    scopes = {
        (scope, key): rows
        for scope, name in columns.items()
        for key, rows in group_by(sightings, name).items()
    }
    scopes["all", 0] = sightings
    estimates = collect_rows(captures.approx_distinct_products(spark, shop.data_dir))
    assert sorted(map(key_by("scope", "scope_id"), estimates)) == sorted(scopes)
    for estimate in estimates:
        rows = scopes[estimate["scope"], estimate["scope_id"]]
        exact_count = len(group_by(rows, "id"))
        assert estimate["sighting_count"] == len(rows)
        assert abs(estimate["product_estimate"] - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, shop
):
    priced_by_category = group_priced_by_category(shop)
    quantiles = group_by(
        collect_rows(products.approx_price_quantiles(spark, shop.data_dir)),
        "category_id",
    )
    assert quantiles.keys() == priced_by_category.keys()
    for category_id, rows in quantiles.items():
        rows.sort(key=key_by("percentile"))
        prices = list(map(key_by("price"), priced_by_category[category_id]))
        assert [row["percentile"] for row in rows] == [5, 25, 50, 75, 95]
        assert rows == sorted(rows, key=key_by("price"))
        for row in rows:
            min_rank, max_rank = (
                Fraction(row["percentile"] + tolerance, 100) * len(prices)
                for tolerance in (-1, 1)
            )
            assert row["product_count"] == len(prices)
            assert (
                row["price"]
                in prices[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )


def test_facet_words_match_words_meeting_frequency_threshold(spark, shop):
    counts = Counter(
        word for product in shop.products.values() for word in words(product["name"])
    )
    frequent = [
        (word, count)
        for word, count in counts.items()
        if count >= 0.0045 * len(shop.products)
    ]
    assert collect_sorted_values(
        products.approx_facet_words(spark, shop.data_dir), "word", "product_estimate"
    ) == sorted(frequent)


def test_category_predictions_beat_majority_class_baseline(sample_products):
    result = predict_product_category(sample_products)
    labelled = group_by(
        [row for row in collect_rows(result.rows) if row["category_id"] is not None],
        "held_out",
    )
    majority_class = statistics.mode(map(key_by("category_id"), labelled[False]))
    error = statistics.mean(
        row["predicted_category_id"] != row["category_id"] for row in labelled[True]
    )
    baseline = statistics.mean(
        majority_class != row["category_id"] for row in labelled[True]
    )
    assert (result.tested, result.error, result.baseline_error) == pytest.approx(
        (len(labelled[True]), error, baseline)
    )
    assert error <= 0.25 * baseline


def test_classifier_distinguishes_categories_defined_by_word_pairs(spark):
    noise_sql = ", ".join(
        f"concat('style', pmod(hash(id, {position}), 300))" for position in range(3)
    )
    labels_df = spark.range(6_000).selectExpr(
        "id", "bigint(pmod(hash(id), 100)) AS category_id"
    )
    name_sql = f"concat_ws(' ', concat('who', category_id div 10), {noise_sql}, concat('what', category_id % 10)) AS name"
    result = predict_product_category(labels_df.selectExpr("*", name_sql))
    assert result.error <= 0.05 * result.baseline_error


@pytest.mark.parametrize(
    ("model", "truth", "estimate", "offset", "allowed_share"),
    [
        (estimate_product_price, "price", "estimated_price", 0, 0.55),
        (estimate_units_sold, "quantity_sold", "estimated_units", 1, 0.45),
    ],
)
def test_estimates_beat_median_baseline(
    sample_products, model, truth, estimate, offset, allowed_share
):
    result = model(sample_products)
    labelled = [
        row
        for row in collect_rows(result.rows)
        if row[truth] is not None and row[truth] + offset > 0
    ]
    held_out = [row for row in labelled if row["held_out"]]
    median = statistics.median(
        math.log(row[truth] + offset) for row in labelled if not row["held_out"]
    )
    error = statistics.mean(
        abs(math.log(row[estimate] + offset) - math.log(row[truth] + offset))
        for row in held_out
    )
    baseline = statistics.mean(
        abs(median - math.log(row[truth] + offset)) for row in held_out
    )
    assert (result.tested, result.error, result.baseline_error) == pytest.approx(
        (len(held_out), error, baseline), 1e-2
    )
    assert error <= allowed_share * baseline


@pytest.mark.parametrize(
    ("model", "truth", "estimate"),
    [
        (predict_product_category, "category_id", "predicted_category_id"),
        (estimate_product_price, "price", "estimated_price"),
        (estimate_units_sold, "quantity_sold", "estimated_units"),
    ],
)
class TestEveryModel:
    def test_held_out_labels_do_not_leak_into_predictions(
        self, sample_products, model, truth, estimate
    ):
        altered_df = sample_products.withColumn(
            truth, expr(f"if(id % 5 = 0, 424242, {truth})")
        )
        assert_same_rows(
            collect_rows(model(altered_df).rows),
            collect_rows(model(sample_products).rows),
            ["id", estimate],
        )

    def test_empty_training_set_predicts_nulls(self, table, model, truth, estimate):
        result = model(
            table("products", stored_product(5, quantity_sold=3), stored_product(-10))
        )
        assert collect_sorted_values(result.rows, "id", "held_out", estimate) == [
            (-10, True, None),
            (5, True, None),
        ]
        assert (result.tested, result.error) == (0, None)

    def test_single_training_label_is_predicted_for_all_rows(
        self, table, model, truth, estimate
    ):
        example = stored_product(1, quantity_sold=3)
        result = model(
            table(
                "products",
                example,
                stored_product(5, price=0, name="", category_id=None),
            )
        )
        assert collect_sorted_values(result.rows, estimate) == pytest.approx(
            [float(example[truth])] * 2
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_edge_case_predictions_are_bounded_by_training_labels(
        self, spark, odd_shop, model, truth, estimate
    ):
        rows = collect_rows(
            model(read_table(spark, odd_shop.data_dir, "products")).rows
        )
        training_labels = [
            row[truth] for row in rows if not row["held_out"] and row[truth] is not None
        ]
        assert sorted(map(key_by("id"), rows)) == sorted(odd_shop.products)
        if truth == "category_id":
            rows_with_names = [
                row | {"name": odd_shop.products[row["id"]]["name"]} for row in rows
            ]
            assert {row[estimate] for row in rows} <= set(training_labels)
            assert len(group_by(rows_with_names, "name")) == len(
                group_by(rows_with_names, "name", estimate)
            )
        else:
            assert all(
                0 <= row[estimate] <= 1.001 * float(max(training_labels))
                for row in rows
            )


def standardize_features(rows):
    feature_columns = (
        "price",
        "discount_rate",
        "rating_average",
        "review_count",
        "quantity_sold",
    )
    features = np.array(
        [[max(float(row[name] or 0), 0) for name in feature_columns] for row in rows]
    )
    features[:, [0, 3, 4]] = np.log1p(features[:, [0, 3, 4]])
    return (features - features.mean(axis=0)) / features.std(axis=0)


def test_segmentation_converges_to_compact_clusters(sample_shop, sample_products):
    result = product_segments(sample_products)
    assignments = collect_sorted_values(result.rows, "id", "segment")
    assert [product_id for product_id, _ in assignments] == sorted(sample_shop.products)
    points = standardize_features(
        sample_shop.products[product_id] for product_id, _ in assignments
    )
    segments = np.array([segment for _, segment in assignments])
    distances = np.stack(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(8)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert distances[np.arange(len(points)), segments].sum() <= 0.4 * (points**2).sum()
    assert collect_sorted_values(result.centres, "segment", "size") == sorted(
        Counter(segments.tolist()).items()
    )


@pytest.mark.parametrize("prices", [[], [5], [5, 5, 5], [5, 900, 5, 900]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(table, prices):
    result = product_segments(
        table("products", *(stored_product(*pair) for pair in enumerate(prices)))
    )
    segments = [
        segment for _, segment in collect_sorted_values(result.rows, "id", "segment")
    ]
    assert (
        len(set(zip(prices, segments, strict=True)))
        == len(set(prices))
        == len(set(segments))
    )
