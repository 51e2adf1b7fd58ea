"""Estimate a product's typical price and its units sold.

Both models are additive in log space and fitted stagewise: each effect is learned from the residuals of the
previous stages.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx

from shelfloom.functions.text import tokenize_name
from shelfloom.models.evaluation import HOLDOUT_EXPR, Evaluation, evaluate
from shelfloom.operators.lineage import materialize, materialize_measured
from shelfloom.operators.skew import skew_safe_join

# The combined word effects of a name change its price by at most a factor of e^2, about sevenfold.
MAX_WORD_EFFECT = 2

_SALES_FEATURES = (
    "log1p(greatest(review_count, 0))",
    "review_count <=> 0",
    "review_count IS NULL",
    "review_count IS NULL AND coalesce(rating_average, 0) > 0",
    "least(greatest(rating_average, 0), 5)",
    "log1p(greatest(price, 0))",
    "log1p(greatest(original_price, price, 0))",
    "least(greatest(discount_rate, 0), 100)",
)


def estimate_product_price(products: DataFrame) -> Evaluation:
    """Compute each product's `estimated_price` from the mean log price plus category and word effects."""
    examples = _build_examples(
        products,
        "if(price > 0, ln(price), NULL)",
        "price",
        tokenize_name("name").alias("words"),
    )
    category_adjusted = materialize(
        _add_category_effect(
            examples.withColumn("estimate", col("mean")), prior=0.3, clip=4
        )
    )
    words = category_adjusted.selectExpr(
        "id", "label", "estimate", "explode(words) AS word"
    )
    name_effects = (
        skew_safe_join(
            words,
            _compute_smoothed_effects(words, "word", prior=20, clip=1.5),
            ["word"],
            "inner",
            salt_by=["id"],
        )
        .groupBy("id")
        .agg(
            expr(
                f"{_clamp('sum(effect)', -MAX_WORD_EFFECT, MAX_WORD_EFFECT)} AS effect"
            )
        )
    )
    estimates = _apply_effect(
        category_adjusted.drop("words").join(name_effects, "id", "left")
    )
    return _evaluate_estimates(
        "estimate_product_price", estimates, "price", "exp(estimate) AS estimated_price"
    )


def estimate_units_sold(products: DataFrame) -> Evaluation:
    """Compute each product's `estimated_units` from a regression on its reviews and prices plus a category effect."""
    features = expr(
        f"array({', '.join(f'double({feature})' for feature in _SALES_FEATURES)}) AS features"
    )
    examples = _build_examples(
        products,
        "if(quantity_sold >= 0, log1p(quantity_sold), NULL)",
        "quantity_sold",
        features,
    )
    estimates = _add_category_effect(
        examples.withColumn("estimate", _fit_ridge_regression(examples)),
        prior=50,
        clip=1.5,
    )
    return _evaluate_estimates(
        "estimate_units_sold",
        estimates,
        "quantity_sold",
        "expm1(estimate) AS estimated_units",
    )


def _build_examples(
    products: DataFrame, target_expr: str, *input_cols: Column | str
) -> DataFrame:
    """Return the inputs, the evaluation target `truth`, the training `label`, and the labels' mean, median and range.

    The label is null for held-out products, which excludes them from every later training step.
    """
    examples, label_stats = materialize_measured(
        products.select(
            "id",
            "category_id",
            *input_cols,
            expr(HOLDOUT_EXPR),
            expr(target_expr).alias("truth"),
        ).selectExpr("*", "if(held_out, NULL, truth) AS label"),
        mean=expr("double(avg(cast(label AS decimal(15,12))))"),
        baseline=percentile_approx("label", 0.5, accuracy=1_000),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    return examples.withColumns(
        {name: lit(value).cast("double") for name, value in label_stats.items()}
    )


def _fit_ridge_regression(examples: DataFrame) -> Column:
    """Fit a ridge regression on `features` in one pass and return its prediction as a column expression."""
    training = examples.filter("label IS NOT NULL").select(
        "label", array_to_vector(col("features")).alias("features")
    )
    if examples.filter("lowest < highest").isEmpty():
        return col("mean")
    model = LinearRegression(regParam=1e-3, solver="normal").fit(training)
    # Rounding to nine decimals preserves the fit but removes floating-point noise from task completion order.
    terms = (
        f"{weight:.9f}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return expr(" + ".join([*terms, f"{model.intercept:.9f}D"]))


def _compute_smoothed_effects(
    df: DataFrame, key: str, prior: float, clip: float
) -> DataFrame:
    """Return each key's mean residual, shrunk toward 0 with a pseudo-count of `prior`.

    Residuals are clipped so that one mis-scaled value cannot dominate its key's effect. They are summed as
    decimals, which makes the result independent of summation order.
    """
    residual = f"cast({_clamp('label - estimate', -clip, clip)} AS decimal(8,6))"
    return (
        df.filter(f"label IS NOT NULL AND {key} IS NOT NULL")
        .groupBy(key)
        .agg(
            expr(
                f"cast(double(sum({residual})) / (count(*) + {prior}) AS decimal(8,6)) AS effect"
            )
        )
    )


def _add_category_effect(df: DataFrame, prior: float, clip: float) -> DataFrame:
    effects = _compute_smoothed_effects(df, "category_id", prior, clip)
    return _apply_effect(
        skew_safe_join(df, effects, ["category_id"], "left", salt_by=["id"])
    )


def _apply_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )


def _clamp(value: str, low: float | str, high: float | str) -> str:
    return f"least(greatest({value}, {low}), {high})"


def _evaluate_estimates(
    model_name: str, estimates: DataFrame, actual_col: str, output_expr: str
) -> Evaluation:
    """Clamp the estimates to the range of the training labels and evaluate them by absolute error."""
    scored = estimates.withColumn(
        "estimate", expr(_clamp("estimate", "lowest", "highest"))
    ).selectExpr(
        "id",
        actual_col,
        "held_out",
        output_expr,
        "abs(estimate - truth) AS loss",
        "abs(baseline - truth) AS baseline_loss",
    )
    return evaluate(model_name, scored)
