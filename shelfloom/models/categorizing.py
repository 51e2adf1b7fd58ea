"""Predict a product's category from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct

from shelfloom.functions.text import tokenize_name
from shelfloom.models.evaluation import HOLDOUT_EXPR, Evaluation, evaluate
from shelfloom.operators.lineage import materialize
from shelfloom.operators.picking import last_per_key
from shelfloom.operators.skew import skew_safe_join

# How well a term predicts a category: its smoothed precision, weighted by its recall. Integer weights make
# the vote totals independent of summation order.
_RULE_WEIGHT_EXPR = "bigint(1e9 * pow(together / (with_term + 0.5D), 2) * sqrt(together / (in_category + 1))) AS weight"

# Each word is paired with at most this many following words, which keeps the term count linear in the name's length.
MAX_PAIR_DISTANCE = 12
_TERMS_EXPR = f"""explode(concat(words, flatten(transform(words, (word, place) -> transform(
    slice(words, place + 2, {MAX_PAIR_DISTANCE}), other -> concat(least(word, other), ' ', greatest(word, other))
))))) AS term"""


def predict_product_category(products: DataFrame) -> Evaluation:
    """Assign every product a `predicted_category_id` by a weighted vote of the terms in its name.

    A term is a word or a word pair; pairs distinguish "men shoes" from both "men shirts" and "women shoes". Each
    term has a single rule, for the category it predicts best. This keeps scoring linear in the term count, whereas
    a weight per term and category would fan every common word out to every category. A name with no known
    term falls back to the most frequent category.
    """
    tokenized = materialize(
        products.select(
            "id",
            "category_id",
            expr(HOLDOUT_EXPR),
            tokenize_name("name").alias("words"),
        )
    )
    training = tokenized.filter("NOT held_out AND category_id IS NOT NULL")
    category_counts = training.groupBy("category_id").agg(
        count("*").alias("in_category")
    )
    majority_category = category_counts.agg(
        max_by("category_id", struct("in_category", "category_id"))
    ).first()[0]

    terms = tokenized.selectExpr("id", _TERMS_EXPR)
    votes = (
        skew_safe_join(
            terms,
            _fit_term_rules(training, category_counts),
            ["term"],
            "inner",
            salt_by=["id"],
        )
        .repartition("id")
        .groupBy("id", col("category_id").alias("choice"))
        .agg(F.sum("weight").alias("votes"))
    )
    scored = (
        tokenized.join(last_per_key(votes, ["id"], ["votes", "choice"]), "id", "left")
        .withColumn("baseline", lit(majority_category).cast("bigint"))
        .selectExpr(
            "id",
            "category_id",
            "held_out",
            "coalesce(choice, baseline) AS predicted_category_id",
            "int(coalesce(choice, baseline) != category_id) AS loss",
            "int(baseline != category_id) AS baseline_loss",
        )
    )
    return evaluate("predict_product_category", scored)


def _fit_term_rules(training: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Return each term's best `category_id` and vote `weight`. Word pairs seen once in a category are dropped as noise."""
    terms = training.selectExpr("category_id", _TERMS_EXPR)
    cooccurrences = materialize(
        terms.groupBy("term", "category_id").agg(count("*").alias("together"))
    )
    term_counts = cooccurrences.groupBy("term").agg(
        F.sum("together").alias("with_term")
    )
    candidates = cooccurrences.filter("together > 1 OR NOT contains(term, ' ')")
    rule_stats = skew_safe_join(
        candidates, term_counts, ["term"], "inner", salt_by=["category_id"]
    )
    rule_stats = skew_safe_join(
        rule_stats, category_counts, ["category_id"], "inner", salt_by=["term"]
    )
    weighted_rules = rule_stats.selectExpr("term", "category_id", _RULE_WEIGHT_EXPR)
    return materialize(
        last_per_key(weighted_rules, ["term"], ["weight", "category_id"])
    )
