"""Evaluate a model on held-out products."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfloom.operators.lineage import materialize_measured

log = logging.getLogger("shelfloom")

# A deterministic 20% holdout: these products are scored like the rest but excluded from training.
HOLDOUT_EXPR = "id % 5 = 0 AS held_out"


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions for every product, with its mean holdout loss and that of a constant baseline.

    The errors are None if no held-out product has a known target, or if there was no training data.
    """

    rows: DataFrame
    tested: int
    error: float | None
    baseline_error: float | None


def evaluate(model_name: str, scored: DataFrame) -> Evaluation:
    """Materialize the scored products and average `loss` and `baseline_loss` over the holdout set, ignoring nulls."""
    predictions, metrics = materialize_measured(
        scored,
        tested=expr("count(if(held_out, loss, NULL))"),
        error=expr("avg(if(held_out, loss, NULL))"),
        baseline_error=expr("avg(if(held_out, baseline_loss, NULL))"),
    )
    result = Evaluation(predictions.drop("loss", "baseline_loss"), **metrics)
    log.info(
        "%s: error %s, baseline %s, on %d held out",
        model_name,
        result.error,
        result.baseline_error,
        result.tested,
    )
    return result
