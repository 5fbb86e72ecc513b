"""Convert expected shot counts to threshold probabilities and evaluate them."""

from __future__ import annotations

from itertools import accumulate
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, when

from panelcast.league import LABEL
from panelcast.models.predictor import Predictor
from panelcast.operators.layout import unpivot_cases
from panelcast.plans.evaluation import predict_holdout
from panelcast.plans.training import ROW_ID_COLUMNS, holdout_split

THRESHOLDS = range(1, 6)


def predict_shot_probabilities(dataset: DataFrame, model: Predictor) -> DataFrame:
    """Return the test rows with ``chance_1`` to ``chance_5``, the Poisson P(shots >= n)."""
    rate = col("predicted_shots")
    pmf = (exp(-rate) * rate ** (n - 1) / factorial(n - 1) for n in THRESHOLDS)
    tail_probabilities = (
        when(cdf > 1, 0.0).otherwise(1 - cdf).alias(f"chance_{n}")
        for n, cdf in zip(THRESHOLDS, accumulate(pmf))
    )
    return predict_holdout(dataset, model).select(
        *ROW_ID_COLUMNS, LABEL, rate, *tail_probabilities
    )


def compute_brier_scores(probabilities: DataFrame, dataset: DataFrame) -> DataFrame:
    """Compute the Brier scores of the model and of the training base rate for each threshold.

    ``probabilities`` comes from ``predict_shot_probabilities``. The result is empty if either
    split is empty.
    """

    def outcome_column(threshold: int) -> dict[str, Column]:
        return {"outcome": (col(LABEL) >= threshold).cast("double")}

    outcomes = unpivot_cases("min_shots", {n: outcome_column(n) for n in THRESHOLDS})
    train_df = holdout_split(dataset)[0].select(outcomes)
    base_rates = train_df.groupBy("min_shots").agg(avg("outcome").alias("train_share"))

    cases = {n: {**outcome_column(n), "chance": col(f"chance_{n}")} for n in THRESHOLDS}
    by_threshold = probabilities.select(unpivot_cases("min_shots", cases)).groupBy(
        "min_shots"
    )
    scores = by_threshold.agg(
        count("*").alias("test_rows"),
        avg("outcome").alias("test_share"),
        avg("chance").alias("mean_chance"),
        avg((col("chance") - col("outcome")) ** 2).alias("brier_model"),
    )

    train_rate = col("train_share")
    test_rate = col("test_share")
    brier_base = (
        test_rate * (1 - train_rate) ** 2 + (1 - test_rate) * train_rate**2
    ).alias("brier_base")
    return scores.join(base_rates, "min_shots").select(
        "min_shots",
        "test_rows",
        train_rate,
        test_rate,
        "mean_chance",
        brier_base,
        "brier_model",
    )
