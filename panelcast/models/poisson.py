"""Log-linear Poisson regression: a count model like the boosted trees, with interpretable weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelcast.models.linear import LinearModel, compute_moments_by_group


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the unscaled ``features`` vector and ``label`` columns that Spark ML estimators expect."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return assembled_df.select("features", col(label_col).cast("double").alias("label"))


def fit_log_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel | None:
    """Fit an unregularized maximum-likelihood model of the log expected count.

    Constant or collinear features get a weight of 0, so Spark can keep using its exact solver.
    Returns None if every count is 0, since the likelihood then has no maximum. ``df`` is read once
    per iteration.
    """
    moments = compute_moments_by_group(df, lit("all"), [*feature_cols, label_col])[
        "all"
    ]
    if not moments.mean(label_col):
        return None
    weights = dict.fromkeys(feature_cols, 0.0)
    independent_cols = moments.independent(feature_cols)
    if not independent_cols:
        return LinearModel(math.log(moments.mean(label_col)), weights)

    estimator = GeneralizedLinearRegression(
        family="poisson", link="log", maxIter=100, tol=1e-7
    )
    model = estimator.fit(assemble_features(df, independent_cols, label_col))
    weights.update(zip(independent_cols, model.coefficients.toArray().tolist()))
    return LinearModel(model.intercept, weights)
