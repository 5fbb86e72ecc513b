"""Tests for the boosted model's Spark ML stage, versioning and prediction explanations."""

from __future__ import annotations

import math
from itertools import count, permutations

import numpy as np
import pandas as pd
import pytest
from panelcast.jobs.training import train_and_compare
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import BoostingParams, train
from panelcast.operators.medians import compute_lower_medians
from panelcast.plans.explaining import explain_requests
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

FEATURE_COLUMNS = ("a", "b", "c", "d")
PARAMS = BoostingParams(n_trees=6, max_depth=4, learning_rate=0.5)
SCORING_ROWS = [
    (1, 0.9, 0.1, 0.7, 0.2),
    (2, None, 0.8, 0.1, None),
    (3, 0.9, 0.1, 0.7, 0.2),
]

SCORE_WITH_SAVED_PIPELINE = """
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.getOrCreate()
PipelineModel.load("pipeline").transform(spark.read.parquet("asked")).write.parquet("scored")
"""


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((1500, 4)), columns=FEATURE_COLUMNS)
    pdf["y"] = rng.poisson(np.exp(2 * pdf.a * pdf.b + pdf.c - pdf.d))
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def fitted(rows) -> BoostedModel:
    return train(rows, FEATURE_COLUMNS, "y", PARAMS).model


@pytest.fixture(scope="module")
def asked(spark):
    return create_local_dataframe(
        spark, SCORING_ROWS, "request_id bigint, a double, b double, c double, d double"
    )


def test_attributions_match_brute_force_shapley_values(rows, fitted, asked, as_if_huge):
    baseline = (
        rows.toPandas()[list(FEATURE_COLUMNS)]
        .quantile(0.5, interpolation="lower")
        .to_dict()
    )
    expected = []
    for request_id, *values in SCORING_ROWS:
        instance = dict(zip(FEATURE_COLUMNS, values))
        shapley_values = dict.fromkeys(FEATURE_COLUMNS, 0.0)
        for permutation in permutations(FEATURE_COLUMNS):
            perturbed = dict(baseline)
            for name in permutation:
                previous_prediction, perturbed[name] = (
                    fitted.expected_at(perturbed),
                    instance[name],
                )
                shapley_values[name] += (
                    math.log(fitted.expected_at(perturbed) / previous_prediction) / 24
                )
        predictions = fitted.expected_at(baseline), fitted.expected_at(instance)
        expected += [
            (
                request_id,
                col,
                instance[col],
                baseline[col],
                shapley_values[col],
                *predictions,
            )
            for col in FEATURE_COLUMNS
        ]
    assert_same_rows(explain_requests(asked, rows, fitted), expected)


def test_explanations_are_empty_without_model_or_training_data(rows, fitted, asked):
    for train_df, model in ((rows, None), (rows.limit(0), fitted)):
        explanations_df = explain_requests(asked, train_df, model)
        assert (
            explanations_df.isEmpty()
            and explanations_df.columns[-1] == "expected_shots"
        )


@pytest.mark.parametrize("n_rows", [1, 2, 200_001])
def test_medians_are_exact(spark, n_rows):
    df = spark.range(n_rows, numPartitions=7).selectExpr(
        "sin(id) AS distinct",
        "double(id % 2) AS halves",
        "if(id % 3 = 1, null, exp(id % 701)) AS skewed",
        "double(null) AS missing",
    )
    expected = (
        df.drop("missing").toArrow().to_pandas().quantile(0.5, interpolation="lower")
    )
    assert compute_lower_medians(df, df.columns) == {**expected, "missing": None}
