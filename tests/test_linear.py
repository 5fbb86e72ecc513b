"""Test moment-based least squares and Poisson regression against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, expr, lit, sqrt

from panelcast.models.linear import compute_moments_by_group
from panelcast.models.poisson import fit_log_linear


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    rng = np.random.default_rng(42)
    pdf = pd.DataFrame(rng.random((2000, 3)), columns=["a", "b", "noise"])
    return pdf.assign(
        exact=1 + 2 * pdf.a - 3 * pdf.b,
        count=rng.poisson(np.exp(0.5 + pdf.a - pdf.b)),
        constant=0.1,
        mix=pdf.a + 2 * pdf.b,
        part=np.arange(2000) % 3,
    )


@pytest.fixture(scope="module")
def parts(spark, data):
    return compute_moments_by_group(
        spark.createDataFrame(data), "part", list(data.columns)
    )


def test_fit_recovers_true_weights_from_merged_moments(parts):
    model = (parts[0] + parts[1]).fit(["a", "b", "noise"], "exact")
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [1, 2, -3, 0], abs=1e-9
    )


def test_rmse_from_moments_matches_row_level_rmse(spark, data, parts):
    model = parts[0].fit(["a", "b"], "count")
    rmse_expr = sqrt(avg((model.prediction() - col("count")) ** 2))
    expected_rmse = (
        spark.createDataFrame(data).where("part = 2").agg(rmse_expr).first()[0]
    )
    assert parts[2].rmse(model, "count") == pytest.approx(expected_rmse, rel=1e-12)


def test_collinear_features_do_not_change_fit(parts):
    feature_cols = ["constant", "a", "b", "mix"]
    collinear_model = parts[0].fit(feature_cols, "count")
    base_model = parts[0].fit(["a", "b"], "count")
    assert parts[1].rmse(collinear_model, "count") == pytest.approx(
        parts[1].rmse(base_model, "count"), rel=1e-9
    )
    assert parts[0].independent(feature_cols) == ["a", "b"]


def test_correlation_matches_pandas_and_is_none_for_constant_column(data, parts):
    merged_moments = parts[0] + parts[1] + parts[2]
    assert merged_moments.correlation("a", "mix") == pytest.approx(
        data.a.corr(data.mix), rel=1e-12
    )
    assert merged_moments.correlation("a", "constant") is None


def test_fit_and_rmse_return_none_for_empty_group(parts):
    assert parts["absent"].fit(["a"], "count") is None
    assert parts["absent"].rmse(parts[0].fit(["a"], "count"), "count") is None


def test_poisson_regression_converges_with_collinear_features(spark, data):
    feature_cols = ["constant", "a", "b", "mix"]
    model = fit_log_linear(spark.createDataFrame(data), feature_cols, "count")
    predicted = np.exp(model.intercept + data[feature_cols] @ pd.Series(model.weights))
    assert np.abs(data[feature_cols].T @ (data["count"] - predicted)).max() < 1e-6


def test_poisson_regression_returns_none_when_all_counts_are_zero(spark, data):
    assert (
        fit_log_linear(spark.createDataFrame(data.assign(count=0)), ["a"], "count")
        is None
    )


def test_extreme_outliers_do_not_reduce_fit_rank(spark, data):
    outlier_pdf = data.assign(c=data.a + 0.3 * data.noise, y=data.a + data.noise)
    outlier_pdf.loc[:4, ["a", "c"]] += 2e6
    moments = compute_moments_by_group(
        spark.createDataFrame(outlier_pdf), lit("all"), ["a", "c", "y"]
    )["all"]
    model = moments.fit(["a", "c"], "y")

    design_matrix = np.column_stack(
        [np.ones(len(outlier_pdf)), outlier_pdf.a, outlier_pdf.c]
    )
    (expected_rss,) = np.linalg.lstsq(design_matrix, outlier_pdf.y)[1]
    actual_rss = (
        (design_matrix @ [model.intercept, *model.weights.values()] - outlier_pdf.y)
        ** 2
    ).sum()
    assert actual_rss == pytest.approx(expected_rss, rel=1e-3)


def test_large_offset_does_not_change_weights_or_rmse(spark, data, parts):
    shifted_df = spark.createDataFrame(
        data.assign(a=data.a + 1e9, count=data["count"] - 1e9)
    )
    shifted_moments = compute_moments_by_group(shifted_df, "part", ["a", "b", "count"])
    shifted_model, base_model = (
        (m[0] + m[1]).fit(["a", "b"], "count") for m in (shifted_moments, parts)
    )
    assert shifted_model.weights == pytest.approx(base_model.weights, rel=1e-6)
    assert shifted_moments[2].rmse(shifted_model, "count") == pytest.approx(
        parts[2].rmse(base_model, "count"), rel=1e-6
    )


def test_fit_error_names_non_finite_features(spark, data):
    non_finite_pdf = data.assign(b=data.b.mask(data.index == 3, np.inf))
    moments = compute_moments_by_group(
        spark.createDataFrame(non_finite_pdf), lit("all"), ["a", "b", "count"]
    )["all"]
    with pytest.raises(ValueError, match="not finite: b$"):
        moments.fit(["a", "b"], "count")
    assert (
        moments.correlation("a", "b") is None
        and moments.fit(["a"], "count") is not None
    )


def test_moments_of_wide_table_avoid_pairwise_aggregates(spark, monkeypatch, capsys):
    pdf = pd.DataFrame(np.random.default_rng(0).random((200, 12))).add_prefix("input ")
    df = spark.createDataFrame(pdf)
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df), "collect", lambda self: self.explain() or original_collect(self)
    )
    moments = compute_moments_by_group(df, lit("all"), list(pdf.columns))["all"]

    assert moments.scatter == pytest.approx(
        len(pdf) * pdf.cov(ddof=0).to_numpy(), abs=1e-12
    )
    plan = capsys.readouterr().out
    assert (
        "Physical Plan" in plan
        and "covar_pop" not in plan
        and "HashAggregate" not in plan
    )


@pytest.mark.parametrize(
    "key",
    ["nullif(part, 0)", "if(part = 0, null, named_struct('inner', nullif(part, 1)))"],
)
def test_moments_merge_across_batches_and_partitions_for_null_and_struct_keys(
    spark, data, configure, key
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    shifted_pdf = data.assign(a=data.a + 1e9)
    columns = ["part", "a", "count"]
    df = spark.createDataFrame(shifted_pdf).repartition(3)
    moments_by_group = compute_moments_by_group(df, expr(key), columns)

    assert len(moments_by_group) == 3 and moments_by_group[None].mean("part") == 0
    for moments in moments_by_group.values():
        group_pdf = shifted_pdf[shifted_pdf.part == moments.mean("part")][columns]
        unshifted_pdf = group_pdf - [0, 1e9, 0]
        assert moments.n_rows == len(group_pdf)
        assert moments.means - [0, 1e9, 0] == pytest.approx(
            unshifted_pdf.mean().to_numpy(), abs=1e-7
        )
        assert moments.scatter == pytest.approx(
            len(group_pdf) * unshifted_pdf.cov(ddof=0).to_numpy(), abs=1e-9
        )
        assert np.array_equal(
            [moments.lowest, moments.highest], [group_pdf.min(), group_pdf.max()]
        )
    assert compute_moments_by_group(df.where("part < 0"), expr(key), columns) == {}
