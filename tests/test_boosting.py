"""Test Poisson gradient boosting on synthetic counts with a known feature interaction."""

from __future__ import annotations

import gc
import math
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelcast.models import training_set
from panelcast.models.binning import compute_bin_edges
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import BoostingParams, train, train_grid
from panelcast.models.training_set import TrainingSet
from panelcast.models.trees import MAX_DEPTH, apply_trees
from panelcast.sources.storage import Location
from panelcast.sources.tables import create_local_dataframe

FEATURE_COLUMNS = ("a", "b", "noise")
PARAMS = BoostingParams(n_trees=25, learning_rate=0.4, max_depth=3)


def make_synthetic_data(n_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.integers(-10, 10, (n_rows, 3)) / 2, columns=FEATURE_COLUMNS)
    pdf["truth"] = np.where((pdf.a >= 0) & (pdf.b >= 0), 6.0, 1.0)
    return pdf.assign(y=rng.poisson(pdf.truth))


def predict(spark, model: BoostedModel, pdf: pd.DataFrame) -> np.ndarray:
    return np.array(spark.createDataFrame(pdf).select(model.prediction()).collect())[
        :, 0
    ]


@pytest.fixture(scope="module")
def data() -> pd.DataFrame:
    return make_synthetic_data(4000, seed=1)


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(data)


@pytest.fixture(scope="module")
def model(rows) -> BoostedModel:
    return train(rows, FEATURE_COLUMNS, "y", PARAMS).model


def reference_boosting(pdf: pd.DataFrame, params: BoostingParams) -> np.ndarray:
    """Run exact greedy boosting on unbinned rows, trying every feature value as a threshold."""
    x = pdf[list(FEATURE_COLUMNS)].to_numpy()
    y = pdf.y.to_numpy()
    predictions = np.full(len(y), y.mean())

    def compute_residual_and_step(mask: np.ndarray) -> tuple[float, float]:
        residual = (y - predictions)[mask].sum()
        return residual, residual / (
            predictions[mask].sum() * math.exp(params.max_step) + params.l2_penalty
        )

    def grow_leaves(mask: np.ndarray, depth: int) -> list[np.ndarray]:
        candidates = [[mask]]
        for column in x.T if depth else ():
            for threshold in np.unique(column[mask])[:-1]:
                candidates.append(
                    [mask & (column <= threshold), mask & (column > threshold)]
                )
        best_split = max(
            candidates,
            key=lambda split: sum(
                math.prod(compute_residual_and_step(child)) for child in split
            ),
        )
        if len(best_split) == 1:
            return best_split
        return [leaf for child in best_split for leaf in grow_leaves(child, depth - 1)]

    for _ in range(params.n_trees):
        for leaf in grow_leaves(np.full(len(y), True), params.max_depth):
            step = np.clip(
                compute_residual_and_step(leaf)[1], -params.max_step, params.max_step
            )
            predictions[leaf] *= math.exp(params.learning_rate * step)
    return predictions


def test_matches_exact_greedy_boosting_without_overlap(spark, data, rows):
    params = replace(PARAMS, n_trees=4, overlap=False)
    fitted = train(rows, FEATURE_COLUMNS, "y", params).model
    assert predict(spark, fitted, data) == pytest.approx(
        reference_boosting(data, params), rel=1e-6
    )


def test_overlapping_trees_match_greedy_accuracy(spark, rows, model):
    holdout = make_synthetic_data(2000, seed=2)
    greedy_model = train(
        rows, FEATURE_COLUMNS, "y", replace(PARAMS, overlap=False)
    ).model

    def rmse(predictions) -> float:
        return math.sqrt(np.mean((holdout.y - predictions) ** 2))

    model_rmse = rmse(predict(spark, model, holdout))
    assert model_rmse < 1.03 * rmse(holdout.truth) < rmse(model.mean)
    assert model_rmse < 1.01 * rmse(predict(spark, greedy_model, holdout))


def test_training_loss_never_increases(spark, data, rows, model):
    curve = model.losses_by_size(rows, "y").orderBy("n_trees").toPandas()
    assert list(curve.n_trees) == list(range(PARAMS.n_trees + 1))
    assert curve.deviance.is_monotonic_decreasing

    y_pred, y = predict(spark, model, data), data.y
    deviance = 2 * (y * np.log(np.where(y > 0, y, 1) / y_pred) - y + y_pred)
    assert curve.deviance.iloc[-1] == pytest.approx(deviance.mean())
    assert curve.rmse.iloc[0] == pytest.approx(y.std(ddof=0))


def test_model_is_independent_of_row_order_and_partitioning(spark, data, model):
    shuffled_df = spark.createDataFrame(
        data.sample(frac=1, random_state=0)
    ).repartition(5)
    retrained, shallow_model = train_grid(
        shuffled_df, FEATURE_COLUMNS, "y", [PARAMS, replace(PARAMS, max_depth=1)]
    )
    assert retrained.to_json() == model.to_json()
    assert {len(factors) for _, factors in shallow_model.trees} == {2}


def test_cache_eviction_does_not_change_model(spark, rows, monkeypatch):
    params = replace(PARAMS, n_trees=90, max_depth=1)
    baseline = train(rows, FEATURE_COLUMNS, "y", params).model
    original_histograms = TrainingSet.histograms

    def histograms_with_eviction(data, trees, growing):
        if len(trees) in (30, 85):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_histograms(data, trees, growing)

    monkeypatch.setattr(TrainingSet, "histograms", histograms_with_eviction)
    assert (
        train(rows, FEATURE_COLUMNS, "y", params).model.to_json() == baseline.to_json()
    )


def test_multilevel_reduce_over_many_tasks_gives_same_model(rows, model, monkeypatch):
    monkeypatch.setattr(training_set, "_MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(training_set, "_HISTOGRAMS_PER_REDUCER", 3)
    distributed_model = train(rows, FEATURE_COLUMNS, "y", PARAMS, stop_after=3).model
    assert (
        distributed_model.to_json() == replace(model, trees=model.trees[:3]).to_json()
    )


def test_driver_collects_only_splits_regardless_of_task_count(rows, monkeypatch):
    monkeypatch.setattr(training_set, "_MAX_ROWS_PER_TASK", 1000)
    original_collect, result_sizes = RDD.collect, []

    def collect_spy(rdd):
        result = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    train(rows, FEATURE_COLUMNS, "y", PARAMS, stop_after=2)
    assert 0 < max(result_sizes) < 2000


def test_scoring_matches_training_predictions_at_max_depth(spark, data, rows):
    deep_model = train(
        rows, FEATURE_COLUMNS, "y", replace(PARAMS, n_trees=2, max_depth=MAX_DEPTH)
    ).model
    bin_indices = np.array(
        [
            np.searchsorted(edges, data[name])
            for edges, name in zip(deep_model.edges, FEATURE_COLUMNS)
        ]
    )
    *_, expected = apply_trees((bin_indices, None, deep_model.mean), deep_model.trees)
    assert predict(spark, deep_model, data) == pytest.approx(expected, rel=1e-12)


def test_resuming_from_checkpoint_gives_same_model(spark, rows, model, tmp_path):
    checkpoint = Location(spark, str(tmp_path))
    partial_run = train(rows, FEATURE_COLUMNS, "y", PARAMS, checkpoint, stop_after=10)
    other_data_run = train(
        rows.where("y > 0"), FEATURE_COLUMNS, "y", PARAMS, checkpoint, stop_after=11
    )
    resumed_run = train(rows, FEATURE_COLUMNS, "y", PARAMS, checkpoint)

    assert (
        partial_run.trees_fitted,
        other_data_run.trees_fitted,
        resumed_run.trees_fitted,
    ) == (10, 11, 15)
    assert resumed_run.model.to_json() == model.to_json()


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, data, model, tmp_path
):
    model_path = str(tmp_path / "model")
    replace(model, trees=()).save(spark, model_path)
    model.save(spark, model_path)
    loaded = BoostedModel.load(spark, model_path)
    assert (predict(spark, loaded, data) == predict(spark, model, data)).all()


def test_scores_missing_and_extreme_feature_values(spark, model):
    edge_cases = [
        (None, None, None),
        (math.nan,) * 3,
        (math.inf, 1e300, 4.5),
        (4.5, 4.5, 4.5),
    ]
    df = create_local_dataframe(spark, edge_cases, "a double, b double, noise double")
    null_pred, nan_pred, out_of_range_pred, max_value_pred = (
        row[0] for row in df.select(model.prediction()).collect()
    )
    assert 0.5 < null_pred == nan_pred < 7
    assert out_of_range_pred == max_value_pred


def test_missing_value_follows_majority_branch(spark):
    pdf = pd.DataFrame({"a": [0.0] * 10 + [1.0] * 90, "y": [1] * 10 + [3] * 90})
    stump = train(
        spark.createDataFrame(pdf), ["a"], "y", replace(PARAMS, n_trees=1)
    ).model
    low, high, missing = predict(spark, stump, pd.DataFrame({"a": [0.0, 1.0, None]}))
    assert low < high == missing


def test_constant_features_and_zero_counts_give_positive_prediction(spark):
    pdf = pd.DataFrame({"a": [2.0] * 5, "y": 0})
    constant_model = train(
        spark.createDataFrame(pdf), ["a"], "y", replace(PARAMS, n_trees=2)
    ).model
    assert 0 < predict(spark, constant_model, pdf)[0] < 1e-6


@pytest.mark.parametrize("column, value", [("y", -1), ("a", None), ("a", math.nan)])
def test_rejects_invalid_training_rows(rows, column, value):
    invalid_df = rows.withColumn(
        column, when(col("b") > 4, value).otherwise(col(column))
    )
    with pytest.raises(ValueError, match="finite inputs"):
        train(invalid_df, FEATURE_COLUMNS, "y", PARAMS)


def test_bins_are_balanced_and_rare_values_get_separate_bins(spark):
    df = spark.range(-5000, 5000).select(
        F.pow("id", 3).alias("spread"), (col("id") == 0).cast("int").alias("rare")
    )
    spread_edges, rare_edges = compute_bin_edges(df, ["spread", "rare"], max_bins=10)
    bin_counts = np.bincount(
        np.searchsorted(spread_edges, np.arange(-5000.0, 5000.0) ** 3)
    )
    assert len(bin_counts) == 10 and np.ptp(bin_counts) <= 4
    assert rare_edges == [0.5]


def test_rows_are_shuffled_in_batches_and_counted_once(data, rows, model, monkeypatch):
    monkeypatch.setattr(training_set, "_MAX_ROWS_PER_TASK", 1000)
    original_repartition = type(rows).repartition
    shuffled_counts = []

    def repartition_spy(df, *args):
        shuffled_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(rows), "repartition", repartition_spy)
    with TrainingSet(rows, len(data), "y", model) as dataset:
        (histograms,) = dataset.histograms((), [np.empty((0, 3), int)]).collect()
    for name, edges, label_sums in zip(FEATURE_COLUMNS, model.edges, histograms[0, 0]):
        assert np.array_equal(
            label_sums, np.bincount(np.searchsorted(edges, data[name]), data.y)
        )
    assert 0 < max(shuffled_counts) < len(data) / 10


def test_blocks_are_cached_deserialized_with_bounded_size(spark):
    feature_names = tuple(f"x{i}" for i in range(24))
    wide_df = spark.range(150_000).select(
        *(lit(1).alias(name) for name in (*feature_names, "y"))
    )
    initial_model = BoostedModel(feature_names, [[0.5]] * len(feature_names), mean=1.0)
    with TrainingSet(
        wide_df, training_set._MIN_ROWS_PER_TASK, "y", initial_model
    ) as single_task_dataset:
        block_sizes = single_task_dataset._blocks.map(
            lambda b: (len(b[1]), len(pickle.dumps(b)))
        ).collect()
        assert single_task_dataset._blocks.getStorageLevel().deserialized
    n_rows, n_bytes = zip(*block_sizes)
    assert sum(n_rows) == 150_000 and max(n_bytes) < 4 << 20


def test_worker_gc_skips_library_objects_between_passes(data, rows, model):
    with TrainingSet(rows, len(data), "y", model) as dataset:
        for _ in range(2):
            gc_object_counts = dataset.next_levels(
                (), [np.empty((0, 3), int)], lambda _: len(gc.get_objects())
            )
    assert gc_object_counts[0] < 25_000
