"""Test the full-size boosted model's queries for held-out accuracy and cross-query consistency."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.league import MODEL_INPUTS
from panelcast.queries import features_sql, feeds_sql, models, serving, serving_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def comparison(spark, medium_data):
    return models.train_and_compare(spark, medium_data).first()


@pytest.fixture(scope="module")
def run(spark, medium_data, comparison):
    """Return a runner for query functions or SQL strings, after the model has been saved."""

    def run_query(query) -> pd.DataFrame:
        if isinstance(query, str):
            return run_sql(query, medium_data).to_pandas()
        return query(spark, medium_data).toArrow().to_pandas()

    return run_query


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.nanmean((actual - predicted) ** 2)))


def test_loss_curve_spans_mean_baseline_to_full_model(run, comparison):
    curve = run(models.boosting_curve).set_index("n_trees").sort_index()
    assert list(curve.index) == list(range(301))
    assert curve.train_deviance.is_monotonic_decreasing
    assert curve.test_rmse[0] == pytest.approx(comparison.rmse_mean)
    assert curve.test_rmse[300] == pytest.approx(comparison.rmse_boosted)


def test_resumed_training_matches_single_run(run, comparison):
    runs = run(models.boosting_resume).set_index("n_trees")
    assert runs.rounds_fitted.to_dict() == {150: 150, 300: 150}
    assert runs.test_rmse[300] == pytest.approx(comparison.rmse_boosted, rel=1e-12)
    assert runs.test_rmse[150] < 1.03 * comparison.rmse_linear


def test_all_grid_search_candidates_beat_mean_baseline(run):
    rows = run(features_sql.TRAINING_ROWS)
    search_results = run(models.boosting_parameter_search)
    train, validation = (
        rows[rows.season_x == season] for season in ("20232024", "20242025")
    )
    train_x, validation_x = (
        split[list(MODEL_INPUTS)].assign(one=1.0) for split in (train, validation)
    )
    linear_predictions = validation_x @ np.linalg.lstsq(train_x, train.shots)[0]

    assert list(search_results.sort_values("rmse").place) == [1, 2, 3, 4]
    assert set(zip(search_results.fit_rows, search_results.validation_rows)) == {
        (len(train), len(validation))
    }
    assert search_results.rmse.max() < rmse(validation.shots, train.shots.mean())
    assert search_results.rmse.min() < 1.03 * rmse(validation.shots, linear_predictions)


def test_segment_errors_aggregate_to_overall_errors_for_each_dimension(run, comparison):
    segments = run(models.errors_by_segment)
    assert set(segments.dimension) == {"opponent", "is_home", "is_forward", "month"}
    assert {"0", "1", "2026-01", "unknown", "VRM"} < set(segments.segment)
    for _, group in segments.groupby("dimension"):
        assert group.n_rows.sum() == comparison.test_rows
        for metric in ("rmse_mean", "rmse_linear", "rmse_boosted"):
            overall = np.average(group[metric] ** 2, weights=group.n_rows) ** 0.5
            assert overall == pytest.approx(comparison[metric])


def test_end_to_end_refresh_serves_predictions_from_newly_loaded_games(run):
    responses = run(serving.feeds_to_predictions)
    expected = run(f"""
        WITH loaded AS ({feeds_sql.GAMES_AFTER_LOAD})
        SELECT request_id, shots_rolling_10, coalesce(
            (SELECT avg(shots) FROM loaded WHERE opponent_abbrev = asked.opponent_abbrev), 0)
        FROM ({serving_sql.VALIDATED_REQUESTS}) asked
        JOIN ({serving_sql.player_form_sql("loaded")}) USING (player_id)
        WHERE reason IS NULL""")

    assert (responses.error.isna() == responses.predicted_shots.notna()).all()
    successful = responses[responses.error.isna()]
    actual_and_expected = (
        successful[["request_id", "shots_rolling_10", "opponent_shots_allowed_10"]],
        expected,
    )
    assert_same_rows(
        *(pdf.fillna(-1).itertuples(index=False) for pdf in actual_and_expected)
    )
    player_medians = successful.groupby("player_id")[
        ["predicted_shots", "shots_rolling_10"]
    ].median()
    assert player_medians.dropna().rank().corr().iloc[0, 1] > 0.8
