"""Test query results when the input tables, training set or test set are empty."""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelcast.jobs import training
from panelcast.models.boosted_model import BoostedModel
from panelcast.queries import features, feeds, models, serving, streams, tables
from panelcast.queries.common import write_feature_table
from panelcast.sources.schemas import INPUT_TABLES


def copy_tables(source: str, target, **filters: pc.Expression) -> str:
    """Copy the input tables to ``target``, applying any per-table row filters, and return its path."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet", filters=filters.get(name))
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


@pytest.fixture(scope="module")
def no_rows(small_data, tmp_path_factory) -> str:
    exclude_all_filters = dict.fromkeys(INPUT_TABLES, pc.scalar(False))
    return copy_tables(
        small_data, tmp_path_factory.mktemp("empty"), **exclude_all_filters
    )


@pytest.fixture(scope="module")
def only_the_held_out_season(small_data, tmp_path_factory) -> str:
    is_holdout_season = pc.field("season") == "20252026"
    return copy_tables(
        small_data, tmp_path_factory.mktemp("current"), game_logs=is_holdout_season
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.roster_coverage,
        feeds.read_landing_folders,
        feeds.ingest_progress_by_club,
        feeds.feed_member_inventory,
        tables.compact_game_logs,
        tables.infer_season_columns,
        tables.ingest_season_files,
        features.refresh_features_after_load,
        features.load_cycle_change_log,
        features.bucketed_player_features,
        serving.search_players,
        serving.feeds_to_predictions,
        streams.stream_current_form,
        streams.stream_rolling_features,
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).isEmpty()


def test_correlations_list_every_feature_pair_for_empty_input(spark, no_rows):
    pairs = features.feature_correlations(spark, no_rows).collect()
    assert [(pair.n_rows, pair.correlation) for pair in pairs] == [(0, None)] * 55


def test_metrics_and_predictions_are_null_without_training_data(
    spark, only_the_held_out_season
):
    comparison = models.train_and_compare(spark, only_the_held_out_season).first()
    assert comparison.train_rows == 0 and comparison[2:] == (None, None, None)

    for query in (
        models.linear_holdout_predictions,
        models.boosted_holdout_predictions,
    ):
        unscored_df = query(spark, only_the_held_out_season).filter(
            "predicted_shots IS NULL"
        )
        assert unscored_df.count() == comparison.test_rows > 0
    segments = models.errors_by_segment(spark, only_the_held_out_season).collect()
    assert {segment[3:] for segment in segments} == {(None, None, None)}


@pytest.mark.parametrize(
    "query",
    [
        models.linear_weights,
        models.linear_weight_uncertainty,
        models.train_serve_gap,
        models.boosting_curve,
        models.boosting_resume,
        models.boosting_parameter_search,
        models.boosted_feature_importance,
        models.shot_threshold_chances,
        models.retrain_and_promote,
        serving.explain_predictions,
    ],
)
def test_model_reports_are_empty_without_training_data(
    spark, only_the_held_out_season, query
):
    assert query(spark, only_the_held_out_season).isEmpty()


def test_serving_logs_fallback_to_mean_without_training_data(
    spark, only_the_held_out_season, caplog
):
    games = pq.read_table(f"{only_the_held_out_season}/game_logs.parquet")
    shots = games.filter(pc.field("shots") >= 0)["shots"]
    responses_df = serving.predict_requests(spark, only_the_held_out_season).filter(
        "error IS NULL"
    )
    (prediction,) = {response.predicted_shots for response in responses_df.collect()}
    assert prediction == round(pc.mean(shots).as_py(), 2)
    assert "stands in" in caplog.text


def test_saved_model_is_cleared_without_training_data(
    spark, only_the_held_out_season, tmp_path
):
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        BoostedModel.load(spark, model_path)
    BoostedModel(("x",), [[]], 1.0).save(spark, model_path)
    training.train_and_compare(
        spark, write_feature_table(spark, only_the_held_out_season), model_path
    )
    assert BoostedModel.load(spark, model_path) is None
