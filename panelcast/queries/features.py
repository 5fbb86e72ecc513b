"""Queries that build, refresh and profile the features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import features as feature_jobs
from panelcast.jobs import loading
from panelcast.jobs.feature_table import FeatureTable
from panelcast.jobs.load_cycle import LoadCycle
from panelcast.plans import features, profiling, ratings, sketches, training
from panelcast.plans.arrivals import consecutive_loads
from panelcast.queries.common import (
    copy_game_table,
    build_feature_rows,
    write_feature_table,
    inputs,
    build_model_rows,
)
from panelcast.sources.schemas import PUBLISHED_FEATURES
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import get_input_path, read_input


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 33-column feature table and return its rows."""
    return feature_jobs.read_features(spark, write_feature_table(spark, data_dir))


def refresh_features_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, load the game log arrivals, and return the refreshed features."""
    return _refresh_after_arrivals(spark, data_dir, "game_log_arrivals")


def refresh_features_after_recent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table after one day's load, which leaves most of the table untouched."""
    return _refresh_after_arrivals(spark, data_dir, "recent_game_arrivals")


def load_cycle_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted or deleted by each of four small loads, merging halfway."""
    feature_table = FeatureTable(spark, *_prepare_tables(spark, data_dir))
    cycle = LoadCycle(feature_table, new_scratch_location(spark, "changes").path)
    loads = consecutive_loads(read_input(spark, data_dir, "recent_game_arrivals"), 4)
    for load_no, arrivals in enumerate(loads, start=1):
        cycle.run(load_no, arrivals)
        if load_no == 2:
            cycle.merge([1, 2])
    return cycle.changes.read()


def bucketed_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket games and totals by player, then build the player features without a shuffle."""
    input_paths = [
        get_input_path(data_dir, name) for name in ("game_logs", "skaters_season")
    ]
    games_path, totals_path, target_path = (
        new_scratch_location(spark, name).path
        for name in ("games", "totals", "features")
    )
    feature_jobs.bucket_by_player(spark, *input_paths, games_path, totals_path)
    return feature_jobs.build_player_features(
        spark, games_path, totals_path, target_path
    )


def player_rolling_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling mean and standard deviation of shots before every game."""
    return features.player_rolling_shots(read_input(spark, data_dir, "game_logs"))


def player_rolling_ice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling mean ice time, in minutes, before every game."""
    return features.player_rolling_ice_time(read_input(spark, data_dir, "game_logs"))


def opponent_rolling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean shots over the previous ten player rows against the same opponent."""
    return features.opponent_rolling_rows(read_input(spark, data_dir, "game_logs"))


def opponent_rolling_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opponent's mean shots allowed over its previous ten full games."""
    return features.opponent_rolling_games(read_input(spark, data_dir, "game_logs"))


def prior_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior season's per-game rates and position for every player-season."""
    return features.prior_season_rates(
        *inputs(spark, data_dir, "game_logs", "skaters_season")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete feature rows with their inputs and label, split by the holdout season."""
    return build_model_rows(spark, data_dir)


def training_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows per season that are kept for modeling or dropped, by reason."""
    return training.summarize_dropped_rows(build_feature_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature by season to detect missing values and drift."""
    return profiling.profile_features(build_feature_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features' correlations with each other and with shots."""
    return profiling.compute_feature_correlations(build_feature_rows(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing averages of 1 to 20 games as predictors of the next game."""
    return profiling.sweep_window_lengths(read_input(spark, data_dir, "game_logs"))


def opponent_window_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage: how often the opponent window includes the game being predicted."""
    return profiling.measure_opponent_leakage(read_input(spark, data_dir, "game_logs"))


def shot_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed shot counts with those expected under a Poisson distribution."""
    return profiling.shot_count_distribution(read_input(spark, data_dir, "game_logs"))


def opponent_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each opponent by shots allowed, adjusted for the shooters it faced."""
    return ratings.fit_opponent_ratings(read_input(spark, data_dir, "game_logs"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the continuous model inputs in each split."""
    return sketches.feature_quantiles(build_model_rows(spark, data_dir))


def approx_opponent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct players and games that contribute to each opponent's average."""
    return sketches.opponent_coverage(read_input(spark, data_dir, "game_logs"))


def _prepare_tables(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Copy the games, build the feature table, and return the games, totals and features paths."""
    totals_path = get_input_path(data_dir, "skaters_season")
    target_path = new_scratch_location(spark, "features").path
    paths = (copy_game_table(spark, data_dir), totals_path, target_path)
    feature_jobs.build_features(spark, *paths)
    return paths


def _refresh_after_arrivals(
    spark: SparkSession, data_dir: str, arrivals: str
) -> DataFrame:
    paths = _prepare_tables(spark, data_dir)
    loading.append_new_games(spark, get_input_path(data_dir, arrivals), paths[0])
    return feature_jobs.refresh_features(spark, *paths).select(*PUBLISHED_FEATURES)
