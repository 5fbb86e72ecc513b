"""Shared helpers for preparing query inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import features as feature_jobs
from panelcast.jobs.loading import import_game_logs
from panelcast.plans.features import build_features
from panelcast.plans.training import build_training_rows
from panelcast.sources.storage import materialize, new_scratch_location
from panelcast.sources.tables import get_input_path, read_input


def inputs(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the input tables, in the order of ``table_names``."""
    return [read_input(spark, data_dir, name) for name in table_names]


def copy_game_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the game logs to a writable scratch table and return its path."""
    target_path = new_scratch_location(spark, "games").path
    import_game_logs(spark, get_input_path(data_dir, "game_logs"), target_path)
    return target_path


def build_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features lazily, so that Spark can prune the columns a query does not use."""
    return build_features(*inputs(spark, data_dir, "game_logs", "skaters_season"))


def write_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Write a new feature table and return its path."""
    games_path = get_input_path(data_dir, "game_logs")
    totals_path = get_input_path(data_dir, "skaters_season")
    target_path = new_scratch_location(spark, "features").path
    feature_jobs.build_features(spark, games_path, totals_path, target_path)
    return target_path


def build_model_rows(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Build the training rows lazily, for queries that read them once."""
    return build_training_rows(build_feature_rows(spark, data_dir), also=also)


def materialize_model_rows(
    spark: SparkSession, data_dir: str, also: Sequence[str] = ()
) -> DataFrame:
    """Materialize the training rows, for queries that read them several times."""
    return materialize(build_model_rows(spark, data_dir, also), "training-rows")
