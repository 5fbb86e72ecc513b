"""Queries that replay a stored table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.crawl import roster_lookup
from panelcast.queries.common import copy_game_table, inputs
from panelcast.queries.saved_model import serving_model
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import read_input
from panelcast.streaming.form import (
    CurrentFormJob,
    OpponentAverageJob,
    RollingFeaturesJob,
)
from panelcast.streaming.loading import (
    ArrivalDeduplicationJob,
    GameLogIngestJob,
    LoadMonitorJob,
)
from panelcast.streaming.serving import PredictionServingJob


def stream_ingest_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game-log responses into a copy of the game table and return the inserted rows."""
    rostered = roster_lookup(*inputs(spark, data_dir, "standings_docs", "roster_docs"))
    quarantine_path = new_scratch_location(spark, "quarantine").path
    job = GameLogIngestJob(
        spark, copy_game_table(spark, data_dir), quarantine_path, rostered
    )
    return job.replay(read_input(spark, data_dir, "game_log_docs"), "doc_id")


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the arrivals stream, dropping redeliveries and corrections."""
    job = ArrivalDeduplicationJob(
        spark, new_scratch_location(spark, "first-arrivals").path
    )
    return job.replay(read_input(spark, data_dir, "game_log_arrivals"), "arrival_id")


def stream_current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each player's form from the arrivals, starting from the stored games."""
    arrivals, games = inputs(spark, data_dir, "game_log_arrivals", "game_logs")
    job = CurrentFormJob(spark, new_scratch_location(spark, "form").path, games)
    return job.replay(arrivals, "arrival_id").drop("recent")


def stream_opponent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each opponent's all-time mean from the arrivals, starting from the stored games."""
    arrivals, games = inputs(spark, data_dir, "game_log_arrivals", "game_logs")
    job = OpponentAverageJob(
        spark, new_scratch_location(spark, "opponents").path, games
    )
    return job.replay(arrivals, "arrival_id").select(
        "opponent_abbrev", "n_rows", "avg_shots"
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling shot features for the streamed games, updating them when late data arrives."""
    job = RollingFeaturesJob(spark, new_scratch_location(spark, "rolling").path)
    return job.replay(read_input(spark, data_dir, "game_log_arrivals"), "arrival_id")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival metrics: row counts, late rows and rows with a null key or label."""
    job = LoadMonitorJob(spark, new_scratch_location(spark, "monitor").path)
    return job.replay(read_input(spark, data_dir, "game_log_arrivals"), "arrival_id")


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of requests with the saved model and return the responses."""
    requests, games = inputs(spark, data_dir, "prediction_requests", "game_logs")
    model = serving_model(spark, data_dir)
    job = PredictionServingJob(
        spark, new_scratch_location(spark, "replies").path, games, model
    )
    return job.replay(requests, "request_id")
