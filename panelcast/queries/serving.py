"""User-facing queries: predictions, player history, search and the team directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import answers, full_refresh
from panelcast.league import MODEL_INPUTS
from panelcast.plans import form, matchups, replay, search, serving, sketches
from panelcast.plans import requests as request_checks
from panelcast.queries.common import copy_game_table, inputs
from panelcast.queries.saved_model import (
    features_and_model_dir,
    saved_model_dir,
    serving_model,
)
from panelcast.sources.schemas import PREDICTION_RESPONSES
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import get_input_path, read_input, read_table


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club with its name and logo URL."""
    return form.team_directory(read_input(spark, data_dir, "teams"))


def search_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five goal leaders that match each name search."""
    queries, docs = inputs(spark, data_dir, "search_queries", "leaders_docs")
    return search.search_players(queries, search.get_current_leaders(docs))


def search_with_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top match for each name search, with the player's club name and recent shots."""
    queries, docs = inputs(spark, data_dir, "search_queries", "leaders_docs")
    teams, games = inputs(spark, data_dir, "teams", "game_logs")
    return search.search_with_form(
        queries, search.get_current_leaders(docs), teams, games
    )


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten games for each requested player."""
    requests, games = inputs(spark, data_dir, "prediction_requests", "game_logs")
    return form.player_history(games, request_checks.requested_players(requests))


def current_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling shot statistics as of their latest game."""
    return form.compute_current_form(read_input(spark, data_dir, "game_logs"))


def opponent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opponent's all-time mean shots allowed per player-game."""
    return form.compute_opponent_average(*inputs(spark, data_dir, "game_logs", "teams"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return every request with its validation result."""
    requests_path = get_input_path(data_dir, "prediction_requests")
    answers.quarantine_requests(
        spark, requests_path, new_scratch_location(spark, "bad-requests").path
    )
    validated = request_checks.validate_requests(
        read_input(spark, data_dir, "prediction_requests")
    )
    return validated.drop("requested_at")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight model features for each request that can be scored."""
    requests, games = inputs(spark, data_dir, "prediction_requests", "game_logs")
    return serving.FormBook(games, requests).inputs(requests)


def serving_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each past request, using only games played before it."""
    features = replay.build_inputs_as_of(
        *inputs(spark, data_dir, "prediction_requests", "game_logs")
    )
    return features.select(
        "request_id", "player_id", "opponent_abbrev", "n_games", *MODEL_INPUTS
    )


def serving_features_as_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each scorable request using the training definitions instead of serving proxies."""
    tables = inputs(
        spark, data_dir, "prediction_requests", "game_logs", "skaters_season"
    )
    return serving.inputs_as_trained(*tables)


def approx_most_requested_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most requested players, whose predictions are worth precomputing."""
    return sketches.most_requested_players(
        read_input(spark, data_dir, "prediction_requests")
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the saved model, returning expected shots or an error for each."""
    requests_path, games_path = (
        get_input_path(data_dir, name) for name in ("prediction_requests", "game_logs")
    )
    model_dir = saved_model_dir(spark, data_dir)
    output_path = new_scratch_location(spark, "replies").path
    responses = answers.predict_requests(
        spark, requests_path, games_path, model_dir, output_path
    )
    return responses.select(*serving.REPLY_COLUMNS)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the prediction for every scored request."""
    input_paths = [
        get_input_path(data_dir, name) for name in ("prediction_requests", "game_logs")
    ]
    artifact_paths = features_and_model_dir(spark, data_dir)
    output_path = new_scratch_location(spark, "explanations").path
    return answers.explain_predictions(
        spark, *input_paths, *artifact_paths, output_path
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past requests with point-in-time features and join them to the games that followed."""
    model = serving_model(spark, data_dir)
    requests, games = inputs(spark, data_dir, "prediction_requests", "game_logs")
    return replay.join_request_outcomes(requests, games, model)


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every game in the feature table with the saved model."""
    artifact_paths = features_and_model_dir(spark, data_dir)
    output_path = new_scratch_location(spark, "predictions").path
    return answers.backfill_predictions(spark, *artifact_paths, output_path)


def matchup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict shots for every active player against every club, at home and on the road."""
    games_path, teams_path = (
        get_input_path(data_dir, name) for name in ("game_logs", "teams")
    )
    model_dir = saved_model_dir(spark, data_dir)
    output_path = new_scratch_location(spark, "matchups").path
    return answers.predict_matchups(
        spark, games_path, teams_path, model_dir, output_path
    )


def top_predicted_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by predicted shots against each club, at home and on the road."""
    model = serving_model(spark, data_dir)
    games, teams = inputs(spark, data_dir, "game_logs", "teams")
    return matchups.rank_predicted_shooters(
        matchups.predict_matchups(games, teams, model)
    )


def feeds_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from landed feeds through features and training, and return the responses."""
    output_dir = new_scratch_location(spark, "refresh")
    output_names = ("rejects", "totals", "features", "model_dir", "replies", "receipts")
    paths = full_refresh.Places(
        feeds=data_dir,
        season_csv=get_input_path(data_dir, "season_csv_lines"),
        requests=get_input_path(data_dir, "prediction_requests"),
        games=copy_game_table(spark, data_dir),
        **{name: (output_dir / name).path for name in output_names},
    )
    full_refresh.feeds_to_predictions(spark, paths)
    feature_schema = "shots_rolling_10 double, opponent_shots_allowed_10 double"
    return read_table(spark, paths.replies, f"{PREDICTION_RESPONSES}, {feature_schema}")
