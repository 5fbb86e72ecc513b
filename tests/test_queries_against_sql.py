"""Compare every query that can be expressed in SQL with its reference SQL, row by row."""

from __future__ import annotations

import pytest

from panelcast.queries import (
    features,
    features_sql,
    feeds,
    feeds_sql,
    models,
    models_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    feeds.rejected_documents: feeds_sql.REJECTED_DOCUMENTS,
    feeds.roster_coverage: feeds_sql.ROSTER_COVERAGE,
    feeds.rostered_players: feeds_sql.ROSTERED_PLAYERS,
    feeds.flatten_game_log_docs: feeds_sql.GAME_LOG_ITEMS,
    feeds.flatten_leaders: feeds_sql.LEADER_ITEMS,
    feeds.game_logs_to_refetch: feeds_sql.GAME_LOGS_TO_REFETCH,
    feeds.read_landing_folders: feeds_sql.ROSTER_FILES,
    feeds.load_preview: feeds_sql.LANDED_GAMES_BY_OUTCOME,
    feeds.feed_member_inventory: feeds_sql.JSON_PATH_PROFILE,
    feeds.ingest_game_logs: feeds_sql.GAMES_AFTER_LOAD,
    feeds.ingest_game_logs_resume: feeds_sql.GAMES_AFTER_INITIAL_LOAD,
    feeds.ingest_progress_by_club: feeds_sql.LOADED_GAMES_BY_CLUB,
    tables.first_arrivals: tables_sql.DEDUPLICATED_ARRIVALS,
    tables.append_new_games: tables_sql.INSERTED_ARRIVALS,
    tables.ignored_corrections: tables_sql.IGNORED_CORRECTIONS,
    tables.compact_game_logs: tables_sql.SEASON_SUMMARY,
    tables.game_log_quality: tables_sql.GAME_LOG_QUALITY,
    tables.read_season_csv: tables_sql.SEASON_CSV_RECORDS,
    tables.ingest_season_totals: tables_sql.FIVE_ON_FIVE_TOTALS,
    tables.season_totals_changes: tables_sql.CHANGED_TOTALS,
    tables.repeated_season_keys: tables_sql.DUPLICATE_SEASON_KEYS,
    tables.reconcile_season_totals: tables_sql.RECONCILED_TOTALS,
    features.build_features: features_sql.FEATURES,
    features.refresh_features_after_load: features_sql.FEATURES_WITH_ARRIVALS,
    features.refresh_features_after_recent_load: features_sql.FEATURES_WITH_RECENT_ARRIVALS,
    features.load_cycle_change_log: features_sql.FEATURE_CHANGES_BY_LOAD,
    features.bucketed_player_features: features_sql.PLAYER_FEATURES,
    features.player_rolling_shots: features_sql.PLAYER_ROLLING_SHOTS,
    features.player_rolling_ice_time: features_sql.PLAYER_ROLLING_ICE_TIME,
    features.opponent_rolling_rows: features_sql.OPPONENT_ROLLING_ROWS,
    features.opponent_rolling_games: features_sql.OPPONENT_ROLLING_GAMES,
    features.prior_season_rates: features_sql.PRIOR_SEASON_RATES,
    features.training_rows: features_sql.TRAINING_ROWS,
    features.training_row_losses: features_sql.TRAINING_ROW_LOSSES,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.window_length_sweep: features_sql.WINDOW_LENGTH_SWEEP,
    features.opponent_window_leak: features_sql.OPPONENT_WINDOW_LEAK,
    features.shot_count_distribution: features_sql.SHOT_COUNT_DISTRIBUTION,
    features.opponent_strength_ratings: features_sql.OPPONENT_STRENGTH_RATINGS,
    models.baseline_errors: models_sql.BASELINE_ERRORS,
    serving.team_directory: serving_sql.TEAM_DIRECTORY,
    serving.search_players: serving_sql.SEARCH_MATCHES,
    serving.search_with_form: serving_sql.TOP_MATCH_WITH_FORM,
    serving.player_history: serving_sql.PLAYER_HISTORY,
    serving.current_form: serving_sql.CURRENT_FORM,
    serving.opponent_average: serving_sql.OPPONENT_AVERAGE,
    serving.validate_requests: serving_sql.VALIDATED_REQUESTS,
    serving.serving_features: serving_sql.SERVING_INPUTS,
    serving.serving_features_as_of: serving_sql.SERVING_INPUTS_AS_OF,
    serving.serving_features_as_trained: serving_sql.SERVING_INPUTS_AS_TRAINED,
    streams.stream_ingest_game_logs: streams_sql.INSERTED_ITEMS,
    streams.stream_first_arrivals: streams_sql.EMITTED_ARRIVALS,
    streams.stream_current_form: streams_sql.FORM_WITH_ARRIVALS,
    streams.stream_opponent_average: streams_sql.OPPONENT_AVERAGE_WITH_ARRIVALS,
    streams.stream_rolling_features: streams_sql.ROLLING_SHOTS_OF_ARRIVALS,
    streams.stream_load_monitor: streams_sql.ARRIVALS_BY_DAY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), SQL_BY_QUERY[query], small_data)


@parametrize_queries
def test_matches_sql_on_skewed_and_dirty_data_at_simulated_scale(
    spark, awkward_data, as_if_huge, query
):
    assert_matches_sql(query(spark, awkward_data), SQL_BY_QUERY[query], awkward_data)
