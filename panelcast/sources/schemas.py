"""Explicit schemas for the stored tables. Schema inference is never used.

Timestamps are UTC and stored as ``timestamp_ntz``, so the session time zone never shifts a date.
"""

from __future__ import annotations


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema string, in order."""
    return tuple(field.split()[0] for field in schema.split(","))


GAME_LOGS = (
    "player_id bigint, season string, game_id bigint, game_date date, team_abbrev string, "
    "opponent_abbrev string, home_road_flag string, goals bigint, assists bigint, shots bigint, "
    "toi string, pim bigint"
)
GAME_COLUMNS = column_names(GAME_LOGS)
GAME_KEY = ("player_id", "game_id")

ARRIVALS = f"arrival_id bigint, received_at timestamp_ntz, {GAME_LOGS}"

SEASON_TOTALS = (
    "playerid bigint, season bigint, situation string, position string, games_played bigint, "
    "i_f_shotsongoal double, i_f_highdangershots double, i_f_xgoals double, icetime double"
)
SEASON_TOTAL_COLUMNS = column_names(SEASON_TOTALS)

FEATURES = (
    "player_id bigint, season_x string, game_id bigint, game_date date, team_abbrev string, "
    "opponent_abbrev string, home_road_flag string, goals bigint, assists bigint, shots bigint, "
    "toi string, pim bigint, shots_rolling_5 double, shots_rolling_10 double, "
    "shots_rolling_5_std double, toi_seconds bigint, toi_minutes double, toi_rolling_5 double, "
    "is_home int, opponent_shots_allowed_10 double, prev_season bigint, playerid bigint, "
    "season_y bigint, position string, games_played bigint, i_f_shotsongoal double, "
    "i_f_highdangershots double, i_f_xgoals double, icetime double, prev_shots_per_game double, "
    "prev_high_danger_per_game double, prev_xgoals_per_game double, is_forward int"
)
FEATURE_COLUMNS = column_names(FEATURES)

FEATURE_CHANGES = (
    "load_no int, delta bigint, player_id bigint, season_x string, game_id bigint, game_date date, "
    "opponent_abbrev string, shots bigint, shots_rolling_5 double, shots_rolling_10 double, "
    "shots_rolling_5_std double, is_home int, opponent_shots_allowed_10 double, "
    "prev_shots_per_game double, prev_high_danger_per_game double, is_forward int, "
    "toi_rolling_5 double"
)
PUBLISHED_FEATURES = column_names(FEATURE_CHANGES)[2:]

_RESPONSE_FIELDS = "fetched_at timestamp_ntz, http_status int, body string"
STANDINGS_DOCS = f"doc_id bigint, {_RESPONSE_FIELDS}"
ROSTER_DOCS = f"doc_id bigint, team_abbrev string, season string, {_RESPONSE_FIELDS}"
GAME_LOG_DOCS = (
    f"doc_id bigint, player_id bigint, season string, game_type int, {_RESPONSE_FIELDS}"
)
LEADERS_DOCS = f"doc_id bigint, season string, game_type int, {_RESPONSE_FIELDS}"

CSV_LINES = "file_name string, line_no bigint, line_text string"
CSV_FILES = "file_id bigint, file_name string, content string"
CSV_REJECTS = "file_name string, reason string"

REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, player_id string, opponent_abbrev string, "
    "home_road_flag string"
)
PREDICTION_RESPONSES = "request_id bigint, player_id bigint, opponent string, predicted_shots double, error string"
EXPLANATIONS = (
    "request_id bigint, feature string, input_value double, baseline_value double, effect double, "
    "base_shots double, expected_shots double"
)

SEARCH_QUERIES = "query_id bigint, searched_at timestamp_ntz, query_text string"
TEAMS = "abbrev string, name string"

INPUT_TABLES = {
    "game_logs": GAME_LOGS,
    "game_log_arrivals": ARRIVALS,
    "recent_game_arrivals": ARRIVALS,
    "game_log_docs": GAME_LOG_DOCS,
    "roster_docs": ROSTER_DOCS,
    "standings_docs": STANDINGS_DOCS,
    "leaders_docs": LEADERS_DOCS,
    "season_csv_lines": CSV_LINES,
    "season_csv_files": CSV_FILES,
    "skaters_season": SEASON_TOTALS,
    "prediction_requests": REQUESTS,
    "search_queries": SEARCH_QUERIES,
    "teams": TEAMS,
}
