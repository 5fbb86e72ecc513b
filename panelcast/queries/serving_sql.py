"""DuckDB reference SQL for the queries in ``serving`` that need no model."""

from __future__ import annotations

from panelcast.queries.features_sql import RATES, TOTALS
from panelcast.queries.feeds_sql import VALIDATED_LEADERS, LEADER_ITEMS
from panelcast.queries.tables_sql import parse_integer_sql

_NEWEST_FIRST = (
    "game_date DESC NULLS LAST, game_id DESC NULLS LAST, shots DESC NULLS LAST"
)

_FORM = """
    list_avg(latest[1:5]) AS shots_rolling_5, list_avg(latest[1:10]) AS shots_rolling_10,
    list_stddev_samp(latest[1:5]) AS shots_rolling_5_std"""

_MODEL_INPUTS = """
    shots_rolling_5, shots_rolling_10, shots_rolling_5_std,
    CASE WHEN home_road_flag = 'H' THEN 1 ELSE 0 END AS is_home,
    coalesce(opponent_mean, 0) AS opponent_shots_allowed_10,
    shots_rolling_10 AS prev_shots_per_game, 0::DOUBLE AS prev_high_danger_per_game,
    1 AS is_forward"""


def player_form_sql(games_relation: str) -> str:
    """Build SQL for each player's rolling shot statistics as of their latest game in ``games_relation``."""
    return f"""
    SELECT player_id, n_games, last_game_date, {_FORM}
    FROM (SELECT player_id, count(*) AS n_games, max(game_date) AS last_game_date,
                 list(shots ORDER BY {_NEWEST_FIRST}) AS latest
          FROM {games_relation} GROUP BY player_id)"""


CURRENT_FORM = player_form_sql("game_logs")

TEAM_DIRECTORY = """
SELECT abbrev, name, 'https://assets.league.example/logos/' || abbrev || '_light.svg' AS logo
FROM teams"""

OPPONENT_AVERAGE = """
SELECT opponent_abbrev, any_value(name) AS name, count(player_id) AS n_rows,
       coalesce(avg(shots), 0) AS avg_shots
FROM game_logs FULL JOIN (SELECT abbrev AS opponent_abbrev, name FROM teams) USING (opponent_abbrev)
WHERE opponent_abbrev IS NOT NULL
GROUP BY opponent_abbrev"""

SEARCH_MATCHES = f"""
WITH leaders AS (
    SELECT * FROM ({LEADER_ITEMS})
    WHERE doc_id = (SELECT doc_id FROM ({VALIDATED_LEADERS})
                    WHERE reason IS NULL AND season = '20242025' AND game_type = 2
                    ORDER BY fetched_at DESC, doc_id DESC LIMIT 1))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY item_no)::INT AS match_no,
       player_id, name, team, position, headshot
FROM search_queries JOIN leaders ON contains(lower(name), lower(query_text))
WHERE query_text <> ''
QUALIFY match_no <= 5"""

TOP_MATCH_WITH_FORM = f"""
SELECT query_id, player_id, hit.name, teams.name AS team_name, coalesce(latest, []) AS recent_shots,
       list_avg(latest) AS shots_rolling_10
FROM ({SEARCH_MATCHES}) hit
LEFT JOIN teams ON abbrev = team
LEFT JOIN (SELECT player_id, list(shots ORDER BY {_NEWEST_FIRST})[1:10] AS latest
           FROM game_logs GROUP BY player_id) USING (player_id)
WHERE match_no = 1"""

VALIDATED_REQUESTS = f"""
SELECT *, CASE WHEN player_id IS NULL THEN 'bad_player_id'
               WHEN opponent_abbrev IS NULL THEN 'missing_opponent'
               WHEN home_road_flag IS NULL THEN 'missing_flag' END AS reason
FROM (SELECT request_id, {parse_integer_sql("player_id")} AS player_id, opponent_abbrev, home_road_flag
      FROM prediction_requests)"""

PLAYER_HISTORY = f"""
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY {_NEWEST_FIRST})::INT
       AS recency, game_date, shots
FROM game_logs SEMI JOIN ({VALIDATED_REQUESTS}) USING (player_id)
QUALIFY recency <= 10"""

SERVING_INPUTS = f"""
SELECT request_id, player_id, opponent_abbrev, {_MODEL_INPUTS}
FROM ({VALIDATED_REQUESTS})
JOIN ({CURRENT_FORM}) USING (player_id)
LEFT JOIN (SELECT opponent_abbrev, avg(shots) AS opponent_mean FROM game_logs GROUP BY ALL)
     USING (opponent_abbrev)
WHERE reason IS NULL"""

SERVING_INPUTS_AS_OF = f"""
WITH asked AS (
    SELECT valid.*, requested_at::DATE AS day
    FROM ({VALIDATED_REQUESTS}) valid JOIN prediction_requests USING (request_id)
    WHERE reason IS NULL),
players AS (
    SELECT request_id, n_games, {_FORM}
    FROM (SELECT request_id, count(*) AS n_games, list(shots ORDER BY {_NEWEST_FIRST}) AS latest
          FROM asked JOIN game_logs USING (player_id) WHERE game_date < day GROUP BY request_id)),
opponents AS (
    SELECT opponent_abbrev, day, avg(shots) AS opponent_mean
    FROM (SELECT DISTINCT opponent_abbrev, day FROM asked) JOIN game_logs USING (opponent_abbrev)
    WHERE game_date < day GROUP BY ALL)
SELECT request_id, player_id, opponent_abbrev, n_games, {_MODEL_INPUTS}
FROM asked JOIN players USING (request_id) LEFT JOIN opponents USING (opponent_abbrev, day)"""

SERVING_INPUTS_AS_TRAINED = f"""
WITH opponents AS (
    SELECT opponent_abbrev, list_avg(list_reverse(list(shots ORDER BY
               game_date, player_id, game_id, season, team_abbrev, home_road_flag, goals, assists,
               shots))[1:10]) AS recent_mean
    FROM game_logs WHERE game_date IS NOT NULL GROUP BY opponent_abbrev),
form AS (
    SELECT player_id, {_FORM}
    FROM (SELECT player_id, list_reverse(list(shots ORDER BY game_date, game_id, season,
                 team_abbrev, opponent_abbrev, home_road_flag, goals, assists, shots)) AS latest
          FROM game_logs WHERE game_date IS NOT NULL GROUP BY player_id)),
last_season AS (
    SELECT playerid AS player_id, {RATES}
    FROM ({TOTALS}) WHERE season_y = 2024
    QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY games_played DESC,
        prev_shots_per_game DESC, prev_high_danger_per_game DESC, prev_xgoals_per_game DESC,
        position DESC) = 1)
SELECT served.* REPLACE (
    form.shots_rolling_5 AS shots_rolling_5, form.shots_rolling_10 AS shots_rolling_10,
    form.shots_rolling_5_std AS shots_rolling_5_std,
    recent_mean AS opponent_shots_allowed_10, prior.prev_shots_per_game AS prev_shots_per_game,
    prior.prev_high_danger_per_game AS prev_high_danger_per_game,
    coalesce(prior.is_forward, 0) AS is_forward)
FROM ({SERVING_INPUTS}) served
LEFT JOIN opponents USING (opponent_abbrev)
LEFT JOIN form USING (player_id)
LEFT JOIN last_season prior USING (player_id)"""
