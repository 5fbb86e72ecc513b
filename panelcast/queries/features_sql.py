"""DuckDB reference SQL for the queries in ``features``, using plain, unsliced window functions."""

from __future__ import annotations

from panelcast.queries.tables_sql import (
    PREV_SEASON,
    TOI_SECONDS,
    games_with_arrivals_sql,
)

MODEL_INPUTS = """shots_rolling_5, shots_rolling_10, shots_rolling_5_std, is_home,
    opponent_shots_allowed_10, prev_shots_per_game, prev_high_danger_per_game, is_forward"""

TOTALS = """
SELECT playerid, season AS season_y, position, games_played,
       nullif(i_f_shotsongoal, 'NaN') AS i_f_shotsongoal,
       nullif(i_f_highdangershots, 'NaN') AS i_f_highdangershots,
       nullif(i_f_xgoals, 'NaN') AS i_f_xgoals, nullif(icetime, 'NaN') AS icetime
FROM skaters_season"""

RATES = """
    i_f_shotsongoal / nullif(games_played, 0) AS prev_shots_per_game,
    i_f_highdangershots / nullif(games_played, 0) AS prev_high_danger_per_game,
    i_f_xgoals / nullif(games_played, 0) AS prev_xgoals_per_game,
    CASE WHEN position IN ('C', 'L', 'R') THEN 1 ELSE 0 END AS is_forward"""


def _rolling_features_sql(games: str) -> str:
    """Build SQL that adds ``game_no`` and all windowed and per-row features to ``games``."""
    return f"""
    SELECT *, avg(shots) OVER last_5 AS shots_rolling_5,
           avg(shots) OVER (player ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS shots_rolling_10,
           stddev_samp(shots) OVER last_5 AS shots_rolling_5_std,
           toi_seconds / 60 AS toi_minutes, avg(toi_seconds / 60) OVER last_5 AS toi_rolling_5,
           CASE WHEN home_road_flag = 'H' THEN 1 ELSE 0 END AS is_home,
           CASE WHEN opponent_abbrev IS NOT NULL THEN avg(shots) OVER (
               PARTITION BY opponent_abbrev ORDER BY game_date, player_id, game_no
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS opponent_shots_allowed_10,
           {PREV_SEASON} AS prev_season
    FROM (SELECT *, {TOI_SECONDS} AS toi_seconds, row_number() OVER (
              PARTITION BY player_id ORDER BY game_date, game_id, season, team_abbrev,
              opponent_abbrev, home_road_flag, goals, assists, shots, toi, pim) AS game_no
          FROM {games})
    WINDOW player AS (PARTITION BY player_id ORDER BY game_no),
           last_5 AS (PARTITION BY player_id ORDER BY game_no
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""


def _features(games: str) -> str:
    return f"""
    SELECT player_id, season AS season_x, game_id, game_date, team_abbrev, opponent_abbrev,
           home_road_flag, goals, assists, shots, toi, pim, shots_rolling_5, shots_rolling_10,
           shots_rolling_5_std, toi_seconds, toi_minutes, toi_rolling_5, is_home,
           opponent_shots_allowed_10, prev_season, totals.*, {RATES}
    FROM ({_rolling_features_sql(games)})
    LEFT JOIN ({TOTALS}) totals ON playerid = player_id AND season_y = prev_season"""


def _features_with_arrivals_sql(arrivals: str) -> str:
    return f"""
    SELECT player_id, season_x, game_id, game_date, opponent_abbrev, shots, {MODEL_INPUTS},
           toi_rolling_5
    FROM ({_features(f"({games_with_arrivals_sql(arrivals)})")})"""


def _load_changes_sql(load_no: int, n_loads: int) -> str:
    """Build SQL that diffs the features before and after load ``load_no`` of ``n_loads``."""
    load_no_expr = f"ntile({n_loads}) OVER (ORDER BY arrival_id)"
    after, before = (
        _features_with_arrivals_sql(
            f"(SELECT * FROM recent_game_arrivals QUALIFY {load_no_expr} <= {max_load_no})"
        )
        for max_load_no in (load_no, load_no - 1)
    )
    return f"""
    SELECT {load_no} AS load_no, delta, player_id, season_x, game_id, game_date, opponent_abbrev,
           shots, {MODEL_INPUTS}, toi_rolling_5
    FROM (SELECT sum(sign)::BIGINT AS delta, player_id, season_x, game_id, game_date,
                 opponent_abbrev, shots, is_home, is_forward, min(COLUMNS('{_MEASURE_COLUMN_PATTERN}')),
                 round(COLUMNS('{_MEASURE_COLUMN_PATTERN}'), 9) AS "rounded_\\0"
          FROM (SELECT 1 AS sign, * FROM ({after}) UNION ALL SELECT -1, * FROM ({before}))
          GROUP BY ALL)
    WHERE delta <> 0"""


_MEASURE_COLUMN_PATTERN = ".*(?:rolling|allowed|per_game).*"

_ROLLING_FEATURES = _rolling_features_sql("game_logs")

FEATURES = _features("game_logs")

PLAYER_FEATURES = f"SELECT * EXCLUDE (opponent_shots_allowed_10) FROM ({FEATURES})"

FEATURES_WITH_ARRIVALS = _features_with_arrivals_sql("game_log_arrivals")

FEATURES_WITH_RECENT_ARRIVALS = _features_with_arrivals_sql("recent_game_arrivals")

FEATURE_CHANGES_BY_LOAD = " UNION ALL ".join(
    _load_changes_sql(n, 4) for n in (1, 2, 3, 4)
)

PLAYER_ROLLING_SHOTS = f"""
SELECT player_id, game_no, game_id, game_date, shots, shots_rolling_5, shots_rolling_10,
       shots_rolling_5_std
FROM ({_ROLLING_FEATURES})"""

PLAYER_ROLLING_ICE_TIME = f"""
SELECT player_id, game_no, game_id, game_date, toi, toi_seconds, toi_minutes, toi_rolling_5
FROM ({_ROLLING_FEATURES})"""

OPPONENT_ROLLING_ROWS = f"""
SELECT opponent_abbrev, game_date, player_id, game_id, shots, opponent_shots_allowed_10
FROM ({_ROLLING_FEATURES})"""

OPPONENT_ROLLING_GAMES = """
SELECT *, avg(shots_allowed) OVER (PARTITION BY opponent_abbrev ORDER BY game_date, game_id
                                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
          AS shots_allowed_10_games
FROM (SELECT opponent_abbrev, game_id, min(game_date) AS game_date, count(*) AS player_rows,
             sum(shots)::BIGINT AS shots_allowed
      FROM game_logs WHERE opponent_abbrev IS NOT NULL AND game_id IS NOT NULL GROUP BY ALL)"""

PRIOR_SEASON_RATES = f"""
SELECT player_id, season, prev_season, {RATES}
FROM (SELECT DISTINCT player_id, season, {PREV_SEASON} AS prev_season FROM game_logs)
LEFT JOIN ({TOTALS}) ON playerid = player_id AND season_y = prev_season"""

TRAINING_ROWS = f"""
SELECT CASE WHEN season_x = '20252026' THEN 'test' ELSE 'train' END AS split, season_x, player_id,
       game_id, game_date, shots, {MODEL_INPUTS}
FROM ({FEATURES})
WHERE shots >= 0 AND list_count([{MODEL_INPUTS}]) = 8"""

TRAINING_ROW_LOSSES = f"""
SELECT season_x, count(*) AS n_rows, count(*) FILTER (fate = 1) AS bad_label,
       count(*) FILTER (fate = 2) AS short_history, count(*) FILTER (fate = 3) AS no_opponent_value,
       count(*) FILTER (fate = 4) AS no_prior_season, count(*) FILTER (fate = 5) AS no_prior_rate,
       count(*) FILTER (fate = 6) AS kept
FROM (SELECT season_x,
             CASE WHEN coalesce(shots, -1) < 0 THEN 1
                  WHEN shots_rolling_5 + shots_rolling_10 + shots_rolling_5_std IS NULL THEN 2
                  WHEN opponent_shots_allowed_10 IS NULL THEN 3
                  WHEN season_y IS NULL THEN 4
                  WHEN prev_shots_per_game + prev_high_danger_per_game IS NULL THEN 5
                  ELSE 6 END AS fate
      FROM ({FEATURES}))
GROUP BY season_x"""

_FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT row_number() OVER () AS row_no, season_x, COLUMNS(* EXCLUDE (season_x))::DOUBLE
    FROM (SELECT season_x, {MODEL_INPUTS}, toi_rolling_5, prev_xgoals_per_game, shots
          FROM ({FEATURES})))
UNPIVOT INCLUDE NULLS (
    x FOR feature IN ({MODEL_INPUTS}, toi_rolling_5, prev_xgoals_per_game, shots))"""

FEATURE_PROFILE = f"""
SELECT season_x, feature, count(x) AS n_values, count(*) - count(x) AS n_nulls,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM ({_FEATURE_VALUES}) GROUP BY season_x, feature"""

FEATURE_CORRELATIONS = f"""
WITH listed AS MATERIALIZED ({_FEATURE_VALUES})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM listed a JOIN listed b ON a.row_no = b.row_no AND a.feature < b.feature
GROUP BY a.feature, b.feature"""

WINDOW_LENGTH_SWEEP = f"""
SELECT season, window_length::INT AS window_length, count(*) AS n_rows,
       sqrt(avg((shots - list_avg(list_reverse(earlier)[1:window_length])) ** 2)) AS rmse
FROM (SELECT *, unnest(range(1, 21)) AS window_length
      FROM (SELECT season, shots,
                   list(shots) OVER (PARTITION BY player_id ORDER BY game_no
                                     ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier
            FROM ({_ROLLING_FEATURES}))
      WHERE shots IS NOT NULL AND earlier[-1] IS NOT NULL)
GROUP BY ALL"""

OPPONENT_WINDOW_LEAK = f"""
SELECT opponent_abbrev, season, count(*) AS n_rows, count(*) FILTER (same_game > 0) AS leaking_rows,
       avg(same_game) AS mean_same_game, avg(same_date) AS mean_same_date
FROM (SELECT opponent_abbrev, season,
             coalesce(len(list_filter(games, lambda g: g = game_id)), 0) AS same_game,
             coalesce(len(list_filter(dates, lambda d: d = game_date)), 0) AS same_date
      FROM (SELECT *, list(game_id) OVER earlier AS games, list(game_date) OVER earlier AS dates
            FROM ({_ROLLING_FEATURES}) WHERE opponent_abbrev IS NOT NULL
            WINDOW earlier AS (PARTITION BY opponent_abbrev ORDER BY game_date, player_id, game_no
                               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)))
GROUP BY opponent_abbrev, season"""

SHOT_COUNT_DISTRIBUTION = """
WITH used AS (
    SELECT shots, list_transform(range(10), lambda k: exp(-rate) * rate ** k / gamma(k + 1)) AS p
    FROM (SELECT shots, avg(shots) OVER (PARTITION BY player_id, season) AS rate
          FROM game_logs WHERE shots >= 0))
SELECT k::INT AS shot_count, count(*) FILTER (shots = k OR (k = 10 AND shots > 10)) AS observed,
       coalesce(sum(CASE WHEN k < 10 THEN p[k + 1] ELSE 1 - list_sum(p) END), 0) AS expected
FROM range(11) counts(k) LEFT JOIN used ON true
GROUP BY k"""


def _scaling_iteration_sql(step: int) -> str:
    """Build the CTEs that update player rates and opponent factors in iteration ``step``."""
    return f"""
    rates_{step} AS (
        SELECT player_id, coalesce(sum(shots) / nullif(sum(factor), 0), 0) AS rate
        FROM used JOIN factors_{step - 1} USING (opponent_abbrev) GROUP BY player_id),
    factors_{step} AS (
        SELECT opponent_abbrev, count(*) AS n_rows, avg(shots) AS avg_shots,
               coalesce(sum(shots) / nullif(sum(rate), 0), 1) AS factor
        FROM used JOIN rates_{step} USING (player_id) GROUP BY opponent_abbrev)"""


OPPONENT_STRENGTH_RATINGS = f"""
WITH used AS (SELECT * FROM game_logs WHERE opponent_abbrev IS NOT NULL AND shots >= 0),
     factors_0 AS (SELECT DISTINCT opponent_abbrev, 1::DOUBLE AS factor FROM used),
     {",".join(map(_scaling_iteration_sql, range(1, 11)))}
SELECT * FROM factors_10"""
