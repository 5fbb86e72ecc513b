"""DuckDB SQL reference implementations of the queries in ``tables``."""

from __future__ import annotations

from panelcast.queries.feeds_sql import GAME_COLUMNS


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a BIGINT, or null if it is invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


TOI_SECONDS = f"""TRY_CAST({parse_integer_sql("split_part(toi, ':', 1)")}::HUGEINT * 60
                           + {parse_integer_sql("split_part(toi, ':', 2)")} AS BIGINT)"""

PREV_SEASON = """CASE season WHEN '20232024' THEN 2022 WHEN '20242025' THEN 2023
                             WHEN '20252026' THEN 2024 END::BIGINT"""


def _deduplicate_arrivals_sql(arrivals_table: str) -> str:
    return f"""
    SELECT arrival_id, {GAME_COLUMNS},
           CASE WHEN game_id IS NULL THEN 1 ELSE count(*) OVER pair END AS n_arrivals
    FROM {arrivals_table}
    WINDOW pair AS (PARTITION BY player_id, game_id)
    QUALIFY game_id IS NULL OR arrival_id = min(arrival_id) OVER pair"""


def _inserted_arrivals_sql(arrivals_table: str) -> str:
    return f"""
    SELECT arrival_id, {GAME_COLUMNS}
    FROM ({_deduplicate_arrivals_sql(arrivals_table)}) ANTI JOIN game_logs USING (player_id, game_id)"""


def games_with_arrivals_sql(arrivals_table: str) -> str:
    """Return SQL for the game table with the new, deduplicated arrivals appended."""
    return f"SELECT * FROM game_logs UNION ALL SELECT {GAME_COLUMNS} FROM ({_inserted_arrivals_sql(arrivals_table)})"


DEDUPLICATED_ARRIVALS = _deduplicate_arrivals_sql("game_log_arrivals")

INSERTED_ARRIVALS = _inserted_arrivals_sql("game_log_arrivals")

GAMES_WITH_ARRIVALS = games_with_arrivals_sql("game_log_arrivals")

IGNORED_CORRECTIONS = f"""
WITH kept AS (SELECT 'stored' AS kept_from, * FROM game_logs
              UNION ALL SELECT 'batch', {GAME_COLUMNS} FROM ({INSERTED_ARRIVALS}))
SELECT arrival_id, player_id, game_id, kept_from, max(k.shots) AS kept_shots,
       a.shots AS offered_shots
FROM (SELECT *, row({GAME_COLUMNS}) AS game FROM game_log_arrivals) a
JOIN (SELECT *, row({GAME_COLUMNS}) AS game FROM kept) k USING (player_id, game_id)
GROUP BY arrival_id, player_id, game_id, kept_from, a.shots
HAVING bool_and(a.game IS DISTINCT FROM k.game)"""

SEASON_SUMMARY = """
SELECT season, count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
       sum(shots)::BIGINT AS total_shots, min(game_date) AS first_date, max(game_date) AS last_date
FROM game_logs GROUP BY season"""

GAME_LOG_QUALITY = f"""
SELECT season, count(*) AS n_rows, count(*) - count(game_id) AS null_game_id,
       count(*) - count(game_date) AS null_game_date,
       count(*) - count(*) FILTER (shots >= 0) AS bad_shots,
       count(*) - count({TOI_SECONDS}) AS bad_toi,
       count(*) - count(*) FILTER (home_road_flag IN ('H', 'R')) AS bad_flag,
       count(*) - count(abbrev) AS unknown_opponent,
       count(*) - count(DISTINCT row({GAME_COLUMNS})) AS repeated_rows
FROM game_logs LEFT JOIN teams ON abbrev = opponent_abbrev
GROUP BY season"""

DUPLICATE_SEASON_KEYS = f"""
SELECT playerid, season, n_rows, count(player_id) AS log_rows,
       count(player_id) * (n_rows - 1) AS extra_feature_rows
FROM (SELECT playerid, season, count(*) AS n_rows FROM skaters_season GROUP BY ALL)
LEFT JOIN (SELECT player_id, {PREV_SEASON} AS prev_season FROM game_logs)
       ON player_id = playerid AND prev_season = season
WHERE n_rows > 1 AND playerid IS NOT NULL AND season IS NOT NULL
GROUP BY playerid, season, n_rows"""


def _csv_field_sql(column_name: str) -> str:
    return f"nullif(line.fields[list_position(header.names, '{column_name}')], '')"


def _csv_number_sql(column_name: str) -> str:
    value = f"TRY_CAST({_csv_field_sql(column_name)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


SEASON_CSV_RECORDS = f"""
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM season_csv_lines WHERE line_text <> '')
SELECT file_name, line_no, {parse_integer_sql(_csv_field_sql("playerid"))} AS playerid,
       {parse_integer_sql(_csv_field_sql("season"))} AS season, {_csv_field_sql("situation")} AS situation,
       {_csv_field_sql("position")} AS position, {parse_integer_sql(_csv_field_sql("games_played"))} AS games_played,
       {_csv_number_sql("i_f_shotsongoal")} AS i_f_shotsongoal,
       {_csv_number_sql("i_f_highdangershots")} AS i_f_highdangershots,
       {_csv_number_sql("i_f_xgoals")} AS i_f_xgoals, {_csv_number_sql("icetime")} AS icetime
FROM split line
LEFT JOIN (SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names
           FROM split WHERE line_no = 1) header USING (file_name)
WHERE line_no > 1"""

FIVE_ON_FIVE_TOTALS = f"""
SELECT * EXCLUDE (file_name, line_no) FROM ({SEASON_CSV_RECORDS}) WHERE situation = '5on5'"""

CHANGED_TOTALS = f"""
WITH old AS (
    SELECT playerid, season, situation, position, games_played, nullif(i_f_shotsongoal, 'NaN'),
           nullif(i_f_highdangershots, 'NaN'), nullif(i_f_xgoals, 'NaN'), nullif(icetime, 'NaN')
    FROM skaters_season),
new AS ({FIVE_ON_FIVE_TOTALS}),
changed AS (
    SELECT DISTINCT playerid, season
    FROM ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old))
    WHERE playerid IS NOT NULL AND season IS NOT NULL)
SELECT playerid, season,
       CASE WHEN o IS NULL THEN 'added' WHEN n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o, 0) AS old_rows, coalesce(n, 0) AS new_rows, coalesce(g, 0) AS log_rows
FROM changed
LEFT JOIN (SELECT playerid, season, count(*) AS o FROM old GROUP BY ALL) USING (playerid, season)
LEFT JOIN (SELECT playerid, season, count(*) AS n FROM new GROUP BY ALL) USING (playerid, season)
LEFT JOIN (SELECT player_id, {PREV_SEASON} AS prev_season, count(*) AS g
           FROM game_logs GROUP BY ALL) ON player_id = playerid AND prev_season = season"""

RECONCILED_TOTALS = f"""
WITH logs AS (
    SELECT player_id, CASE season WHEN '20232024' THEN 2023 ELSE 2024 END::BIGINT AS start_year,
           count(*) AS log_games, coalesce(sum(shots), 0)::BIGINT AS log_shots
    FROM game_logs WHERE season IN ('20232024', '20242025') GROUP BY ALL),
csv AS (
    SELECT playerid AS player_id, season AS start_year, max(games_played) AS csv_games,
           max(i_f_shotsongoal) AS csv_shots, count(*) AS records
    FROM ({SEASON_CSV_RECORDS})
    WHERE situation = 'all' AND playerid IS NOT NULL AND season IN (2023, 2024) GROUP BY ALL)
SELECT player_id, start_year, log_games, log_shots, csv_games, csv_shots,
       CASE WHEN records IS NULL THEN 'only_logs' WHEN log_games IS NULL THEN 'only_csv'
            WHEN log_games = csv_games AND log_shots = csv_shots THEN 'agree'
            ELSE 'differ' END AS status
FROM logs FULL JOIN csv USING (player_id, start_year)"""
