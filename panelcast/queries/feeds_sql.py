"""DuckDB reference SQL for the queries in ``feeds``."""

from __future__ import annotations

GAME_COLUMNS = """player_id, season, game_id, game_date, team_abbrev, opponent_abbrev,
    home_road_flag, goals, assists, shots, toi, pim"""


def _validated_docs_sql(table: str, *required_arrays: str) -> str:
    """Build SQL that adds ``doc`` (the body, if valid JSON) and a rejection ``reason`` to each response."""
    missing_array_condition = " OR ".join(
        f"json_type(doc, '$.{name}') IS DISTINCT FROM 'ARRAY'"
        for name in required_arrays
    )
    return f"""
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN {missing_array_condition} THEN 'missing_array' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {table})"""


def _explode_items_sql(validated_sql: str, array_field: str) -> str:
    """Build SQL that explodes a JSON array in each valid response into one ``item`` row per element."""
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS item,
           CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no
    FROM (SELECT * EXCLUDE (body, doc), json_extract(doc, '$.{array_field}[*]') AS items
          FROM ({validated_sql}) WHERE reason IS NULL)"""


def _json_text_sql(path: str) -> str:
    return f"json_extract_string(item, '$.{path}')"


def _json_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST({_json_text_sql(path)} AS BIGINT) END"""


_STANDINGS = _validated_docs_sql("standings_docs", "standings")
_ROSTERS = _validated_docs_sql("roster_docs", "forwards", "defensemen")
_GAME_LOGS = _validated_docs_sql("game_log_docs", "gameLog")
VALIDATED_LEADERS = _validated_docs_sql("leaders_docs", "goals")

REJECTED_DOCUMENTS = f"""
SELECT * FROM (
    SELECT 'standings_docs' AS feed, doc_id, http_status, reason FROM ({_STANDINGS})
    UNION ALL SELECT 'roster_docs', doc_id, http_status, reason FROM ({_ROSTERS})
    UNION ALL SELECT 'game_log_docs', doc_id, http_status, reason FROM ({_GAME_LOGS})
    UNION ALL SELECT 'leaders_docs', doc_id, http_status, reason FROM ({VALIDATED_LEADERS}))
WHERE reason IS NOT NULL"""

_LATEST_STANDINGS = f"""
SELECT * FROM ({_STANDINGS}) WHERE reason IS NULL ORDER BY fetched_at DESC, doc_id DESC LIMIT 1"""

_EXPECTED_ROSTERS = f"""
SELECT team_abbrev, unnest(['20232024', '20242025', '20252026']) AS season
FROM (SELECT DISTINCT {_json_text_sql("teamAbbrev.default")} AS team_abbrev
      FROM ({_explode_items_sql(_LATEST_STANDINGS, "standings")}))
WHERE team_abbrev IS NOT NULL"""

ROSTER_COVERAGE = f"""
SELECT team_abbrev, season, count(doc_id) - count(reason) AS usable_docs,
       count(reason) AS rejected_docs,
       CASE WHEN count(doc_id) = 0 THEN 'absent' WHEN count(doc_id) = count(reason) THEN 'failed'
            ELSE 'loaded' END AS status
FROM ({_EXPECTED_ROSTERS}) LEFT JOIN ({_ROSTERS}) USING (team_abbrev, season)
GROUP BY team_abbrev, season"""

_LISTED_SKATERS = f"""
SELECT season, team_abbrev, {_json_integer_sql("id")} AS player_id
FROM ({_explode_items_sql(_ROSTERS, "forwards")} UNION ALL {_explode_items_sql(_ROSTERS, "defensemen")})
WHERE player_id IS NOT NULL"""

ROSTERED_PLAYERS = f"""
SELECT season, player_id, count(DISTINCT team_abbrev) AS n_teams
FROM ({_LISTED_SKATERS}) JOIN ({_EXPECTED_ROSTERS}) USING (team_abbrev, season)
GROUP BY season, player_id"""

ROSTER_FILES = rf"""
SELECT doc_id, season, team_abbrev, reason IS NULL AS usable,
       CASE WHEN reason IS NULL THEN json_array_length(doc, '$.forwards') END::INT AS n_forwards,
       CASE WHEN reason IS NULL THEN json_array_length(doc, '$.defensemen') END::INT AS n_defensemen
FROM ({_ROSTERS})
WHERE http_status = 200 AND regexp_matches(body, '\S')"""

GAME_LOG_ITEMS = rf"""
SELECT doc_id, item_no, game_type, player_id, season, {_json_integer_sql("gameId")} AS game_id,
       CASE WHEN regexp_full_match({_json_text_sql("gameDate")}, '\d\d\d\d-\d\d-\d\d')
            THEN TRY_CAST({_json_text_sql("gameDate")} AS DATE) END AS game_date,
       {_json_text_sql("teamAbbrev")} AS team_abbrev, {_json_text_sql("opponentAbbrev")} AS opponent_abbrev,
       {_json_text_sql("homeRoadFlag")} AS home_road_flag, {_json_integer_sql("goals")} AS goals,
       {_json_integer_sql("assists")} AS assists, {_json_integer_sql("shots")} AS shots, {_json_text_sql("toi")} AS toi,
       {_json_integer_sql("pim")} AS pim
FROM ({_explode_items_sql(_GAME_LOGS, "gameLog")})"""

LEADER_ITEMS = f"""
SELECT doc_id, item_no, season, game_type, {_json_integer_sql("id")} AS player_id,
       concat_ws(' ', {_json_text_sql("firstName.default")}, {_json_text_sql("lastName.default")}) AS name,
       {_json_text_sql("teamAbbrev")} AS team, {_json_text_sql("position")} AS position,
       {_json_text_sql("headshot")} AS headshot
FROM ({_explode_items_sql(VALIDATED_LEADERS, "goals")})"""

GAME_LOGS_TO_REFETCH = f"""
WITH fetches AS (SELECT season, player_id, reason FROM ({_GAME_LOGS}) WHERE game_type = 2)
SELECT season, player_id,
       (SELECT count(*) FROM fetches f
        WHERE f.season = r.season AND f.player_id = r.player_id) AS failed_fetches,
       (SELECT count(*) FROM game_logs g
        WHERE g.season = r.season AND g.player_id = r.player_id) AS stored_rows,
       (SELECT max(game_date) FROM game_logs g
        WHERE g.season = r.season AND g.player_id = r.player_id) AS last_stored_date
FROM ({ROSTERED_PLAYERS}) r
ANTI JOIN (SELECT * FROM fetches WHERE reason IS NULL) USING (season, player_id)"""

CANDIDATE_ITEMS = f"""
SELECT * FROM ({GAME_LOG_ITEMS}) SEMI JOIN ({ROSTERED_PLAYERS}) USING (season, player_id)
WHERE game_type = 2"""

_DEDUPLICATED_ITEMS = f"""
SELECT {GAME_COLUMNS} FROM ({CANDIDATE_ITEMS})
QUALIFY game_id IS NULL
     OR row_number() OVER (PARTITION BY player_id, game_id ORDER BY season, doc_id, item_no) = 1"""

GAMES_AFTER_LOAD = f"""
SELECT * FROM game_logs
UNION ALL SELECT * FROM ({_DEDUPLICATED_ITEMS}) ANTI JOIN game_logs USING (player_id, game_id)"""

GAMES_AFTER_INITIAL_LOAD = (
    f"SELECT * FROM ({_DEDUPLICATED_ITEMS}) WHERE game_id IS NOT NULL"
)

LOADED_GAMES_BY_CLUB = f"""
WITH clubs AS (
    SELECT {_json_text_sql("teamAbbrev.default")} AS team_abbrev, min(item_no) AS place
    FROM ({_explode_items_sql(_LATEST_STANDINGS, "standings")}) GROUP BY ALL),
units AS (
    SELECT row_number() OVER (ORDER BY season, place)::INT AS unit_no, season, team_abbrev
    FROM ({_EXPECTED_ROSTERS}) JOIN clubs USING (team_abbrev)),
players AS (
    SELECT season, player_id, min(unit_no) AS unit_no
    FROM ({_LISTED_SKATERS}) JOIN units USING (season, team_abbrev) GROUP BY ALL),
offered AS (SELECT season, player_id, count(*) AS offered FROM ({CANDIDATE_ITEMS}) GROUP BY ALL),
added AS (
    SELECT season, player_id, count(*) AS added
    FROM ({_DEDUPLICATED_ITEMS}) ANTI JOIN game_logs USING (player_id, game_id) GROUP BY ALL)
SELECT units.*, count(player_id) AS n_players, coalesce(sum(offered), 0)::BIGINT AS offered_rows,
       coalesce(sum(added), 0)::BIGINT AS added_rows,
       CASE WHEN 2 * units.unit_no <= (SELECT count(*) FROM units) THEN 1 ELSE 2 END AS run_no
FROM units LEFT JOIN (
    SELECT unit_no, player_id, offered, added FROM players
    LEFT JOIN offered USING (season, player_id) LEFT JOIN added USING (season, player_id)
) USING (unit_no)
GROUP BY units.unit_no, season, team_abbrev"""

LANDED_GAMES_BY_OUTCOME = f"""
SELECT season, count(*) AS n_items, count(*) FILTER (fate = 1) AS other_game_type,
       count(*) FILTER (fate = 2) AS not_rostered, count(*) FILTER (fate = 3) AS stored_or_repeated,
       count(*) FILTER (fate = 4) AS added
FROM (SELECT season,
             CASE WHEN game_type <> 2 THEN 1 WHEN n_teams IS NULL THEN 2 WHEN game_id IS NULL THEN 4
                  WHEN is_stored OR row_number() OVER (
                      PARTITION BY game_type, n_teams IS NULL, player_id, game_id
                      ORDER BY season, doc_id, item_no) > 1 THEN 3
                  ELSE 4 END AS fate
      FROM ({GAME_LOG_ITEMS})
      LEFT JOIN ({ROSTERED_PLAYERS}) USING (season, player_id)
      LEFT JOIN (SELECT DISTINCT player_id, game_id, true AS is_stored FROM game_logs)
           USING (player_id, game_id))
GROUP BY season"""

_SUCCESSFUL_RESPONSES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, doc_id, fetched_at::DATE AS day, body FROM {feed} "
    "WHERE http_status = 200"
    for feed in ("standings_docs", "roster_docs", "game_log_docs", "leaders_docs")
)

JSON_PATH_PROFILE = f"""
WITH RECURSIVE member AS (
    SELECT feed, doc_id, day, '$' AS path, value
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS value FROM ({_SUCCESSFUL_RESPONSES}))
    WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT feed, doc_id, day, path || coalesce('.' || names[place], '[]'), child
    FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place
          FROM (SELECT * EXCLUDE (value), json_keys(value) AS names,
                       json_extract(value, '$.*') || json_extract(value, '$[*]') AS children
                FROM member WHERE json_type(value) IN ('OBJECT', 'ARRAY')))
    WHERE len(names) = 0 OR NOT list_contains(names[place + 1:], names[place]))
SELECT feed, path,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN if(regexp_full_match(value, '-?[0-9]+'), 'integer', 'number')
            ELSE replace(lower(json_type(value)), 'varchar', 'string') END AS json_type,
       count(*) AS n_values, count(DISTINCT doc_id) AS n_docs,
       min(day) AS first_seen, max(day) AS last_seen
FROM member WHERE path <> '$' GROUP BY ALL"""
