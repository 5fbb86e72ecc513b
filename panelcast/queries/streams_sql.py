"""DuckDB reference SQL for the final output of the queries in ``streams``, written as batch queries."""

from __future__ import annotations

from panelcast.queries.feeds_sql import GAME_COLUMNS, CANDIDATE_ITEMS
from panelcast.queries.serving_sql import player_form_sql
from panelcast.queries.tables_sql import DEDUPLICATED_ARRIVALS, GAMES_WITH_ARRIVALS

INSERTED_ITEMS = f"""
SELECT doc_id, item_no, {GAME_COLUMNS}
FROM ({CANDIDATE_ITEMS}) ANTI JOIN game_logs USING (player_id, game_id)
QUALIFY game_id IS NULL
     OR row_number() OVER (PARTITION BY player_id, game_id ORDER BY doc_id, item_no) = 1"""

EMITTED_ARRIVALS = f"SELECT * EXCLUDE (n_arrivals) FROM ({DEDUPLICATED_ARRIVALS})"

FORM_WITH_ARRIVALS = player_form_sql(f"({GAMES_WITH_ARRIVALS})")

OPPONENT_AVERAGE_WITH_ARRIVALS = f"""
SELECT opponent_abbrev, count(*) AS n_rows, coalesce(avg(shots), 0) AS avg_shots
FROM ({GAMES_WITH_ARRIVALS}) WHERE opponent_abbrev IS NOT NULL GROUP BY opponent_abbrev"""

ROLLING_SHOTS_OF_ARRIVALS = f"""
SELECT player_id, game_id, game_date, shots,
       avg(shots) OVER (player ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS shots_rolling_5,
       avg(shots) OVER (player ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS shots_rolling_10,
       stddev_samp(shots) OVER (player ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
           AS shots_rolling_5_std
FROM ({DEDUPLICATED_ARRIVALS}) WHERE game_id IS NOT NULL
WINDOW player AS (PARTITION BY player_id ORDER BY game_date, game_id)"""

ARRIVALS_BY_DAY = """
SELECT received_date, count(*) AS n_rows, count(*) - count(game_id) AS null_game_id,
       count(*) - count(shots) AS null_shots,
       count(*) FILTER (received_date - game_date > 7) AS late_rows,
       max(received_date - game_date)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE AS received_date FROM game_log_arrivals)
GROUP BY received_date"""
