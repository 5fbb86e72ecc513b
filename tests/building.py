"""Factories for small test tables. All players, teams and results in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.schemas import column_names
from panelcast.sources.tables import create_local_dataframe

OPENING_DAY = date(2024, 10, 1)
NOON = datetime(2026, 2, 1, 12)


def table(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_local_dataframe(
        spark, [[row.get(c) for c in column_names(schema)] for row in rows], schema
    )


def append_parquet(spark: SparkSession, path, schema: str, rows: Iterable[dict]) -> str:
    """Append ``rows`` to a Parquet directory and return its path."""
    table(spark, schema, rows).coalesce(2).write.mode("append").parquet(str(path))
    return str(path)


def make_game(player_id: int, game_number: int, shots: int | None, **overrides) -> dict:
    """Build a player-game row with id ``game_number``, dated that many days after opening day."""
    return {
        "player_id": player_id,
        "season": "20242025",
        "game_id": game_number,
        "game_date": OPENING_DAY + timedelta(days=game_number),
        "team_abbrev": "AAA",
        "opponent_abbrev": "BBB",
        "home_road_flag": "H",
        "shots": shots,
        "toi": "10:00",
        **overrides,
    }


def make_arrival(arrival_id: int, *args, **overrides) -> dict:
    """Build a ``make_game`` row with arrival metadata."""
    return {
        "arrival_id": arrival_id,
        "received_at": NOON,
        **make_game(*args, **overrides),
    }


def make_response(doc_id: int, body: str | None, **overrides) -> dict:
    """Build a successful feed response row."""
    return {
        "doc_id": doc_id,
        "fetched_at": NOON,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_request(
    request_id: int, player_id: str | None, opponent="BBB", flag="H", at=NOON
) -> dict:
    """Build a prediction request row."""
    return {
        "request_id": request_id,
        "requested_at": at,
        "player_id": player_id,
        "opponent_abbrev": opponent,
        "home_road_flag": flag,
    }
