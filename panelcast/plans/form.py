"""Player and opponent statistics as of the latest game, used as inputs at prediction time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    format_string,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.functions.scalars import default_zero
from panelcast.league import LOGO_URL_TEMPLATE, LONG_FORM, SHORT_FORM
from panelcast.operators.joins import prefilter_by_keys
from panelcast.operators.keys import top_n_per_key

RECENCY_ORDER = ("game_date", "game_id", "shots")


def get_recent_games(
    games: DataFrame, limit: int = LONG_FORM, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each player's latest games, with ``recency`` 1 for the newest. Null dates sort last."""
    newest_first = [desc_nulls_last(column) for column in RECENCY_ORDER]
    projected_df = games.select("player_id", *RECENCY_ORDER, *keep)
    return top_n_per_key(projected_df, ["player_id"], newest_first, limit, "recency")


def player_history(
    games: DataFrame, players: DataFrame, limit: int = LONG_FORM
) -> DataFrame:
    """Return the date and shots of the latest games for each ``player_id`` in ``players``."""
    recent_games = get_recent_games(
        prefilter_by_keys(games, players, ["player_id"]), limit
    )
    matched_df = recent_games.join(
        players.select("player_id").distinct(), "player_id", "left_semi"
    )
    return matched_df.select("player_id", "recency", "game_date", "shots")


def get_player_history(
    games: DataFrame, player_id: int, limit: int = LONG_FORM
) -> DataFrame:
    """Return one player's latest games, newest first. The filter is pushed down to the scan."""
    recent_games = get_recent_games(games.filter(col("player_id") == player_id), limit)
    return recent_games.orderBy("recency").select("game_date", "shots")


def form_aggregates() -> list[Column]:
    """Return the aggregates that compute a player's form from ``get_recent_games`` output."""
    short_window_shots = when(col("recency") <= SHORT_FORM, col("shots"))
    return [
        F.max("game_date").alias("last_game_date"),
        avg(short_window_shots).alias("shots_rolling_5"),
        avg("shots").alias("shots_rolling_10"),
        stddev_samp(short_window_shots).alias("shots_rolling_5_std"),
    ]


def compute_latest_form(games: DataFrame) -> DataFrame:
    """Compute each player's rolling shot features for their next, unplayed game."""
    return get_recent_games(games).groupBy("player_id").agg(*form_aggregates())


def games_played(games: DataFrame) -> DataFrame:
    """Count the stored game rows for each player."""
    return games.groupBy("player_id").agg(count("*").alias("n_games"))


def compute_current_form(games: DataFrame) -> DataFrame:
    """Join ``compute_latest_form`` output with each player's game count."""
    return games_played(games).join(compute_latest_form(games), "player_id")


def aggregate_shots_against(games: DataFrame, *group_columns: str) -> DataFrame:
    """Compute additive aggregates per opponent: row count, non-null shots count and total shots."""
    valid_df = games.filter(col("opponent_abbrev").isNotNull())
    return valid_df.groupBy("opponent_abbrev", *group_columns).agg(
        count("*").alias("n_rows"),
        count("shots").alias("n_values"),
        F.sum(col("shots").cast("double")).alias("total_shots"),
    )


def mean_shots_against() -> Column:
    """Return the mean shots from ``aggregate_shots_against`` output, or 0 if there are no values."""
    return default_zero(try_divide("total_shots", "n_values"))


def compute_opponent_average(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute all-time mean shots per player-game against each team and any other opponent code."""
    team_names = teams.select(col("abbrev").alias("opponent_abbrev"), "name")
    return team_names.join(
        aggregate_shots_against(games), "opponent_abbrev", "full"
    ).select(
        "opponent_abbrev",
        "name",
        default_zero("n_rows").alias("n_rows"),
        mean_shots_against().alias("avg_shots"),
    )


def team_directory(
    teams: DataFrame, logo_url_template: str = LOGO_URL_TEMPLATE
) -> DataFrame:
    """Return each team's abbreviation, name and logo URL."""
    return teams.select(
        "abbrev", "name", format_string(logo_url_template, "abbrev").alias("logo")
    )
