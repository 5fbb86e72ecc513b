"""Pre-game features: player form, opponent shots allowed and prior-season rates.

Rolling windows span seasons. Every row counts towards the window frame, including duplicates and
rows with null values, and a row's own result is never used in its features.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_first, stddev_samp, when

from panelcast.functions.parsing import parse_clock_seconds
from panelcast.functions.scalars import (
    flag_equals,
    flag_in,
    map_period_to_year,
    nan_to_null,
    per_game,
    to_minutes,
)
from panelcast.league import (
    FORWARD_POSITIONS,
    HOME,
    LONG_FORM,
    PRIOR_SEASON,
    SHORT_FORM,
)
from panelcast.operators.joins import skew_safe_left_join
from panelcast.operators.keys import top_n_per_key
from panelcast.operators.slicing import HistorySpec
from panelcast.operators.trailing import (
    ROW_NUMBER,
    WindowMeasures,
    preceding,
    with_trailing_measures,
)
from panelcast.sources.schemas import FEATURE_COLUMNS, GAME_COLUMNS
from panelcast.sources.storage import materialize

BY_PLAYER = HistorySpec("player_id", ("game_date", "game_id"))
BY_OPPONENT = HistorySpec("opponent_abbrev", ("game_date", "player_id", "game_id"))

FORM_COLUMNS = ("shots_rolling_5", "shots_rolling_10", "shots_rolling_5_std")

# Maps each prior-season rate to the season total that is divided by games played.
PRIOR_RATES = {
    "prev_shots_per_game": "i_f_shotsongoal",
    "prev_high_danger_per_game": "i_f_highdangershots",
    "prev_xgoals_per_game": "i_f_xgoals",
}


def shot_form_measures(frame=preceding) -> WindowMeasures:
    """Return the short- and long-window mean shots and the short-window standard deviation."""
    return {
        "shots_rolling_5": frame(avg("shots"), SHORT_FORM),
        "shots_rolling_10": frame(avg("shots"), LONG_FORM),
        "shots_rolling_5_std": frame(stddev_samp("shots"), SHORT_FORM),
    }


def select_through_shots(games: DataFrame) -> DataFrame:
    """Select the game columns through ``shots``. Later ones only break ties between equal shots."""
    return games.select(*GAME_COLUMNS[: GAME_COLUMNS.index("shots") + 1])


def build_features(
    games: DataFrame,
    season_totals: DataFrame,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Build the 33-column feature table, with one row per game and matching prior-season row.

    The games are shuffled twice, by opponent and then by player; the join reuses the second shuffle.
    """
    measures_by_history = {
        BY_OPPONENT: _opponent_form_measures(),
        BY_PLAYER: _player_form_measures(),
    }
    return _features(games, measures_by_history, season_totals, season_map)


def player_features(
    games: DataFrame,
    season_totals: DataFrame,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Build the feature table without the opponent feature, using only each player's own rows.

    No shuffle is needed if both tables are bucketed by player with the same number of buckets.
    """
    return _features(
        games, {BY_PLAYER: _player_form_measures()}, season_totals, season_map
    )


def prior_season_rates(
    games: DataFrame,
    season_totals: DataFrame,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Return the prior-season per-game rates and position for each player-season in ``games``."""
    player_seasons = materialize(
        games.select("player_id", "season").distinct(), "player-seasons"
    )
    return _with_prior_season(
        player_seasons, player_seasons, season_totals, season_map
    ).select("player_id", "season", "prev_season", *PRIOR_RATES, "is_forward")


def player_rolling_shots(games: DataFrame) -> DataFrame:
    """Compute each player's rolling shot statistics before each game."""
    rolling_df = with_trailing_measures(
        select_through_shots(games),
        {BY_PLAYER: {"game_no": ROW_NUMBER, **shot_form_measures()}},
    )
    return rolling_df.select(
        "player_id", "game_no", "game_id", "game_date", "shots", *FORM_COLUMNS
    )


def player_rolling_ice_time(games: DataFrame) -> DataFrame:
    """Compute each game's time on ice and the player's rolling mean minutes before that game."""
    measures = {"game_no": ROW_NUMBER, **_ice_time_measures()}
    rolling_df = with_trailing_measures(
        games.select(*GAME_COLUMNS), {BY_PLAYER: measures}
    )
    return rolling_df.withColumns(_ice_time_columns()).select(
        "player_id",
        "game_no",
        "game_id",
        "game_date",
        "toi",
        *_ice_time_columns(),
        "toi_rolling_5",
    )


def opponent_rolling_rows(games: DataFrame) -> DataFrame:
    """Compute the mean shots over the previous ten player rows against the same opponent.

    The window counts rows, not games. It includes teammates from the same game, so this feature
    has target leakage. ``opponent_rolling_games`` does not.
    """
    rolling_df = with_trailing_measures(
        select_through_shots(games), {BY_OPPONENT: _opponent_form_measures()}
    )
    return rolling_df.select(
        "opponent_abbrev", *BY_OPPONENT.order, "shots", *_opponent_form_measures()
    )


def opponent_rolling_games(games: DataFrame) -> DataFrame:
    """Compute each opponent's shots allowed per game and the mean over its previous ten games."""
    valid_df = games.dropna(subset=["opponent_abbrev", "game_id"])
    game_totals = valid_df.groupBy("opponent_abbrev", "game_id").agg(
        F.min("game_date").alias("game_date"),
        count("*").alias("player_rows"),
        F.sum("shots").alias("shots_allowed"),
    )
    history = HistorySpec("opponent_abbrev", ("game_date", "game_id"))
    measures = {"shots_allowed_10_games": preceding(avg("shots_allowed"), LONG_FORM)}
    return with_trailing_measures(
        materialize(game_totals, "whole-games"), {history: measures}
    )


def history_ends(games: DataFrame, history: HistorySpec) -> DataFrame:
    """Return the latest rows per key that the next row's window needs; ``recency`` 1 is the last."""
    descending_order = [
        desc_nulls_first(column) for column in history.then_by(games.columns).order
    ]
    return top_n_per_key(games, [history.key], descending_order, LONG_FORM, "recency")


def _features(
    games: DataFrame,
    measures_by_history: Mapping[HistorySpec, WindowMeasures],
    season_totals: DataFrame,
    season_map: Mapping[str, int],
) -> DataFrame:
    enriched_df = with_trailing_measures(
        games.select(*GAME_COLUMNS), measures_by_history
    ).withColumns(
        {**_ice_time_columns(), "is_home": flag_equals(col("home_road_flag"), HOME)}
    )
    joined_df = _with_prior_season(enriched_df, games, season_totals, season_map)
    renamed_df = joined_df.withColumnRenamed("season", "season_x")
    return renamed_df.select(
        *(column for column in FEATURE_COLUMNS if column in renamed_df.columns)
    )


def _with_prior_season(
    df: DataFrame,
    games: DataFrame,
    season_totals: DataFrame,
    season_map: Mapping[str, int],
) -> DataFrame:
    """Left join prior-season totals, rates and ``is_forward`` onto ``df``, derived from ``games``.

    Unmatched rows are kept with null rates; duplicate totals produce one output row per match.
    """
    join_keys = {
        "player_id": col("player_id"),
        "prev_season": map_period_to_year(col("season"), season_map),
    }
    is_joinable = col("playerid").isNotNull() & col("season").isin(
        list(season_map.values())
    )
    prior_totals = season_totals.filter(is_joinable).select(
        col("playerid").alias("player_id"),
        col("season").alias("prev_season"),
        "playerid",
        col("season").alias("season_y"),
        "position",
        "games_played",
        *(
            nan_to_null(col(name)).alias(name)
            for name in (*PRIOR_RATES.values(), "icetime")
        ),
    )
    joined_df = skew_safe_left_join(
        df.withColumns(join_keys),
        prior_totals,
        list(join_keys),
        games.withColumns(join_keys),
    )

    games_played = col("games_played")
    rates = {
        rate: per_game(col(total), games_played) for rate, total in PRIOR_RATES.items()
    }
    is_forward = flag_in(col("position"), FORWARD_POSITIONS)
    return joined_df.withColumns({**rates, "is_forward": is_forward})


def _ice_time_columns() -> dict[str, Column]:
    seconds = parse_clock_seconds(col("toi"))
    return {"toi_seconds": seconds, "toi_minutes": to_minutes(seconds)}


def _ice_time_measures() -> WindowMeasures:
    return {
        "toi_rolling_5": preceding(avg(_ice_time_columns()["toi_minutes"]), SHORT_FORM)
    }


def _player_form_measures() -> WindowMeasures:
    return {**shot_form_measures(), **_ice_time_measures()}


def _opponent_form_measures() -> WindowMeasures:
    known_opponent_shots = when(col("opponent_abbrev").isNotNull(), col("shots"))
    return {
        "opponent_shots_allowed_10": preceding(avg(known_opponent_shots), LONG_FORM)
    }
