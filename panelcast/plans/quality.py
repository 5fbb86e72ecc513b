"""Data quality checks on the stored tables for invalid, duplicated or missing feature inputs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    when,
)

from panelcast.functions.parsing import parse_clock_seconds
from panelcast.functions.scalars import (
    default_zero,
    flag_in,
    map_period_to_year,
    nan_to_null,
)
from panelcast.league import ALL_SITUATIONS, HOME, PRIOR_SEASON, ROAD
from panelcast.operators.salting import SaltPlan
from panelcast.session import get_shuffle_partitions
from panelcast.sources.schemas import GAME_COLUMNS, SEASON_TOTAL_COLUMNS

# Seasons fully covered by both the game logs and the season exports, mapped to their start years.
FINISHED_SEASONS = {"20232024": 2023, "20242025": 2024}

_TOTALS_KEY = ["playerid", "season"]

# Limits task size, since a task holds all its distinct rows in memory to count duplicates.
_ROWS_PER_TASK = 250_000


def check_game_log_quality(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per season. A row may fail several checks."""
    failure_conditions = {
        "null_game_id": col("game_id").isNull(),
        "null_game_date": col("game_date").isNull(),
        "bad_shots": col("shots").isNull() | (col("shots") < 0),
        "bad_toi": parse_clock_seconds(col("toi")).isNull(),
        "bad_flag": flag_in(col("home_road_flag"), (HOME, ROAD)) == 0,
    }
    row_count = col("count")
    distinct_rows = _count_duplicates(games.select(*GAME_COLUMNS))
    per_opponent = distinct_rows.groupBy("season", "opponent_abbrev").agg(
        F.sum(row_count).alias("n_rows"),
        *(
            F.sum(when(failed, row_count).otherwise(0)).alias(name)
            for name, failed in failure_conditions.items()
        ),
        F.sum(row_count - 1).alias("repeated_rows"),
    )
    with_teams = per_opponent.join(
        teams, col("opponent_abbrev") == col("abbrev"), "left"
    )
    unknown_count = when(col("abbrev").isNull(), col("n_rows")).otherwise(0)
    count_columns = ("n_rows", *failure_conditions, "unknown_opponent", "repeated_rows")
    per_season = with_teams.withColumn("unknown_opponent", unknown_count).groupBy(
        "season"
    )
    return per_season.agg(*(F.sum(name).alias(name) for name in count_columns))


def summarize_seasons(games: DataFrame) -> DataFrame:
    """Compute per-season control totals that a rewrite of the game table must preserve."""
    return games.groupBy("season").agg(
        count("*").alias("n_rows"),
        countDistinct("player_id").alias("n_players"),
        F.sum("shots").alias("total_shots"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def find_duplicate_season_keys(
    totals: DataFrame, games: DataFrame, season_map: Mapping[str, int] = PRIOR_SEASON
) -> DataFrame:
    """Find duplicate player-season keys in the totals and count the rows added by join fan-out."""
    valid_totals = totals.dropna(subset=_TOTALS_KEY)
    key_counts = valid_totals.groupBy(_TOTALS_KEY).agg(count("*").alias("n_rows"))
    duplicates = _with_log_row_counts(
        key_counts.filter(col("n_rows") > 1), games, season_map
    )
    return duplicates.withColumn(
        "extra_feature_rows", col("log_rows") * (col("n_rows") - 1)
    )


def diff_season_totals(
    old: DataFrame,
    new: DataFrame,
    games: DataFrame,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Return player-seasons whose rows or duplicate counts differ between two totals versions."""

    def normalize(totals: DataFrame, is_new: bool) -> DataFrame:
        rows = totals.select(*SEASON_TOTAL_COLUMNS).dropna(subset=_TOTALS_KEY)
        cleaned_doubles = {
            name: nan_to_null(col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
        return rows.withColumns({**cleaned_doubles, "is_new": lit(is_new)})

    grouped = (
        normalize(old, False).union(normalize(new, True)).groupBy(*SEASON_TOTAL_COLUMNS)
    )
    from_new = col("is_new")
    row_counts = grouped.agg(
        count_if(~from_new).alias("old"), count_if(from_new).alias("new")
    )
    per_key = row_counts.groupBy(_TOTALS_KEY).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        bool_or(col("old") != col("new")).alias("differs"),
    )
    change_type = when(col("old_rows") == 0, "added").when(
        col("new_rows") == 0, "removed"
    )
    changed_keys = per_key.filter("differs").select(
        *_TOTALS_KEY,
        change_type.otherwise("changed").alias("change"),
        "old_rows",
        "new_rows",
    )
    return _with_log_row_counts(changed_keys, games, season_map)


def reconcile_season_totals(
    games: DataFrame,
    exported_totals: DataFrame,
    start_years: Mapping[str, int] = FINISHED_SEASONS,
) -> DataFrame:
    """Reconcile each player-season's games and shots with the export's all-situation totals."""
    log_totals = (
        games.filter(col("season").isin(list(start_years)))
        .groupBy(
            "player_id",
            map_period_to_year(col("season"), start_years).alias("start_year"),
        )
        .agg(
            count("*").alias("log_games"),
            default_zero(F.sum("shots")).alias("log_shots"),
        )
    )
    csv_totals = (
        exported_totals.filter(col("situation") == ALL_SITUATIONS)
        .filter(
            col("playerid").isNotNull() & col("season").isin(list(start_years.values()))
        )
        .groupBy(col("playerid").alias("player_id"), col("season").alias("start_year"))
        .agg(
            F.max("games_played").alias("csv_games"),
            F.max("i_f_shotsongoal").alias("csv_shots"),
        )
    )
    totals_match = (col("log_games") == col("csv_games")) & (
        col("log_shots") == col("csv_shots")
    )
    status = (
        when(col("exported").isNull(), "only_logs")
        .when(col("log_games").isNull(), "only_csv")
        .when(totals_match, "agree")
        .otherwise("differ")
    )
    flagged_csv_totals = csv_totals.withColumn("exported", lit(True))
    joined = log_totals.join(flagged_csv_totals, ["player_id", "start_year"], "full")
    return joined.withColumn("status", status).drop("exported")


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``count``, scaling the partition count to the input size.

    Heavily duplicated rows (hot keys) are pre-aggregated map-side so they do not skew one task.
    """
    columns, n_rows = df.columns, df.count()
    n_partitions = math.ceil(n_rows / _ROWS_PER_TASK)
    if n_partitions <= get_shuffle_partitions(df.sparkSession):
        return df.groupBy(columns).count()

    def repartition_and_count(subset: DataFrame) -> DataFrame:
        return (
            subset.select(columns)
            .repartition(n_partitions, *columns)
            .groupBy(columns)
            .count()
        )

    salt_plan = SaltPlan.find(df, columns, "_salt", n_rows)
    if not salt_plan:
        return repartition_and_count(df)
    salted = salt_plan.scatter(df, lit(0))
    hot_key_counts = salted.filter(salt_plan.is_hot()).groupBy(columns).count()
    return repartition_and_count(salted.filter(~salt_plan.is_hot())).union(
        hot_key_counts
    )


def _with_log_row_counts(
    keys: DataFrame, games: DataFrame, season_map: Mapping[str, int]
) -> DataFrame:
    """Add ``log_rows``, the number of game log rows that join to each player-season."""
    log_counts = games.groupBy(
        col("player_id").alias("playerid"),
        map_period_to_year(col("season"), season_map).alias("season"),
    ).agg(count("*").alias("log_rows"))
    return keys.join(log_counts, _TOTALS_KEY, "left").fillna(0, ["log_rows"])
