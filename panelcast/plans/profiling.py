"""Profiling of features and shot counts, for validating the data before training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from panelcast.functions.scalars import default_zero, rmse
from panelcast.league import LABEL, LONG_FORM, MODEL_INPUTS, UNUSED_FEATURES
from panelcast.models.linear import Moments, compute_moments_by_group
from panelcast.operators.layout import unpivot_cases
from panelcast.operators.trailing import lag_measure, with_trailing_measures
from panelcast.plans.features import BY_OPPONENT, BY_PLAYER, select_through_shots
from panelcast.sources.tables import create_local_dataframe

PROFILED_COLUMNS = (*MODEL_INPUTS, *UNUSED_FEATURES, LABEL)


def profile_features(
    features: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute null counts, mean, sample standard deviation and range per season and column."""

    def summary_stats(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {
            "n_values": count(value),
            "n_nulls": count("*") - count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    summaries = unpivot_cases(
        "feature", {name: summary_stats(name) for name in columns}
    )
    return features.groupBy("season_x").agg(summaries)


def compute_feature_correlations(
    features: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Moments are aggregated once per null pattern; each pair then merges the patterns in which both
    of its columns are non-null.
    """
    not_null_mask = struct(*(col(name).isNotNull().alias(name) for name in columns))
    filled_df = features.withColumn("known", not_null_mask).fillna(0, list(columns))
    moments_by_mask = compute_moments_by_group(filled_df, "known", columns)

    results = []
    for a, b in combinations(sorted(columns), 2):
        complete_moments = (
            moments for mask, moments in moments_by_mask.items() if mask[a] and mask[b]
        )
        pair_moments = sum(complete_moments, Moments.empty(columns))
        results.append((a, b, pair_moments.n_rows, pair_moments.correlation(a, b)))
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double"
    return create_local_dataframe(features.sparkSession, results, schema)


def sweep_window_lengths(games: DataFrame, max_length: int = 20) -> DataFrame:
    """Compute the per-season RMSE of rolling-mean shot forecasts over 1 to ``max_length`` games.

    Every length is scored on the same rows: those where a one-game mean exists. Sums and counts
    are accumulated from the previous length instead of re-aggregating the whole frame.
    """
    lengths = range(1, max_length + 1)
    lag_measures = {f"shots_{n}": lag_measure("shots", n) for n in lengths}
    lagged_df = with_trailing_measures(
        select_through_shots(games), {BY_PLAYER: lag_measures}
    )

    scored_df = lagged_df.dropna(subset=["shots", "shots_1"])
    scored_df = scored_df.selectExpr("*", "0D AS total_0", "0 AS known_0")
    for n in lengths:
        scored_df = scored_df.selectExpr(
            "*",
            f"total_{n - 1} + coalesce(shots_{n}, 0) AS total_{n}",
            f"known_{n - 1} + int(shots_{n} IS NOT NULL) AS known_{n}",
        )
    errors = {
        n: {"n_rows": count("*"), "rmse": rmse("shots", expr(f"total_{n} / known_{n}"))}
        for n in lengths
    }
    return scored_df.groupBy("season").agg(unpivot_cases("window_length", errors))


def measure_opponent_leakage(games: DataFrame) -> DataFrame:
    """Measure same-game leakage in the opponent feature, per opponent and season."""
    offsets = range(1, LONG_FORM + 1)
    lag_measures = {
        f"{c}_{n}": lag_measure(c, n) for c in ("game_id", "game_date") for n in offsets
    }
    valid_df = games.filter(col("opponent_abbrev").isNotNull())
    projected_df = valid_df.select("opponent_abbrev", *BY_OPPONENT.order, "season")

    def count_matching_lags(column: str) -> Column:
        return sum(
            when(col(f"{column}_{n}") == col(column), 1).otherwise(0) for n in offsets
        )

    match_counts = with_trailing_measures(
        projected_df, {BY_OPPONENT: lag_measures}
    ).withColumns(
        {
            "same_game": count_matching_lags("game_id"),
            "same_date": count_matching_lags("game_date"),
        }
    )
    return match_counts.groupBy("opponent_abbrev", "season").agg(
        count("*").alias("n_rows"),
        count_if(col("same_game") > 0).alias("leaking_rows"),
        avg("same_game").alias("mean_same_game"),
        avg("same_date").alias("mean_same_date"),
    )


def shot_count_distribution(games: DataFrame, max_count: int = 10) -> DataFrame:
    """Compare observed shot count frequencies with those expected under a per-player-season Poisson.

    The ``max_count`` bin covers that many shots or more.
    """
    shot_counts = range(max_count + 1)
    capped_shots = least("shots", lit(max_count))
    player_seasons = (
        games.filter(col("shots") >= 0)
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("n_rows"),
            avg("shots").alias("rate"),
            *(count_if(capped_shots == k).alias(f"observed_{k}") for k in shot_counts),
        )
    )
    rate = col("rate")
    probabilities = [
        exp(-rate) * rate**k / float(math.factorial(k)) for k in range(max_count)
    ]
    probabilities.append(greatest(1 - sum(probabilities), lit(0.0)))
    frequencies = {
        k: {
            "observed": default_zero(F.sum(f"observed_{k}")),
            "expected": default_zero(F.sum(col("n_rows") * probabilities[k])),
        }
        for k in shot_counts
    }
    return player_seasons.agg(unpivot_cases("shot_count", frequencies))
