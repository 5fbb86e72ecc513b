"""Opponent ratings: shots allowed, adjusted for the strength of the shooters faced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from panelcast.functions.scalars import default_zero
from panelcast.operators.joins import LookupTable
from panelcast.session import get_shuffle_partitions, get_max_slice_rows


def fit_opponent_ratings(games: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ``shots = player's rate * opponent's factor`` by iterative proportional scaling.

    Games are aggregated once per player and opponent and cached partitioned by player, so an
    iteration shuffles only one partial sum per opponent and task. A factor above 1 means that a
    team allows more shots than the players it faces usually take.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    valid_games = games.filter(col("opponent_abbrev").isNotNull() & (col("shots") >= 0))
    spark, n_games = games.sparkSession, games.count()
    n_partitions = min(
        get_shuffle_partitions(spark), 1 + n_games // get_max_slice_rows(spark, n_games)
    )
    matchups = (
        valid_games.groupBy("player_id", "opponent_abbrev")
        .agg(
            count("*").alias("games"), F.sum(col("shots").cast("double")).alias("shots")
        )
        .repartition(n_partitions, "player_id")
        .sortWithinPartitions("player_id")
        .persist()
    )
    try:
        ratings = _run_scaling_iteration(matchups.withColumn("factor", lit(1.0)))
        for _ in range(iterations - 1):
            ratings = _run_scaling_iteration(ratings.join_to(matchups, "player_id"))
    finally:
        matchups.unpersist()
    return ratings.rows


def _run_scaling_iteration(matchups: DataFrame) -> LookupTable:
    """Update player rates from the current ``factor``, then opponent factors from those rates."""
    player_window = Window.partitionBy("player_id")
    exposure = F.sum(col("games") * col("factor")).over(player_window)
    rate = try_divide(F.sum("shots").over(player_window), exposure)
    with_rates = matchups.withColumn("rate", default_zero(rate))

    expected_shots = F.sum(col("games") * col("rate"))
    ratings = with_rates.groupBy("opponent_abbrev").agg(
        F.sum("games").alias("n_rows"),
        (F.sum("shots") / F.sum("games")).alias("avg_shots"),
        coalesce(try_divide(F.sum("shots"), expected_shots), lit(1.0)).alias("factor"),
    )
    return LookupTable(ratings, "opponent_abbrev", few=True)
