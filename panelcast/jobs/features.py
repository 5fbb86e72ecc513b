"""Jobs that keep the feature table in sync with the game table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs.feature_table import FeatureTable
from panelcast.league import PRIOR_SEASON
from panelcast.plans.features import player_features
from panelcast.session import get_shuffle_partitions
from panelcast.sources import schemas
from panelcast.sources.bucketed import read_bucketed, replace_bucketed
from panelcast.sources.game_table import GameTable
from panelcast.sources.tables import read_table, replace_table


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table using the 33-column feature schema."""
    return read_table(spark, path, schemas.FEATURES)


def build_features(
    spark: SparkSession,
    games: str,
    totals: str,
    target: str,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Overwrite the feature table TARGET with features built from the tables GAMES and TOTALS."""
    FeatureTable(spark, games, totals, target, season_map).rebuilt().publish()
    return read_features(spark, target)


def refresh_features(
    spark: SparkSession,
    games: str,
    totals: str,
    target: str,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Incrementally refresh the feature table TARGET with the new loads in GAMES.

    Only quarters affected by a new game, however late it arrives, are recomputed, and they are
    replaced atomically. Merging or compacting GAMES does not trigger a refresh. Any change other
    than new loads causes a full rebuild. If nothing has changed, the job is a no-op.
    """
    if staged_update := FeatureTable(
        spark, games, totals, target, season_map
    ).refreshed():
        staged_update.publish()
    return read_features(spark, target)


def bucket_by_player(
    spark: SparkSession,
    games: str,
    totals: str,
    bucketed_games: str,
    bucketed_totals: str,
    buckets: int | None = None,
) -> int:
    """Overwrite BUCKETED_GAMES and BUCKETED_TOTALS with GAMES and TOTALS bucketed by player.

    This shuffles once up front so that per-player operations on the copies need no shuffle.
    BUCKETS defaults to the number of shuffle partitions. Returns the number of buckets.
    """
    buckets = buckets or get_shuffle_partitions(spark)
    replace_bucketed(
        GameTable(spark, games).read(), bucketed_games, "player_id", buckets
    )
    season_totals = read_table(spark, totals, schemas.SEASON_TOTALS)
    replace_bucketed(season_totals, bucketed_totals, "playerid", buckets)
    return buckets


def build_player_features(
    spark: SparkSession,
    games: str,
    totals: str,
    target: str,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Overwrite the table TARGET with rolling form and prior-season rates per player and game.

    No shuffle is needed if GAMES and TOTALS were written by ``bucket_by_player``.
    """
    game_logs = read_bucketed(spark, games, schemas.GAME_LOGS)
    season_totals = read_bucketed(spark, totals, schemas.SEASON_TOTALS)
    return replace_table(player_features(game_logs, season_totals, season_map), target)
