"""Queries that read, validate and ingest the JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.jobs import club_loading, loading
from panelcast.league import SEASONS
from panelcast.operators.layout import ensure_parallelism
from panelcast.plans import crawl, inventory, search
from panelcast.queries.common import copy_game_table, inputs
from panelcast.sources.feeds import ALL_FEEDS, ROSTERS
from panelcast.sources.landing import read_landing, write_landing
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import read_input


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed responses and return each with its rejection reason."""
    quarantine = loading.quarantine_documents(
        spark, data_dir, new_scratch_location(spark, "quarantine").path
    )
    return quarantine.select("feed", "doc_id", "http_status", "reason")


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster load status for each current club and configured season."""
    return crawl.roster_coverage(
        *inputs(spark, data_dir, "standings_docs", "roster_docs")
    )


def rostered_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per skater and season for the current clubs."""
    return crawl.rostered_players(
        *inputs(spark, data_dir, "standings_docs", "roster_docs")
    )


def flatten_game_log_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid game-log responses into one typed row per game."""
    docs = read_input(spark, data_dir, "game_log_docs")
    return crawl.flatten_game_logs(ensure_parallelism(docs, "doc_id"))


def flatten_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid goal leaders responses into one row per player, in feed order."""
    return search.flatten_leaders(read_input(spark, data_dir, "leaders_docs"))


def feed_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path in the four feeds, with its types and first and last seen dates."""
    return inventory.profile_json_paths(
        (feed, read_input(spark, data_dir, feed.name)) for feed in ALL_FEEDS
    )


def game_logs_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rostered player-seasons without a valid game log, for the next crawl to refetch."""
    docs, games = inputs(spark, data_dir, "game_log_docs", "game_logs")
    return crawl.game_logs_to_refetch(rostered_players(spark, data_dir), docs, games)


def read_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write roster responses to a landing zone and summarize each file using only that directory tree."""
    landing_path = new_scratch_location(spark, "landing").path
    write_landing(read_input(spark, data_dir, "roster_docs"), landing_path, ROSTERS)
    return crawl.roster_sizes(read_landing(spark, landing_path, ROSTERS))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, counting per season the landed games to insert and those to skip, by reason."""
    docs, games = inputs(spark, data_dir, "game_log_docs", "game_logs")
    rostered = rostered_players(spark, data_dir)
    return crawl.load_preview(ensure_parallelism(docs, "doc_id"), rostered, games)


def ingest_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feeds into a copy of the game table and return the updated table."""
    rejects_path = new_scratch_location(spark, "rejects").path
    return loading.ingest_game_logs(
        spark, data_dir, copy_game_table(spark, data_dir), rejects_path
    )


def ingest_game_logs_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an initial load after one season, resume it, and return the rows with a non-null game ID."""
    paths = (
        data_dir,
        new_scratch_location(spark, "games").path,
        new_scratch_location(spark, "rejects").path,
    )
    loading.ingest_game_logs(spark, *paths, load_id="first", stop_after=SEASONS[0])
    games = loading.ingest_game_logs(spark, *paths, load_id="first")
    return games.filter(col("game_id").isNotNull())


def ingest_progress_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a per-club load halfway, resume it in a second run, and return the progress table."""
    rejects_path = new_scratch_location(spark, "rejects").path
    progress_path = new_scratch_location(spark, "progress").path
    paths = (data_dir, copy_game_table(spark, data_dir), rejects_path, progress_path)
    n_units = crawl.load_units(read_input(spark, data_dir, "standings_docs")).count()
    club_loading.ingest_by_club(spark, *paths, stop_after=n_units // 2)
    return club_loading.ingest_by_club(spark, *paths)
