"""Queries that maintain and audit the game table and the season totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from panelcast.functions.parsing import parse_decimal
from panelcast.jobs import loading
from panelcast.league import FIVE_ON_FIVE
from panelcast.operators.layout import ensure_parallelism
from panelcast.plans import arrivals, quality
from panelcast.queries.common import copy_game_table, inputs
from panelcast.sources.csv_files import CsvFiles, WholeFiles
from panelcast.sources.schemas import SEASON_TOTAL_COLUMNS, SEASON_TOTALS
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import get_input_path, read_input, replace_table
from panelcast.sources.text_files import write_files


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the arrivals, keeping the first row for each player-game."""
    return arrivals.first_arrivals(read_input(spark, data_dir, "game_log_arrivals"))


def append_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new arrivals to a copy of the game table and return the inserted rows."""
    arrivals_path = get_input_path(data_dir, "game_log_arrivals")
    return loading.append_new_games(
        spark, arrivals_path, copy_game_table(spark, data_dir)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections discarded by the first-write-wins policy."""
    return arrivals.ignored_corrections(
        *inputs(spark, data_dir, "game_log_arrivals", "game_logs")
    )


def compact_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the game table and summarize the result by season."""
    return quality.summarize_seasons(
        loading.compact_game_logs(spark, copy_game_table(spark, data_dir))
    )


def game_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per season, the stored rows with data quality issues that would break or distort the features."""
    return quality.check_game_log_quality(
        *inputs(spark, data_dir, "game_logs", "teams")
    )


def read_season_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the season CSV files into one typed table covering all game situations."""
    csv_files = CsvFiles(read_input(spark, data_dir, "season_csv_lines"), SEASON_TOTALS)
    return csv_files.read(keep=("file_name", "line_no"))


def ingest_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the season totals with the export's five-on-five records and return it."""
    lines = read_input(spark, data_dir, "season_csv_lines")
    target_path = _copy_totals_table(spark, data_dir)
    return loading.store_season_totals(lines, target_path).select(*SEASON_TOTAL_COLUMNS)


def infer_season_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each extra column in the downloaded CSV files from all of its values."""
    files = WholeFiles(
        _read_downloads(spark, data_dir).withColumnRenamed("file_id", "file_name")
    )
    return CsvFiles(files.lines(), SEASON_TOTALS).further_columns()


def ingest_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloads as CSV files, overwrite a copy of the season totals with them, and return it."""
    export_dir = new_scratch_location(spark, "exports")
    quarantine_path = new_scratch_location(spark, "broken-files").path
    write_files(
        _read_downloads(spark, data_dir),
        export_dir,
        lambda row: f"{row['file_id']}.csv",
    )
    target_path = _copy_totals_table(spark, data_dir)
    totals = loading.ingest_season_files(
        spark, export_dir.path, target_path, quarantine_path
    )

    def get_optional_string_column(name: str) -> Column:
        return (col(name) if name in totals.columns else lit(None)).cast("string")

    source_file, record_no = totals[0], totals[1]
    return totals.select(
        regexp_extract(source_file, r"([^/]+)\.csv\z", 1)
        .cast("bigint")
        .alias("file_id"),
        record_no.alias("record_no"),
        *SEASON_TOTAL_COLUMNS,
        get_optional_string_column("name").alias("name"),
        parse_decimal(get_optional_string_column("shifts")).alias("shifts"),
    )


def season_totals_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the player-seasons that loading the export would add, remove or change, and the affected games."""
    stored_totals, games = inputs(spark, data_dir, "skaters_season", "game_logs")
    exported_totals = read_season_csv(spark, data_dir).filter(
        col("situation") == FIVE_ON_FIVE
    )
    return quality.diff_season_totals(stored_totals, exported_totals, games)


def repeated_season_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate player-season keys in the totals and the join fan-out they cause in the feature rows."""
    return quality.find_duplicate_season_keys(
        *inputs(spark, data_dir, "skaters_season", "game_logs")
    )


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored game and shot counts with the export's totals to detect incomplete loads."""
    games = read_input(spark, data_dir, "game_logs")
    return quality.reconcile_season_totals(games, read_season_csv(spark, data_dir))


def _copy_totals_table(spark: SparkSession, data_dir: str) -> str:
    target_path = new_scratch_location(spark, "totals").path
    replace_table(read_input(spark, data_dir, "skaters_season"), target_path)
    return target_path


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_input(spark, data_dir, "season_csv_files").select("file_id", "content")
    return ensure_parallelism(files.dropna(), "file_id")
