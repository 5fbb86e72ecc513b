"""A data-skipping index for the game table, so loads open only files that may contain their keys.

A key summary has one row per file and game, with the minimum and maximum player ID. Game IDs are
indexed exactly, so new games produce no false positives at any batch size, and an existing game
matches only the files that contain it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from panelcast.operators.joins import prefilter_by_keys
from panelcast.sources.storage import Location

_SUMMARY_SCHEMA = (
    "load string, file string, game_id bigint, first_player bigint, last_player bigint"
)
_ROWS_PER_PAGE = 1024


def write_key_summary(staging_dir: Location, load_id: str, target: Location) -> None:
    """Write the key summary for the files in a staged load's ``season=...`` partitions."""
    keys_df = staging_dir.spark.read.schema("player_id bigint, game_id bigint").parquet(
        staging_dir.path
    )
    file_col = substring_index("_metadata.file_path", "/", -2).alias("file")
    summary_df = _player_ranges_by_game(
        keys_df.select(file_col, "game_id", "player_id"), "file"
    )
    writer = (
        summary_df.withColumn("load", lit(load_id))
        .sortWithinPartitions("game_id")
        .write
    )
    writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(target.path)


def find_candidate_matches(
    summaries: Sequence[Location], keys_df: DataFrame
) -> DataFrame:
    """Return the summary rows, one per file and game, that may cover a key in ``keys_df``."""
    summary_df = keys_df.sparkSession.read.schema(_SUMMARY_SCHEMA).parquet(
        *(s.path for s in summaries)
    )
    key_ranges_df = _player_ranges_by_game(keys_df).toDF(
        "wanted_game", "first_wanted", "last_wanted"
    )
    overlap_condition = [
        col("game_id") == col("wanted_game"),
        col("first_player") <= col("last_wanted"),
        col("last_player") >= col("first_wanted"),
    ]
    return prefilter_by_keys(summary_df, keys_df, ["game_id"], is_sorted=True).join(
        key_ranges_df, overlap_condition, "left_semi"
    )


def collect_file_paths(matches_df: DataFrame) -> list[str]:
    """Collect the matched files' paths, relative to the table root, to the driver.

    The result is never larger than the file listing Spark builds for a full scan.
    """
    rows = matches_df.select("load", "file").distinct().collect()
    return sorted(unquote(file).replace("/", f"/load={load}/") for load, file in rows)


def _player_ranges_by_game(keys_df: DataFrame, *group_cols: str) -> DataFrame:
    grouped = keys_df.dropna(subset=["game_id", "player_id"]).groupBy(
        *group_cols, "game_id"
    )
    return grouped.agg(
        F.min("player_id").alias("first_player"),
        F.max("player_id").alias("last_player"),
    )
