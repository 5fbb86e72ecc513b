"""Resumable ingestion of landed feeds, checkpointed after each club and season."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.jobs.loading import read_crawl, store_rejects
from panelcast.league import REGULAR_SEASON, SEASONS
from panelcast.operators.joins import LookupTable, prefilter_by_keys
from panelcast.operators.keys import deduplicate_new_rows
from panelcast.plans import crawl
from panelcast.session import run_concurrently
from panelcast.sources import feeds
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import GAME_KEY
from panelcast.sources.storage import Location, Workspace, generate_unique_name

PROGRESS_SCHEMA = (
    "unit_no int, season string, team_abbrev string, n_players bigint, offered_rows bigint, "
    "added_rows bigint, run_no int"
)


def ingest_by_club(
    spark: SparkSession,
    source: str,
    target: str,
    rejects: str,
    progress: str,
    seasons: Sequence[str] = SEASONS,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the feeds in SOURCE into the game table TARGET club by club and return the progress.

    The final game table and REJECTS match those of ``ingest_game_logs``. Each club season is a unit
    of work that is parsed, written atomically and checkpointed in the JSON table PROGRESS before
    the next one starts. A PROGRESS directory identifies one load, so rerunning with the same one
    resumes after the last checkpoint. STOP_AFTER ends the run once that many units are complete.
    """
    standings, rosters, game_logs = read_crawl(spark, source)
    table = GameTable(spark, target)
    progress_dir = Location(spark, progress)
    table.open_for_writing()
    if not (progress_dir / "_load.json").exists():
        store_rejects(standings, rosters, game_logs, seasons, rejects)
        (progress_dir / "_load.json").write_json(generate_unique_name("load"))
    load_id = (progress_dir / "_load.json").read_json()
    completed = progress_dir.children("unit-")
    run_no = completed[-1].read_json()["run_no"] + 1 if completed else 1

    units = LookupTable(crawl.load_units(standings, seasons), "season", "team_abbrev")
    players = LookupTable(crawl.players_by_unit(units, rosters), *crawl.PLAYER_SEASON)
    pending = sorted(units.rows.collect(), key=lambda unit: unit.unit_no)[
        len(completed) : stop_after
    ]
    for _, season_units in groupby(pending, key=lambda unit: unit.season):
        with Workspace(spark, "club-load") as work:
            season_units = list(season_units)
            inputs = _UnitInputs(
                season_units, players.rows, game_logs, table.read(), work
            )
            for unit in season_units:
                unit_load_id = f"{load_id}-{unit.unit_no}"
                if inputs.offered_rows.get(unit.unit_no):
                    table.append(inputs.unseen_games(unit.unit_no), unit_load_id)
                metrics = {
                    "n_players": inputs.n_players.get(unit.unit_no, 0),
                    "offered_rows": inputs.offered_rows.get(unit.unit_no, 0),
                    "added_rows": table.rows_in_load(unit_load_id),
                    "run_no": run_no,
                }
                (progress_dir / f"unit-{unit.unit_no:09d}.json").write_json(
                    unit.asDict() | metrics
                )
    return spark.read.schema(PROGRESS_SCHEMA).json(progress)


class _UnitInputs:
    """Feed responses and existing game keys for units of one season, partitioned by unit.

    The feed and the game table are scanned once for all units. Each unit then reads only its own
    partition.
    """

    def __init__(
        self,
        units: list[Row],
        players: DataFrame,
        docs: DataFrame,
        games: DataFrame,
        work: Workspace,
    ):
        unit_players = players.filter(
            col("unit_no").between(units[0].unit_no, units[-1].unit_no)
        )
        unit_lookup = LookupTable(unit_players.drop("season"), "player_id", work=work)
        regular_season_docs = docs.filter(col("game_type") == REGULAR_SEASON)
        docs = regular_season_docs.filter(col("season") == units[0].season)
        keys = (
            prefilter_by_keys(games, unit_players, ["player_id"])
            .select(*GAME_KEY)
            .dropna()
        )

        def stage_by_unit(df: DataFrame, salt_col: str) -> DataFrame:
            joined_df = unit_lookup.join_to(df, salt_col, "inner").hint(
                "rebalance", "unit_no"
            )
            return work.save(joined_df, "by-unit", partition_by=["unit_no"])

        self._docs, self._keys = run_concurrently(
            games.sparkSession,
            lambda: stage_by_unit(docs, "doc_id"),
            lambda: stage_by_unit(keys, "game_id"),
        )
        self.n_players = dict(unit_players.groupBy("unit_no").count().collect())
        incoming_counts = self._docs.groupBy("unit_no").agg(
            F.sum(feeds.GAME_LOGS.n_items)
        )
        self.offered_rows = dict(incoming_counts.collect())
        self._offered = crawl.flatten_game_logs(self._docs, keep=["unit_no"])

    def unseen_games(self, unit_no: int) -> DataFrame:
        """Return a unit's new games. Units in a season share no players, so keys never overlap."""
        in_unit = col("unit_no") == unit_no
        incoming = self._offered.filter(in_unit).drop("unit_no")
        return deduplicate_new_rows(
            incoming, self._keys.filter(in_unit), GAME_KEY, crawl.LOAD_ORDER
        )
