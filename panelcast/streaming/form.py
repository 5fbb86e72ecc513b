"""Streaming jobs that incrementally update form tables from games arriving in any date order.

Each job deduplicates games by the same rules as the game table and upserts only the affected rows.
Jobs that bootstrap from stored games snapshot the columns they need when first created. Later runs
reuse that snapshot, so a game loaded in the meantime is still counted when it reaches the stream.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from panelcast.league import LONG_FORM
from panelcast.operators.trailing import ending_here, with_trailing_measures
from panelcast.plans import form
from panelcast.plans.features import BY_PLAYER, FORM_COLUMNS, shot_form_measures
from panelcast.sources.batch_log import SEED_BATCH, UpsertLog
from panelcast.sources.schemas import ARRIVALS, GAME_KEY, column_names
from panelcast.sources.storage import Location, Workspace
from panelcast.sources.tables import (
    new_staging_location,
    read_partitions,
    get_work_folder,
)
from panelcast.streaming.runner import StatefulJob
from panelcast.streaming.state import (
    GameHistoryState,
    LatestGamesState,
    deduplicate_arrivals,
)

_FORM_SCHEMA = ", ".join(f"{name} double" for name in FORM_COLUMNS)
_GAME_COLUMNS = (*GAME_KEY, "game_date", "shots")
_KEY_SCHEMA = "player_id bigint, game_id bigint"
_GAME_SCHEMA = f"{_KEY_SCHEMA}, game_date date, shots bigint"
_SHOTS_AGAINST_SCHEMA = f"{_KEY_SCHEMA}, opponent_abbrev string, shots bigint"


class _BootstrappedJob(StatefulJob):
    """Base class for jobs seeded from a snapshot of ``stored_games`` with ``snapshot_schema``."""

    input_schema = ARRIVALS

    def __init__(self, table: UpsertLog, stored_games: DataFrame, snapshot_schema: str):
        super().__init__(table)
        self._copy = get_work_folder(table.location) / "stored-games"
        if not self._copy.exists():
            staging_dir = new_staging_location(table.location)
            stored_games.select(*column_names(snapshot_schema)).write.parquet(
                staging_dir.path
            )
            staging_dir.move_to(self._copy)
        table.commit(
            SEED_BATCH,
            lambda: self.first_rows(read_partitions(self._copy, [], snapshot_schema)),
        )

    @abstractmethod
    def first_rows(self, games: DataFrame) -> DataFrame:
        """Compute the table's initial rows from the stored ``games``."""

    def start(self, input_dir: str, until_caught_up: bool = False) -> StreamingQuery:
        """Start the query. The first run blocks until the stored games are loaded into state."""
        seed_marker = self._checkpoint / "seeded.json"
        if not seed_marker.exists():
            self._start(
                input_dir, until_caught_up=True, pathGlobFilter=".none"
            ).awaitTermination()
            seed_marker.write_json(True)
        return super().start(input_dir, until_caught_up)

    def _stored_keys(self) -> DataFrame:
        return self.spark.readStream.schema(_KEY_SCHEMA).parquet(self._copy.path)


class CurrentFormJob(_BootstrappedJob):
    """Maintains ``form.compute_current_form`` and each player's ten most recent games.

    The table is bootstrapped from ``stored_games``.
    """

    def __init__(self, spark: SparkSession, target: str, stored_games: DataFrame):
        schema = (
            f"player_id bigint, n_games bigint, last_game_date date, {_FORM_SCHEMA}, "
            "recent array<struct<game_date: date, game_id: bigint, shots: bigint>>"
        )
        table = UpsertLog(Location(spark, target), schema, ["player_id"])
        super().__init__(table, stored_games, _GAME_SCHEMA)

    def first_rows(self, games: DataFrame) -> DataFrame:
        recent_form = (
            form.get_recent_games(games)
            .groupBy("player_id")
            .agg(*_form_aggregates_with_recent_games())
        )
        return form.games_played(games).join(recent_form, "player_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        recent_games = self.table.stream_of_seed().select(
            "player_id", "n_games", posexplode("recent")
        )
        n_games = when(col("pos") == 0, col("n_games")).otherwise(0).alias("n_games")
        seed_games = recent_games.select(
            "player_id", "col.*", n_games, lit(False).alias("is_new")
        )
        return LatestGamesState().update(
            _new_games(stream_df, self._stored_keys()).unionByName(seed_games)
        )

    def changes(self, batch: DataFrame, work: Workspace) -> DataFrame:
        by_player = form.get_recent_games(batch, keep=["n_games"]).groupBy("player_id")
        return by_player.agg(
            F.sum("n_games").alias("n_games"), *_form_aggregates_with_recent_games()
        )


class RollingFeaturesJob(StatefulJob):
    """Maintains pre-game rolling shot features for every arriving game with a non-null id.

    A late-arriving game also updates the next ten games. Adjacent games come from the state store,
    which holds up to ``longest_history`` games per player. Longer histories are read back from the
    table and windowed in slices, with the same result.
    """

    input_schema = ARRIVALS

    def __init__(self, spark: SparkSession, target: str, longest_history: int = 4096):
        schema = f"{_GAME_SCHEMA}, {_FORM_SCHEMA}"
        super().__init__(UpsertLog(Location(spark, target), schema, GAME_KEY))
        self._memory = GameHistoryState(longest_history)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._memory.update(
            _new_games(stream_df.filter(col("game_id").isNotNull()))
        )

    def changes(self, batch: DataFrame, work: Workspace) -> DataFrame:
        batch = work.save(batch, "neighbours")
        histories = batch.select(*_GAME_COLUMNS, "is_new")
        evicted_players = batch.filter(col("n_games") == 0).select("player_id")
        if not evicted_players.isEmpty():
            candidate_games = self.table.read(at_least=evicted_players)
            evicted_games = candidate_games.join(
                evicted_players.distinct(), "player_id", "left_semi"
            )
            histories = work.save(
                histories.union(evicted_games.select(*_GAME_COLUMNS, lit(False))),
                "whole",
            )
        measures = {
            **shot_form_measures(),
            "revised": ending_here(bool_or("is_new"), LONG_FORM + 1),
        }
        features = with_trailing_measures(histories, {BY_PLAYER: measures})
        return features.filter("revised").drop("is_new", "revised")


class OpponentAverageJob(_BootstrappedJob):
    """Maintains all-time mean shots per opponent, with running totals for exact updates."""

    def __init__(self, spark: SparkSession, target: str, stored_games: DataFrame):
        schema = (
            "opponent_abbrev string, n_rows bigint, n_values bigint, total_shots double, "
            "avg_shots double"
        )
        table = UpsertLog(Location(spark, target), schema, ["opponent_abbrev"])
        super().__init__(table, stored_games, _SHOTS_AGAINST_SCHEMA)

    def first_rows(self, games: DataFrame) -> DataFrame:
        return form.aggregate_shots_against(games).withColumn(
            "avg_shots", form.mean_shots_against()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        arrivals = stream_df.select("arrival_id", *column_names(_SHOTS_AGAINST_SCHEMA))
        return deduplicate_arrivals(arrivals, self._stored_keys())

    def changes(self, batch: DataFrame, work: Workspace) -> DataFrame:
        existing_totals = (
            self.table.read().drop("avg_shots").withColumn("changed", lit(False))
        )
        subtotals = (
            form.aggregate_shots_against(batch)
            .withColumn("changed", lit(True))
            .unionByName(existing_totals)
        )
        totals = subtotals.groupBy("opponent_abbrev").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_values", "total_shots")
            ),
            bool_or("changed").alias("changed"),
        )
        updated_totals = totals.filter("changed").drop("changed")
        return updated_totals.withColumn("avg_shots", form.mean_shots_against())


def _new_games(arrivals: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    deduplicated = deduplicate_arrivals(
        arrivals.select("arrival_id", *_GAME_COLUMNS), stored_keys
    )
    return deduplicated.select(
        *_GAME_COLUMNS, lit(1).alias("n_games"), lit(True).alias("is_new")
    )


def _form_aggregates_with_recent_games() -> list[Column]:
    return [
        *form.form_aggregates(),
        collect_list(struct(*form.RECENCY_ORDER)).alias("recent"),
    ]
