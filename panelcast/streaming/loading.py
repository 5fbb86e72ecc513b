"""Streaming jobs that ingest deduplicated player-game records and monitor arrivals.

A duplicate may arrive years after the original, so keys cannot be expired with a watermark. Seen
keys are tracked in the state store, or in the game table itself when other loads also write to it.
Input must land in id order for keep-first deduplication to be independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, to_date

from panelcast.operators.joins import LookupTable
from panelcast.plans.arrivals import offers
from panelcast.plans.crawl import offered_games
from panelcast.sources import feeds
from panelcast.sources.batch_log import BatchLog, UpsertLog
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import ARRIVALS, GAME_LOG_DOCS, GAME_LOGS
from panelcast.sources.storage import Location
from panelcast.sources.tables import get_work_folder
from panelcast.streaming.runner import StatefulJob, StreamJob
from panelcast.streaming.state import deduplicate_arrivals


class ArrivalDeduplicationJob(StatefulJob):
    """Appends the first arrival for each player-game key."""

    input_schema = ARRIVALS

    def __init__(self, spark: SparkSession, target: str):
        schema = f"arrival_id bigint, {GAME_LOGS}"
        super().__init__(
            BatchLog(Location(spark, target), schema, ["game_id", "player_id"])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_arrivals(offers(stream_df))


class GameLogIngestJob(StreamJob):
    """Appends new games from incoming game-log responses to the game table at ``target``.

    Each batch is first committed to a write-ahead log (this job's ``table``), which also records
    each game's lineage. A redelivered batch is appended from that log under the same load id, so
    even games without an id are written exactly once. Small loads are compacted as they accumulate,
    so the number of directories grows only logarithmically with table size.
    """

    input_schema = GAME_LOG_DOCS

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        quarantine_path: str,
        roster_lookup: LookupTable,
    ):
        self.games = GameTable(spark, target)
        wal_dir = get_work_folder(self.games.location) / "streamed"
        super().__init__(
            BatchLog(wal_dir, f"doc_id bigint, item_no int, {GAME_LOGS}", ["doc_id"])
        )
        self.quarantine = BatchLog(
            Location(spark, quarantine_path),
            f"feed string, {GAME_LOG_DOCS}, reason string",
            ["doc_id"],
        )
        self.quarantine.claim(self.stream_id)
        self._rostered = roster_lookup

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.commit(batch_id, lambda: feeds.GAME_LOGS.rejected(batch))
        incoming_games = offered_games(batch, self._rostered).persist()
        try:
            self.table.commit(
                batch_id,
                lambda: self.games.unseen(incoming_games, ("doc_id", "item_no")),
            )
        finally:
            incoming_games.unpersist()
        self.games.append(
            self.table.batch(batch_id), load_id=f"{self.stream_id}-{batch_id}"
        )
        self.games.merge_small_loads(at_least=self.table.fan_in)


class LoadMonitorJob(StreamJob):
    """Maintains volume, lateness and null-count metrics for arrivals, per received date.

    Each batch's counts are added to the daily totals, so late rows are never dropped.
    """

    input_schema = ARRIVALS

    def __init__(self, spark: SparkSession, target: str, late_after_days: int = 7):
        schema = (
            "received_date date, n_rows bigint, null_game_id bigint, null_shots bigint, "
            "late_rows bigint, max_delay_days int"
        )
        super().__init__(UpsertLog(Location(spark, target), schema, ["received_date"]))
        self._late_after_days = late_after_days

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, lambda: self._revised_days(batch))

    def _revised_days(self, batch: DataFrame) -> DataFrame:
        received_date = to_date("received_at")
        delay_days = datediff(received_date, "game_date")
        count_conditions = {
            "n_rows": lit(True),
            "null_game_id": col("game_id").isNull(),
            "null_shots": col("shots").isNull(),
            "late_rows": delay_days > self._late_after_days,
        }
        batch_metrics = batch.groupBy(received_date.alias("received_date")).agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max(delay_days).alias("max_delay_days"),
            lit(True).alias("revised"),
        )
        combined_metrics = batch_metrics.unionByName(
            self.table.read(), allowMissingColumns=True
        )
        totals = combined_metrics.groupBy("received_date").agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *(F.max(name).alias(name) for name in ("max_delay_days", "revised")),
        )
        return totals.filter("revised").drop("revised")
