"""Incremental load cycle: append new games, refresh the features and publish a change log.

The change log lets downstream copies of the features stay in sync without rereading the table.
A positive ``delta`` is the number of times a row was inserted; a negative one counts deletions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast.jobs.feature_table import FeatureTable
from panelcast.league import PRIOR_SEASON
from panelcast.plans.arrivals import ARRIVAL_ORDER, offers
from panelcast.sources.batch_log import BatchLog
from panelcast.sources.schemas import ARRIVALS, FEATURE_CHANGES, PUBLISHED_FEATURES
from panelcast.sources.storage import Location
from panelcast.sources.tables import read_table

_LOAD_PREFIX = "cycle-"


def run_load_cycle(
    spark: SparkSession,
    load_no: int,
    arrivals: str,
    games: str,
    totals: str,
    features: str,
    changes: str,
    season_map: Mapping[str, int] = PRIOR_SEASON,
) -> DataFrame:
    """Append new games from ARRIVALS to GAMES, refresh FEATURES and log the changes to CHANGES.

    LOAD_NO must increase with each load. A run interrupted at any point is completed by the next
    one, and rerunning a completed load is a no-op. Returns the changes for this load.
    """
    cycle = LoadCycle(FeatureTable(spark, games, totals, features, season_map), changes)
    cycle.run(load_no, read_table(spark, arrivals, ARRIVALS))
    cycle.features.games.merge_small_loads(at_least=8)
    return cycle.changes.read().filter(col("load_no") == load_no)


class LoadCycle:
    """Applies loads to the source game table of ``features`` and logs the diffs to ``changes``.

    Each load's changes are computed against the previous state of the feature table and logged
    before being applied. No other writer may refresh the features while a cycle is incomplete.
    """

    def __init__(self, features: FeatureTable, changes: str):
        self.features = features
        self.changes = BatchLog(
            Location(features.spark, changes), FEATURE_CHANGES, ["load_no"]
        )
        self.changes.claim(f"changes of {features.location.name}")

    def run(self, load_no: int, arrivals: DataFrame) -> None:
        """Complete any interrupted earlier load, then process this one."""
        games = self.features.games
        load_id = f"{_LOAD_PREFIX}{load_no}"
        self._catch_up()
        if not games.has_load(load_id):
            if self.changes.has_reached(load_no):
                raise ValueError(f"load {load_no} comes after a later one")
            games.append(games.unseen(offers(arrivals), ARRIVAL_ORDER), load_id)
            self._catch_up()

    def merge(self, load_nos: Sequence[int]) -> None:
        """Compact the files of the given loads without changing any rows or features."""
        self.features.games.merge([f"{_LOAD_PREFIX}{load_no}" for load_no in load_nos])

    def _catch_up(self) -> None:
        """Log and publish the pending load, if any. Each log entry is written only once."""
        pending_loads = [
            load for load in self.features.new_loads() if load.startswith(_LOAD_PREFIX)
        ]
        if pending_loads:
            load_no = max(
                int(load.removeprefix(_LOAD_PREFIX)) for load in pending_loads
            )
            staged_update = self.features.refreshed()
            changes_df = staged_update.changes(PUBLISHED_FEATURES)
            changelog_df = changes_df.select(
                lit(load_no).cast("int").alias("load_no"), "*"
            )
            self.changes.commit(load_no, lambda: changelog_df)
            staged_update.publish()
