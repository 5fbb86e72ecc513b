"""The persisted feature table and the staged updates that keep it in sync with the game table.

The table has one partition per calendar quarter and one for undated games. Underscore-prefixed
entries, which Parquet readers ignore, let a refresh avoid rescanning older seasons. They hold the
history tails (lookback rows) preceding recent quarters, the undated games, and a manifest of the
loads and totals the table was built from. All of them are committed atomically with the data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from panelcast.league import PRIOR_SEASON
from panelcast.operators.layout import union_by_name
from panelcast.plans.features import BY_PLAYER, build_features
from panelcast.plans.refreshing import (
    UNDATED_QUARTER,
    in_quarter_range,
    get_history_tails,
    is_on_or_after_new_games,
    find_affected_quarters,
    list_quarters,
    row_changes,
)
from panelcast.session import run_concurrently
from panelcast.sources.game_table import GameTable
from panelcast.sources.schemas import FEATURES, GAME_LOGS, SEASON_TOTALS
from panelcast.sources.storage import Location
from panelcast.sources.tables import (
    resolve_current_version,
    new_staging_location,
    complete_pending_commit,
    replace_partitions,
    read_partitions,
    read_table,
    create_local_dataframe,
    swap_in,
)

log = logging.getLogger(__name__)

_NOTE = "_built_from.json"
_TAILS = "_tails-"
_UNDATED_GAMES = "_undated"
_QUARTER = "quarter="

# A full build stores history tails for this many recent quarters. Others are computed on demand.
_RECENT_QUARTERS = 2


@dataclass(frozen=True)
class StagedUpdate:
    """Staged quarters that overwrite matching partitions of ``table``, or all of it if ``whole``.

    ``new_games`` is set only when those games are the sole cause of the changes.
    """

    folder: Location
    table: Location
    whole: bool
    outdated_tails: Sequence[str] = ()
    new_games: DataFrame | None = None

    def rows(self) -> DataFrame:
        return read_partitions(self.folder, [], FEATURES)

    def replaced_rows(self) -> DataFrame:
        partitions = [
            partition_dir.name for partition_dir in self.table.children(_QUARTER)
        ]
        partitions = [
            name for name in partitions if self.whole or (self.folder / name).exists()
        ]
        if not partitions:
            return create_local_dataframe(self.table.spark, [], FEATURES)
        return read_partitions(self.table, partitions, FEATURES)

    def changes(self, columns: Sequence[str]) -> DataFrame:
        """Return this update's ``row_changes``, skipping rows that predate all new games."""
        may_differ = (
            lit(True)
            if self.new_games is None
            else is_on_or_after_new_games(self.new_games)
        )
        before = self.replaced_rows().filter(may_differ)
        after = self.rows().filter(may_differ)
        return row_changes(before, after, columns)

    def publish(self) -> None:
        if self.whole:
            swap_in(self.folder, self.table)
        else:
            replace_partitions(self.folder, self.table, drop=self.outdated_tails)


class FeatureTable:
    """The feature table at ``target``, derived from the ``games`` and season ``totals`` tables."""

    def __init__(
        self,
        spark: SparkSession,
        games: str,
        totals: str,
        target: str,
        season_map: Mapping[str, int] = PRIOR_SEASON,
    ):
        self.spark = spark
        self.location = Location(spark, target)
        self.games = GameTable(spark, games)
        self._totals = totals
        self._season_map = season_map

    def new_loads(self) -> list[str]:
        """Return the game table loads that are not yet reflected in the features."""
        return sorted(set(self.games.loads()) - set(self._built_from()["loads"]))

    def rebuilt(self) -> StagedUpdate:
        """Stage a full rebuild of all quarters.

        A game table in another layout cannot be tracked by load, so it gets no history tails.
        """
        manifest = self._sources()
        games = self.games.read()
        folder = new_staging_location(self.location)
        tasks = [lambda: self._write_quarters(self._features(games), folder)]
        if manifest["loads"]:
            undated = games.filter(col("game_date").isNull())
            tasks.append(partial(_write_games, undated, folder / _UNDATED_GAMES))
            tasks.append(
                lambda: _TailCache(games, folder).keep(
                    list_quarters(games), _RECENT_QUARTERS
                )
            )
        run_concurrently(self.spark, *tasks)
        (folder / _NOTE).write_json(manifest)
        return StagedUpdate(folder, self.location, whole=True)

    def refreshed(self) -> StagedUpdate | None:
        """Stage the quarters affected by ``new_loads``, however old; return None if up to date.

        Falls back to a full rebuild if anything else has changed.
        """
        old_manifest = self._built_from()
        manifest = self._sources()
        folder = new_staging_location(self.location)
        processed_loads = sorted(set(old_manifest["loads"]) & set(manifest["loads"]))
        if old_manifest != manifest | {"loads": processed_loads}:
            return self.rebuilt()
        if not (pending_loads := set(manifest["loads"]) - set(processed_loads)):
            return None
        games = self.games.read()
        new_games = self.games.read_loads(pending_loads)
        stored_undated = _read_games(self.location / _UNDATED_GAMES)
        undated = stored_undated.union(new_games.filter(col("game_date").isNull()))

        loaded_quarters = list_quarters(new_games)
        quarters = sorted(
            {
                *loaded_quarters,
                *map(_parse_quarter_number, self.location.children(_QUARTER)),
            }
        )
        affected = quarters[quarters.index(loaded_quarters[0]) :]
        if affected != loaded_quarters:
            later_games = games.filter(
                in_quarter_range(loaded_quarters[0], UNDATED_QUARTER)
            ).union(undated)
            affected = find_affected_quarters(later_games, new_games)
        log.info(
            "redoing %d of %d quarters of %s",
            len(affected),
            len(quarters),
            self.location.path,
        )

        tail_cache = _TailCache(games, folder)
        outdated_tails = tail_cache.start_from(
            self.location, new_games, loaded_quarters[0]
        )
        tasks = []
        for span in (
            list(group)
            for is_affected, group in groupby(quarters, affected.__contains__)
            if is_affected
        ):
            in_span = in_quarter_range(span[0], span[-1] + 1)
            input_dfs = [games.filter(in_span)]
            if span[0] != quarters[0]:
                input_dfs.append(tail_cache.before(span[0]))
            if span[-1] == UNDATED_QUARTER:
                input_dfs.append(undated)
                in_span |= col("game_date").isNull()
            tasks.append(partial(self._redo, union_by_name(input_dfs), in_span, folder))
        if loaded_quarters[-1] == UNDATED_QUARTER:
            tasks.append(partial(_write_games, undated, folder / _UNDATED_GAMES))
        run_concurrently(self.spark, *tasks, partial(tail_cache.keep, quarters, 1))
        (folder / _NOTE).write_json(manifest)
        return StagedUpdate(
            folder,
            self.location,
            whole=False,
            outdated_tails=outdated_tails,
            new_games=new_games,
        )

    def _features(self, games: DataFrame) -> DataFrame:
        totals = read_table(self.spark, self._totals, SEASON_TOTALS)
        return build_features(games, totals, self._season_map)

    def _redo(self, games: DataFrame, output_filter: Column, folder: Location) -> None:
        self._write_quarters(self._features(games).filter(output_filter), folder)

    def _write_quarters(self, df: DataFrame, folder: Location) -> None:
        """Write quarter partitions with files sorted by player and date, with no extra shuffle."""
        temp_dir = new_staging_location(self.location)
        with_quarter = df.withColumn("quarter", trunc("game_date", "quarter"))
        sorted_df = with_quarter.sortWithinPartitions(
            "quarter", "player_id", *BY_PLAYER.sort_order()
        )
        sorted_df.write.partitionBy("quarter").parquet(temp_dir.path)
        for partition_dir in temp_dir.children(_QUARTER):
            partition_dir.move_to(folder / partition_dir.name)

    def _built_from(self) -> dict:
        complete_pending_commit(self.location)
        manifest_file = self.location / _NOTE
        return {"loads": []} | (
            manifest_file.read_json() if manifest_file.exists() else {}
        )

    def _sources(self) -> dict:
        loads = self.games.loads()
        return {
            "loads": loads,
            "games": None if loads else self.games.location.fingerprint(),
            "totals": resolve_current_version(
                Location(self.spark, self._totals)
            ).fingerprint(),
            "season_map": dict(self._season_map),
        }


class _TailCache:
    """History tails by quarter. Missing ones are computed incrementally into ``staging_dir``."""

    def __init__(self, games: DataFrame, staging_dir: Location):
        self._games, self._draft = games, staging_dir
        self._current: dict[int, Location] = {}
        self._outdated: dict[int, DataFrame] = {}

    def start_from(
        self, table: Location, new_games: DataFrame, first_new_quarter: int
    ) -> list[str]:
        """Seed the cache from ``table``; return the names of tails invalidated by ``new_games``."""
        stored_tails = {
            int(f.name.removeprefix(_TAILS)): f for f in table.children(_TAILS)
        }
        for quarter, folder in stored_tails.items():
            if quarter <= first_new_quarter:
                self._current[quarter] = folder
            else:
                late_games = new_games.filter(in_quarter_range(None, quarter))
                self._outdated[quarter] = _read_games(folder).union(late_games)
        return [stored_tails[quarter].name for quarter in self._outdated]

    def before(self, quarter: int) -> DataFrame:
        """Return the history tails preceding ``quarter``.

        A cache hit scans no games. A miss scans only those since the nearest earlier tails.
        """
        if quarter not in self._current:
            cached_quarters = [
                start for start in (*self._current, *self._outdated) if start <= quarter
            ]
            start = max(cached_quarters, default=None)
            history = self._games.filter(in_quarter_range(start, quarter))
            if start is not None:
                is_current = start in self._current
                history = history.union(
                    self.before(start) if is_current else self._outdated[start]
                )
            folder = self._draft / f"{_TAILS}{quarter}"
            _write_games(get_history_tails(history), folder)
            self._current[quarter] = folder
        return _read_games(self._current[quarter])

    def keep(self, quarters: Sequence[int], n_recent: int) -> None:
        """Ensure the last ``n_recent`` dated quarters have tails. The first quarter needs none."""
        for quarter in [
            quarter for quarter in quarters[1:] if quarter != UNDATED_QUARTER
        ][-n_recent:]:
            self.before(quarter)


def _write_games(games: DataFrame, folder: Location) -> None:
    games.write.parquet((folder / "games").path)


def _read_games(folder: Location) -> DataFrame:
    return read_partitions(folder / "games", [], GAME_LOGS)


def _parse_quarter_number(quarter: Location) -> int:
    """Parse a partition name, which holds the quarter's start date or Spark's null marker."""
    year, *month_and_day = quarter.name.removeprefix(_QUARTER).rsplit("-", 2)
    return (
        4 * int(year) + int(month_and_day[0]) // 3 if month_and_day else UNDATED_QUARTER
    )
