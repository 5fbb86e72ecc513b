"""Stateful streaming operators that use Spark's keyed state store to avoid rescanning history.

State is held in RocksDB with changelog checkpointing, so a micro-batch reads and checkpoints only
its own keys. Each state entry is bounded in size, regardless of how many games a player has.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    shiftright,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelcast.league import LONG_FORM
from panelcast.sources.schemas import GAME_KEY

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Games are encoded in state as rows of integers. Each nullable value is preceded by a null flag.
_NUMERIC_COLUMNS = (
    *("player_id", "no_day", "day", "no_game_id", "game_id", "no_shots", "shots"),
    *("n_games", "is_new"),
)
_PLAYER, _NO_DAY, _DAY, _NO_GAME, _GAME, _NO_SHOTS, _SHOTS, _N_GAMES, _IS_NEW = range(
    len(_NUMERIC_COLUMNS)
)

# Players with adjacent ids share a state entry to amortize the per-entry overhead.
_PLAYER_BITS = 5

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_arrivals(
    arrivals: DataFrame, stored_keys: DataFrame | None = None
) -> DataFrame:
    """Keep the first arrival for each player-game key, plus all rows with a null key.

    Keys never expire. ``stored_keys`` is a stream of keys to treat as already seen, and must be
    fully processed before the first arrival. ``dropDuplicates`` keeps an arbitrary row per key, so
    each micro-batch is first reduced to the row with the lowest ``arrival_id`` per key.
    """
    has_key = col("player_id").isNotNull() & col("game_id").isNotNull()
    first_arrivals = (
        arrivals.where(has_key)
        .repartition(*GAME_KEY)
        .mapInArrow(_deduplicate_batches, arrivals.schema)
    )
    if stored_keys is not None:
        seen_keys = stored_keys.select(*GAME_KEY).dropna()
        first_arrivals = first_arrivals.unionByName(seen_keys, allowMissingColumns=True)
    new_arrivals = first_arrivals.dropDuplicates(list(GAME_KEY)).where(
        col("arrival_id").isNotNull()
    )
    return new_arrivals.union(arrivals.where(~has_key))


class PlayerState(ABC):
    """Base class for per-player game state that persists across micro-batches."""

    def update(self, games: DataFrame) -> DataFrame:
        """Update the state from a stream of games and emit the rows each micro-batch needs.

        Input and output both have ``player_id``, ``game_date``, ``game_id``, ``shots``, ``n_games``
        (the number of games the row represents) and ``is_new`` (whether it is new in this batch).
        """
        nullable_cols = {
            "day": unix_date("game_date"),
            **{c: col(c) for c in ("game_id", "shots")},
        }
        null_flags = {
            f"no_{name}": value.isNull() for name, value in nullable_cols.items()
        }
        encoded_df = games.withColumns(
            null_flags | {n: zeroifnull(v) for n, v in nullable_cols.items()}
        )
        numeric_df = self._before_shuffle(
            encoded_df.select(*(col(c).cast("bigint") for c in _NUMERIC_COLUMNS))
        )
        keyed_df = numeric_df.withColumn("entry", shiftright("player_id", _PLAYER_BITS))
        output_df = keyed_df.groupBy("entry").applyInPandasWithState(
            self._step,
            numeric_df.schema,
            "games binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        day, game_id, shots = (
            when(col(f"no_{name}") == 0, col(name)) for name in nullable_cols
        )
        return output_df.select(
            "player_id",
            date_from_unix_date(day.cast("int")).alias("game_date"),
            game_id.alias("game_id"),
            shots.alias("shots"),
            "n_games",
            col("is_new").cast("boolean"),
        )

    def _before_shuffle(self, numeric_df: DataFrame) -> DataFrame:
        return numeric_df

    @abstractmethod
    def _keep(self, games: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted games to retain in state and the games to emit immediately."""

    def _is_needed(self, retained: np.ndarray) -> np.ndarray:
        """Return a mask of retained games to emit after a batch: those of players with new games."""
        return np.isin(
            retained[:, _PLAYER], retained[retained[:, _IS_NEW] == 1, _PLAYER]
        )

    def _step(
        self, _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (state_bytes,) = state.getOption or (b"",)
        retained = np.frombuffer(state_bytes, "<i8").reshape(-1, len(_NUMERIC_COLUMNS))
        for chunk in chunks:
            retained, emitted = self._keep(
                np.concatenate([retained, chunk.to_numpy()[:, : len(_NUMERIC_COLUMNS)]])
            )
            if len(emitted):
                yield pd.DataFrame(emitted, columns=_NUMERIC_COLUMNS)
        affected_games = retained[self._is_needed(retained)]
        retained[:, _IS_NEW] = 0
        state.update((retained.astype("<i8").tobytes(),))
        if len(affected_games):
            yield pd.DataFrame(affected_games, columns=_NUMERIC_COLUMNS)


class LatestGamesState(PlayerState):
    """Retains each player's ten most recent games and emits them when the player has a new game.

    The ``n_games`` values of those rows sum to the player's total game count.
    """

    def _before_shuffle(self, numeric_df: DataFrame) -> DataFrame:
        def pre_aggregate(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in chunks:
                yield pd.DataFrame(
                    self._keep(chunk.to_numpy())[0], columns=_NUMERIC_COLUMNS
                )

        return numeric_df.mapInPandas(pre_aggregate, numeric_df.schema)

    def _keep(self, games: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        newest_first_keys = games[:, : _SHOTS + 1].copy()
        newest_first_keys[:, [_DAY, _GAME, _SHOTS]] ^= -1
        games = games[np.lexsort(newest_first_keys.T[::-1])]
        offsets, counts = _get_player_offsets_and_counts(games)
        n_games = np.add.reduceat(games[:, _N_GAMES], offsets)
        games[offsets, _IS_NEW] = np.maximum.reduceat(games[:, _IS_NEW], offsets)
        games[:, _N_GAMES] = 0
        games[offsets, _N_GAMES] = n_games
        return (
            games[np.arange(len(games)) - np.repeat(offsets, counts) < LONG_FORM],
            games[:0],
        )


@dataclass(frozen=True)
class GameHistoryState(PlayerState):
    """Retains each player's sorted history and emits new games with the ten before and after.

    A history that exceeds ``longest`` games is permanently evicted. That player's new games are
    then emitted alone with ``n_games`` set to 0, and the caller must look up the adjacent games.
    """

    longest: int

    def _keep(self, games: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        games = games[np.lexsort(games[:, : _GAME + 1].T[::-1])]
        offsets, counts = _get_player_offsets_and_counts(games)
        is_evicted = (counts > self.longest) | (
            np.minimum.reduceat(games[:, _N_GAMES], offsets) == 0
        )
        retain_mask = np.repeat(~is_evicted, counts)
        games[~retain_mask, _N_GAMES] = 0
        emitted = games[~retain_mask & (games[:, _IS_NEW] == 1)]

        # Retain one row of each evicted history as a tombstone.
        games[~retain_mask, _IS_NEW] = 0
        retain_mask[offsets] = True
        return games[retain_mask], emitted

    def _is_needed(self, retained: np.ndarray) -> np.ndarray:
        n_new_in_window = np.convolve(
            retained[:, _IS_NEW], np.ones(2 * LONG_FORM + 1, int)
        )
        return (n_new_in_window[LONG_FORM:-LONG_FORM] > 0) & super()._is_needed(
            retained
        )


def _get_player_offsets_and_counts(games: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each player's start offset and row count in the sorted ``games``."""
    return np.unique(games[:, _PLAYER], return_index=True, return_counts=True)[1:]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate whenever the buffer doubles, so duplicates do not accumulate in memory."""
    buffered, n_buffered, n_distinct = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered > 2 * n_distinct:
            buffered = _keep_first_per_key(buffered)
            n_buffered = n_distinct = sum(map(len, buffered))
    yield from _keep_first_per_key(buffered) if n_buffered > n_distinct else buffered


def _keep_first_per_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sort_order = [(name, "ascending") for name in (*GAME_KEY, "arrival_id")]
    sorted_table = pa.Table.from_batches(batches).sort_by(sort_order)
    keys = np.array([sorted_table[name].to_numpy() for name in GAME_KEY])
    return sorted_table.filter(
        np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    ).to_batches()
