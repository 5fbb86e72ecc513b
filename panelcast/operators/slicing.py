"""Range partitioning of hot keys' histories into slices that can be processed in parallel.

A window sorts each key's rows in a single task, which adaptive query execution never splits. With
a few dozen opponents, a few dozen tasks would do all the work regardless of table size.

A hot key's rows are therefore split at sampled boundaries, as in a range partitioner. Each slice
also gets a copy of the preceding rows, its *lead-in*, which starts ``reach`` sampled rows before
the boundary. Sampled rows are real rows, so the lead-in has at least ``reach`` rows and every
window frame is complete. Sampling affects only load balance, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    last,
    least,
    lit,
    rank,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from panelcast.session import get_shuffle_partitions

SLICE = "_slice"
OWN_SLICE = "_own_slice"
COPY_NO = "_copy_no"

# Rows sampled per slice for each row of lookback. At N, lead-ins add 1/N to a hot key's row count.
_SAMPLES_PER_LOOKBACK = 25
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class HistorySpec:
    """Row partitioning and ordering: one history per ``key``, sorted ascending by ``order``."""

    key: str
    order: tuple[str, ...]
    nulls_last: bool = True

    def then_by(self, columns: list[str]) -> HistorySpec:
        """Return a copy that breaks ties by any of ``columns`` it does not already use."""
        tiebreakers = (
            column for column in columns if column not in (self.key, *self.order)
        )
        return replace(self, order=(*self.order, *tiebreakers))

    def sort_order(self) -> list[Column]:
        """Return the sort expressions for a window's ``orderBy``."""
        return list(
            map(asc_nulls_last if self.nulls_last else asc_nulls_first, self.order)
        )

    def place(self) -> Column:
        """Return the row's sort key as a single comparable struct."""
        fields = [f"`{column}` AS value_{i}" for i, column in enumerate(self.order)]
        if self.nulls_last:
            null_flags = [
                f"`{column}` IS NULL AS null_{i}" for i, column in enumerate(self.order)
            ]
            fields = [field for pair in zip(null_flags, fields) for field in pair]
        return expr(f"struct({', '.join(fields)})")


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for the histories of hot keys. ``get_max_slice_rows`` bounds their number.

    ``crowded`` holds hashes of sort keys shared by more than a slice of rows, which can't be split.
    """

    history: HistorySpec
    per_key: DataFrame
    most_per_key: int
    crowded: list[int]

    def is_crowded(self) -> Column:
        """Return whether the hash of a row's key and sort key is in ``crowded``."""
        return xxhash64(self.history.key, self.history.place()).isin(self.crowded)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``OWN_SLICE`` and emit each row once per ``SLICE`` containing it, lead-ins included."""
        located_df = self._locate(
            rows, {OWN_SLICE: "_starts", "_last_slice": "_lead_ins"}
        )
        slices = explode(sequence(OWN_SLICE, "_last_slice")).alias(SLICE)
        return located_df.select(*rows.columns, OWN_SLICE, slices)

    def rows_before(self, rows: DataFrame) -> DataFrame:
        """For each slice of a hot key, count the key's ``rows`` in all earlier slices."""
        located_df = self._locate(rows, {"_hot_slice": "_starts"}).filter(
            col("_starts").isNotNull()
        )
        sizes_df = located_df.groupBy("_hot_key", "_hot_slice").count()
        running_total = F.sum("count").over(
            Window.partitionBy("_hot_key").orderBy("_hot_slice")
        )
        return sizes_df.select(
            "_hot_key", "_hot_slice", (running_total - col("count")).alias("_before")
        )

    def _locate(self, rows: DataFrame, searches: dict[str, str]) -> DataFrame:
        """Binary search each sorted array to count the boundaries at or before a row's sort key."""
        join_condition = col(self.history.key).eqNullSafe(col("_hot_key"))
        sort_key = when(col("_starts").isNotNull(), self.history.place())
        located_df = rows.join(
            broadcast(self.per_key), join_condition, "left"
        ).withColumns({"_place": sort_key, **dict.fromkeys(searches, lit(0))})
        for bit in reversed(range(self.most_per_key.bit_length())):
            updates = {}
            for count_col, boundaries_col in searches.items():
                candidate = col(count_col) + 2**bit
                can_advance = get(boundaries_col, candidate - 1) <= col("_place")
                updates[count_col] = when(can_advance, candidate).otherwise(
                    col(count_col)
                )
            located_df = located_df.withColumns(updates)
        return located_df


def find_cuts(
    rows: DataFrame, history: HistorySpec, reach: int, slice_size: int
) -> SliceBoundaries | None:
    """Find boundaries about every ``slice_size`` rows, or return None if no history is that long."""
    samples_per_slice = min(_SAMPLES_PER_LOOKBACK * max(reach, 4), slice_size)
    sample_df = rows.select(history.key, *history.order).sample(
        samples_per_slice / slice_size, seed=0
    )
    sort_keys_df = sample_df.select(
        col(history.key).alias("_hot_key"), history.place().alias("start")
    )

    key_window = Window.partitionBy("_hot_key")
    ordered_window = key_window.orderBy("start")
    ranked_df = sort_keys_df.withColumns(
        {"n": row_number().over(ordered_window), "rank": rank().over(ordered_window)}
    )
    lead_in_window = key_window.orderBy("rank").rangeBetween(
        Window.unboundedPreceding, -reach
    )
    boundaries_df = ranked_df.withColumn(
        "lead_in", last("start").over(lead_in_window)
    ).filter(col("n") % samples_per_slice == 0)
    start = when(col("lead_in").isNotNull(), col("start"))
    ties_exceed_slice = col("n") - col("rank") >= samples_per_slice
    summary_df = boundaries_df.groupBy("_hot_key").agg(
        sort_array(collect_list(start)).alias("_starts"),
        sort_array(collect_list("lead_in")).alias("_lead_ins"),
        count("*").alias("cuts"),
        collect_set(when(ties_exceed_slice, xxhash64("_hot_key", "start"))).alias(
            "crowded"
        ),
    )

    hot_keys = summary_df.toArrow()
    if hot_keys.num_rows == 0:
        return None
    local_df = rows.sparkSession.createDataFrame(hot_keys, summary_df.schema).drop(
        "cuts", "crowded"
    )
    crowded_hashes = [h for hashes in hot_keys["crowded"].to_pylist() for h in hashes]
    return SliceBoundaries(
        history, local_df, max(hot_keys["cuts"].to_pylist()), crowded_hashes
    )


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Number duplicate rows in ``COPY_NO`` so that slice boundaries can separate them.

    Duplicates are counted rather than collected, then regenerated in chunks across all partitions.
    """
    counts_df = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    chunk_starts = sequence(lit(1), "_copies", lit(_COPIES_PER_CHUNK))
    chunks_df = counts_df.withColumn("_first", explode(chunk_starts)).repartition(
        get_shuffle_partitions(rows.sparkSession), *rows.columns, "_first"
    )
    chunk_end = least(col("_first") + (_COPIES_PER_CHUNK - 1), col("_copies"))
    return chunks_df.select(
        *rows.columns, explode(sequence("_first", chunk_end)).alias(COPY_NO)
    )
