"""Streaming sink tables, stored as plain Parquet in ``batch=N`` partitions.

Each batch is committed with one atomic rename, and a batch that Spark replays after a failure is
skipped based on its ID. This turns at-least-once delivery into exactly-once writes. Batch IDs are
only unique within a stream, so a table is owned by the first stream that claims it.

Compaction is tiered: every eight batches are merged into one partition, every eight of those are
merged again, and so on. Files are sorted and use small Parquet pages, so looking up a batch's keys
skips most of a long history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, spark_partition_id

from panelcast.operators.joins import prefilter_by_keys
from panelcast.operators.keys import top_n_per_key
from panelcast.sources.storage import Location
from panelcast.sources.tables import (
    new_staging_location,
    complete_pending_commit,
    replace_partitions,
    read_partitions,
    read_table,
)

# Batch ID reserved for a table's initial rows.
SEED_BATCH = -1

_STREAM_OWNER_FILE = "_stream.json"
_ROWS_PER_PAGE = 2048


class BatchLog:
    """An append-only table, sorted by ``sort_by`` within each batch partition."""

    def __init__(
        self, location: Location, schema: str, sort_by: Sequence[str], fan_in: int = 8
    ):
        self.location = location
        self.schema = schema
        self.sort_by = sort_by
        self.fan_in = fan_in

    def claim(self, stream_id: str) -> None:
        """Reserve the table for a stream, and refuse one that another stream has written to."""
        complete_pending_commit(self.location)
        owner_file = self.location / _STREAM_OWNER_FILE
        if not owner_file.exists() and not self._batch_ids():
            owner_file.write_json(stream_id)
        if not owner_file.exists() or owner_file.read_json() != stream_id:
            raise ValueError(
                f"{self.location.path} belongs to another stream or checkpoint"
            )

    def has_reached(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed."""
        complete_pending_commit(self.location)
        return any(committed_id >= batch_id for committed_id in self._batch_ids())

    def commit(self, batch_id: int, compute_batch: Callable[[], DataFrame]) -> bool:
        """Write the result of ``compute_batch``. Return False if the batch is already committed."""
        if self.has_reached(batch_id):
            return False
        self._merge_before(batch_id)
        staging_dir = new_staging_location(self.location)
        self._write(compute_batch(), staging_dir, in_ranges=batch_id == SEED_BATCH)
        staging_dir.move_to(self.location / _folder(batch_id))
        return True

    def batch(self, batch_id: int) -> DataFrame:
        """Read the seed batch or the latest batch. Other batches may have been compacted."""
        return read_partitions(self.location / _folder(batch_id), [], self.schema)

    def stream_of_seed(self) -> DataFrame:
        """Read the seed batch as a streaming DataFrame. Its partition is never compacted."""
        seed_dir = self.location / _folder(SEED_BATCH)
        return seed_dir.spark.readStream.schema(self.schema).parquet(seed_dir.path)

    def read(self, at_least: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally prefiltered by the keys in ``at_least``.

        All columns of ``at_least`` form the key. The result includes every matching row but may
        also include false positives.
        """
        log_df = read_table(self.location.spark, self.location.path, self._entry_schema)
        if at_least is not None and self._batch_ids():
            log_df = prefilter_by_keys(
                log_df, at_least, at_least.columns, is_sorted=True
            )
        return self._rows(log_df)

    @property
    def _entry_schema(self) -> str:
        return f"{self.schema}, batch bigint"

    def _rows(self, log_df: DataFrame) -> DataFrame:
        return log_df.drop("batch")

    def _batch_ids(self) -> list[int]:
        return [
            int(f.name.removeprefix("batch=")) for f in self.location.children("batch=")
        ]

    def _merge_before(self, batch_id: int) -> None:
        """Compact the last N batches, for the highest power N of ``fan_in`` dividing ``batch_id``."""
        span = 1
        while batch_id > 0 and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        ids_to_merge = sorted(
            committed_id
            for committed_id in self._batch_ids()
            if committed_id >= batch_id - span
        )
        if len(ids_to_merge) > 1:
            partitions = list(map(_folder, ids_to_merge))
            staging_dir = new_staging_location(self.location)
            log_df = read_partitions(self.location, partitions, self._entry_schema)
            self._write(
                self._rows(log_df), staging_dir / partitions[-1], in_ranges=True
            )
            replace_partitions(staging_dir, self.location, drop=partitions)

    def _write(self, df: DataFrame, folder: Location, in_ranges: bool) -> None:
        """Write sorted Parquet files, range-partitioned if ``in_ranges`` is set.

        The source partition ID acts as a salt, so a hot key can be split across ranges.
        """
        if in_ranges:
            df = df.withColumn("_task", spark_partition_id())
            df = df.repartitionByRange(*self.sort_by, "_task").drop("_task")
        writer = df.sortWithinPartitions(*self.sort_by).write
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            folder.path
        )


class UpsertLog(BatchLog):
    """A merge-on-read table keyed by ``sort_by``. Reads return the latest row for each key.

    Each batch holds only changed rows, so write cost scales with the change, not the table size.
    """

    def _rows(self, log_df: DataFrame) -> DataFrame:
        return top_n_per_key(log_df, self.sort_by, [desc("batch")], 1, "age").drop(
            "batch", "age"
        )


def _folder(batch_id: int) -> str:
    return f"batch={batch_id}"
