"""Base classes for streaming jobs that read from a directory or replay a stored table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import get_stream_batch_bytes, with_defaults
from panelcast.sources.batch_log import BatchLog
from panelcast.sources.storage import (
    Workspace,
    new_scratch_location,
    generate_unique_name,
)
from panelcast.sources.tables import get_work_folder
from panelcast.streaming.state import STATE_SETTINGS

_REPLAYED_ROWS_PER_BATCH = 2_000_000


class StreamJob(ABC):
    """Incrementally updates ``table`` from Parquet files that land in an input directory.

    The checkpoint is stored alongside the table because the table's batch ids are only valid for
    that checkpoint. Recreating and starting a job for the same table resumes where it stopped.
    """

    input_schema: str

    def __init__(self, table: BatchLog):
        self.table = table
        self.spark = table.location.spark
        self._checkpoint = get_work_folder(table.location) / "checkpoint"
        stream_id_file = self._checkpoint / "stream.json"
        if not stream_id_file.exists():
            stream_id_file.write_json(generate_unique_name("stream"))
        self.stream_id = stream_id_file.read_json()
        table.claim(self.stream_id)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    def start(self, input_dir: str, until_caught_up: bool = False) -> StreamingQuery:
        """Stream from ``input_dir`` recursively, indefinitely or until existing files are consumed.

        Files are processed oldest first, with a byte limit per micro-batch.
        """
        max_bytes = get_stream_batch_bytes(self.spark)
        return self._start(input_dir, until_caught_up, maxBytesPerTrigger=max_bytes)

    def replay(
        self, df: DataFrame, order_col: str, least_batches: int = 3
    ) -> DataFrame:
        """Replay ``df`` through a new job in ascending ``order_col`` batches; return its table."""
        n_batches = max(least_batches, df.count() // _REPLAYED_ROWS_PER_BATCH + 1)
        quantiles = [n / n_batches for n in range(1, n_batches)]
        upper_bounds = (
            df.agg(percentile_approx(order_col, quantiles, 40 * n_batches)).first()[0]
            or []
        )
        batch_index = size(
            F.filter(
                lit(upper_bounds).cast("array<bigint>"),
                lambda bound: col(order_col) > bound,
            )
        )

        scratch_dir = new_scratch_location(self.spark, "replay")
        staging_dir = scratch_dir / "waiting"
        input_dir = scratch_dir / "inbox"
        df.withColumn("turn", batch_index).write.partitionBy("turn").parquet(
            staging_dir.path
        )
        input_dir.make_folder()

        query = self._start(input_dir.path, until_caught_up=False)
        try:
            query.processAllAvailable()
            for index in range(n_batches):
                if (staging_dir / f"turn={index}").exists():
                    (staging_dir / f"turn={index}").move_to(input_dir / str(index))
                    query.processAllAvailable()
        finally:
            query.stop()
        return self.table.read()

    def _start(
        self, input_dir: str, until_caught_up: bool, **options: int | str
    ) -> StreamingQuery:
        reader = self.spark.readStream.schema(self.input_schema).options(**options)
        writer = self.prepare(
            reader.parquet(input_dir, recursiveFileLookup=True)
        ).writeStream
        if until_caught_up:
            writer = writer.trigger(availableNow=True)
        with with_defaults(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self.process).start(
                checkpointLocation=self._checkpoint.path
            )


class StatefulJob(StreamJob):
    """Applies stateful operators in ``prepare`` and commits each micro-batch's ``changes``."""

    def changes(self, batch: DataFrame, work: Workspace) -> DataFrame:
        """Return the rows to insert or update, given the output of the stateful operators."""
        return batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch. An already committed batch is still evaluated to update the state."""
        with Workspace(self.spark, "batch") as work:
            if not self.table.commit(batch_id, lambda: self.changes(batch, work)):
                batch.write.format("noop").mode("append").save()
