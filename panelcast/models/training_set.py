"""Training data in a compact, cached format for the hundreds of passes that boosting makes."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from panelcast.models.boosted_model import BoostedModel
from panelcast.models.trees import Block, Tree, apply_trees, histograms
from panelcast.sources.storage import get_shared_folder

# Cache blocks in the format sent to Python, so a pass needs no decompression. Each block is then
# a single allocation, which wastes the least memory when it is just under a power of two.
_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
_BYTES_PER_BLOCK = 4_000_000

_ROWS_PER_PACKET, _MIN_PACKETS_PER_TASK = 2000, 32
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
_HISTOGRAMS_PER_REDUCER = 64

# How often to fold finished trees into the cached blocks, and to checkpoint to truncate lineage.
_TREES_PER_FOLD = 8
_FOLDS_PER_CHECKPOINT = 5

# Python workers run a full garbage collection after every task, which can outlast the task itself.
# If a task starts with more objects than this, they belong to imported libraries and are frozen.
_MAX_SIZE_ESTIMATE_OBJECTS = 20_000


class TrainingSet(AbstractContextManager):
    """Binned rows and the model's expected counts, cached as array blocks on the executors.

    This is the only RDD in the library. Each pass is a single job with no query planning or data
    conversion. Its histograms, whose size is fixed by the tree depth, inputs and bins, are
    aggregated and consumed on the executors. Lost blocks are recomputed from the last checkpoint
    in the shared folder, or from the source rows.
    """

    def __init__(self, df: DataFrame, n_rows: int, label_col: str, model: BoostedModel):
        get_shared_folder(df.sparkSession)
        self._widths = model.bins_per_input
        self._blocks = _build_block_rdd(df, n_rows, label_col, model).persist(_STORAGE)
        self._folded_trees = self._folds = 0

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def next_levels(
        self,
        trees: Sequence[Tree],
        growing: Sequence[np.ndarray],
        select_splits: Callable,
    ) -> list:
        """Run one pass over all rows, collecting only ``select_splits``'s result per histogram."""
        previous_blocks = self._blocks
        levels_rdd = self.histograms(trees, growing).map(select_splits)
        levels = levels_rdd.collect()
        levels_rdd.cleanShuffleDependencies()
        if previous_blocks is not self._blocks:
            previous_blocks.unpersist()
        return levels

    def histograms(self, trees: Sequence[Tree], growing: Sequence[np.ndarray]) -> RDD:
        """Aggregate histograms over all rows after applying the finished ``trees``.

        Each ``growing`` tree, in order, gets its observed and expected sums by leaf, input and bin.
        """
        if len(trees) - self._folded_trees >= _TREES_PER_FOLD:
            self._fold(trees)
        new_trees = trees[self._folded_trees :]
        bins_per_input = self._widths

        def sum_partition(partials: Iterator[np.ndarray]) -> list[np.ndarray]:
            if len(gc.get_objects()) > _MAX_SIZE_ESTIMATE_OBJECTS:
                gc.freeze()
            total = sum(partials)
            return [total] if np.ndim(total) else []

        def split_by_tree(packed: np.ndarray) -> list[np.ndarray]:
            bin_mask = np.arange(max(bins_per_input)) < np.reshape(
                bins_per_input, (-1, 1)
            )
            padded = np.zeros(packed.shape[:2] + bin_mask.shape)
            padded[:, :, bin_mask] = packed
            return np.split(
                padded, np.cumsum([len(splits) + 1 for splits in growing])[:-1], axis=1
            )

        partials = self._blocks.map(
            lambda block: histograms(
                apply_trees(block, new_trees), growing, bins_per_input
            )
        )
        sums = partials.mapPartitions(sum_partition)
        n_tasks = self._blocks.getNumPartitions()
        while n_tasks > 1:
            n_tasks = math.ceil(n_tasks / _HISTOGRAMS_PER_REDUCER)
            keyed = sums.mapPartitionsWithIndex(
                lambda index, items: ((index, s) for s in items)
            )
            sums = keyed.partitionBy(n_tasks, int).values().mapPartitions(sum_partition)
        return sums.flatMap(split_by_tree)

    def _fold(self, trees: Sequence[Tree]) -> None:
        """Apply new trees lazily. The next pass computes and caches the blocks, so no job runs."""
        new_trees = trees[self._folded_trees :]
        blocks = self._blocks.map(lambda block: apply_trees(block, new_trees))
        self._blocks, self._folded_trees = blocks.persist(_STORAGE), len(trees)
        self._folds += 1
        if self._folds % _FOLDS_PER_CHECKPOINT == 0:
            blocks.checkpoint()


def _build_block_rdd(
    df: DataFrame, n_rows: int, label_col: str, model: BoostedModel
) -> RDD:
    """Bin rows map-side, repartition them evenly in small packets, and assemble them as blocks."""
    edges, mean = model.edges, model.mean
    rows_per_block = _BYTES_PER_BLOCK // (len(edges) + 1 + np.dtype(float).itemsize)
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    n_tasks = parallelism * math.ceil(n_rows / (parallelism * _MAX_ROWS_PER_TASK))
    rows_per_packet = min(
        _ROWS_PER_PACKET, math.ceil(n_rows / (n_tasks * _MIN_PACKETS_PER_TASK))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *values, observed = (column.to_numpy() for column in batch.columns)
            codes = np.array(
                [np.searchsorted(*pair, "right") for pair in zip(edges, values)], "u1"
            )
            chunks = [
                slice(i, i + rows_per_packet)
                for i in range(0, len(batch), rows_per_packet)
            ]
            yield pa.record_batch(
                {
                    "codes": [codes[:, chunk].tobytes() for chunk in chunks],
                    "observed": [observed[chunk].tobytes() for chunk in chunks],
                }
            )

    def build_block(packets: list[Row]) -> Block:
        codes = np.hstack(
            [np.frombuffer(p.codes, "u1").reshape(len(edges), -1) for p in packets]
        )
        observed = np.hstack([np.frombuffer(p.observed) for p in packets])
        downcast = observed.clip(0, 255).astype(np.uint8)
        observed = downcast if (downcast == observed).all() else observed
        return codes, observed, np.full(codes.shape[1], mean)

    def unpack(packets: Iterator[Row]) -> Iterator[Block]:
        buffer, n_buffered_rows = [], 0
        for packet in packets:
            buffer.append(packet)
            n_buffered_rows += len(packet.codes) // len(edges)
            if n_buffered_rows >= rows_per_block:
                yield build_block(buffer)
                buffer, n_buffered_rows = [], 0
        if buffer:
            yield build_block(buffer)

    columns = enumerate((*model.inputs, label_col))
    numeric_df = df.select(
        *(col(name).cast("double").alias(f"value_{i}") for i, name in columns)
    )
    packed_df = numeric_df.mapInArrow(pack, "codes binary, observed binary")
    return packed_df.repartition(n_tasks).rdd.mapPartitions(unpack)
