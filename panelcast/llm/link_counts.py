"""Document frequencies of linked token id pairs, computed with an external merge sort.

1. Each task buffers a bounded number of pair-document records and then spills them: they are
   partitioned by the low bits of their first id, sorted, and compressed into one run per bucket.
2. Each bucket's runs are heap-merged, a few dozen at a time, until one remains. That run is sorted
   by first id, which gives the maximum count for each first id.
3. The totals and maxima (the "answers") are propagated back down the merge tree to the spills,
   where they are aggregated per document.

A run stores each pair once, regardless of how many documents contain it. Frequent pairs therefore
cause no skew in the merges, and no task's input grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelcast.llm import runs
from panelcast.llm.compression import pack, unpack
from panelcast.llm.ragged import rebatch_by_size, flatten_bytes
from panelcast.llm.shipping import ship_library
from panelcast.sources.storage import Workspace

# One distinct link in a document: the two ids and their occurrence count. Ids must be below 2**20.
LINK_DTYPE = np.dtype([("a", "<u4"), ("b", "<u4"), ("times", "<u4")])
ID_BITS = 20

_RADIX_BITS = 5
_DOCUMENT_BITS = 63 - _RADIX_BITS - 2 * ID_BITS

# Sentinel bucket for the spill row that stores the documents' passthrough columns instead of a run.
_PASSTHROUGH_BUCKET = -1

_BLOCKS_TYPE = pa.list_(pa.binary())
_RUN_SCHEMA = "bucket int, run bigint, blocks array<binary>"
_SPILL_SCHEMA = f"{_RUN_SCHEMA}, holders binary"


class LinkCounts:
    """Corpus-wide counts of the ``links`` in ``docs``, stored as tables in the ``work`` workspace.

    ``links`` is a binary column of ``LINK_DTYPE`` records; null means no links. Each row is treated
    as a separate document, regardless of its id. Each spill holds about ``spill_bytes`` of rows,
    and each merge combines about ``fan_in`` runs.
    """

    def __init__(
        self,
        docs: DataFrame,
        work: Workspace,
        spill_bytes: int = 12 << 20,
        fan_in: int = 64,
    ):
        ship_library(docs.sparkSession)
        docs = docs.drop("n_best", "count_sum")
        self._carried = docs.drop("links").schema
        spill_fn = partial(_spill_batches, spill_bytes=spill_bytes)
        self._spills = work.save(docs.mapInArrow(spill_fn, _SPILL_SCHEMA), "runs")
        n_spills = self._spills.filter(col("bucket") == _PASSTHROUGH_BUCKET).count()
        partial_counts = self._spills.filter(col("bucket") != _PASSTHROUGH_BUCKET).drop(
            "holders"
        )
        self._totals, self._answers = _merge_and_distribute_totals(
            partial_counts, n_spills, max(fan_in, 2), work
        )

    def pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its document frequency, ``n_docs``.

        ``is_best`` marks the pairs with the highest count for their ``a_id``.
        """
        schema = "a_id bigint, b_id bigint, n_docs bigint, is_best boolean"
        return self._totals.select("blocks").mapInArrow(_unpack_pairs, schema)

    def documents(self) -> DataFrame:
        """Return the documents with ``links`` replaced by ``n_best`` and ``count_sum``.

        ``count_sum`` sums the corpus-wide pair count over all links, including repeats. ``n_best``
        is the number of links whose count is the maximum for their first id, including ties.
        """
        spills = self._spills.drop("blocks").groupBy("run")
        schema = self._carried[:].add("n_best", "long").add("count_sum", "long")
        return spills.cogroup(self._answers.groupBy("run")).applyInArrow(
            _compute_document_stats, schema
        )


def _merge_and_distribute_totals(
    partial_counts: DataFrame, n_runs: int, fan_in: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Merge runs recursively and return the global totals per bucket and per input run."""
    n_groups = max(1, -(-n_runs // fan_in))
    group_id = pmod(xxhash64("run"), lit(n_groups))
    merge_groups = partial_counts.withColumn("into", group_id).groupBy("bucket", "into")
    group_counts = merge_groups.applyInArrow(
        lambda merge: _merge_run_group(merge, is_last=n_groups == 1), _RUN_SCHEMA
    )
    merged = work.save(group_counts, "merged-runs")
    if n_groups == 1:
        totals = answers = merged
    else:
        totals, answers = _merge_and_distribute_totals(merged, n_groups, fan_in, work)
    return totals, merge_groups.cogroup(answers.groupBy("bucket", "run")).applyInArrow(
        _distribute_group_totals, _RUN_SCHEMA
    )


def _spill_batches(
    batches: Iterator[pa.RecordBatch], spill_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield spills, each identified by its partition id and sequence number in that partition."""
    first_spill_id = TaskContext.get().partitionId() << 32
    for spill_id, docs in enumerate(
        _buffer_batches(batches, spill_bytes), first_spill_id
    ):
        yield _build_spill(docs, spill_id)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], spill_bytes: int
) -> Iterator[pa.RecordBatch]:
    def combine_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(buffer)
            .combine_chunks()
            .to_batches(1 << _DOCUMENT_BITS)
        )

    buffer, buffered_bytes = [], 0
    for batch in rebatch_by_size(batches, "links", spill_bytes // 4):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= spill_bytes:
            yield from combine_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from combine_batches(buffer)


def _build_spill(docs: pa.RecordBatch, spill_id: int) -> pa.RecordBatch:
    """Build a sorted run of pair counts for each bucket, with document postings in the same order."""
    data, offsets = flatten_bytes(docs["links"])
    links = data.view(LINK_DTYPE)
    a_ids = links["a"].astype(np.int64)
    keys = ((a_ids % (1 << _RADIX_BITS)) << ID_BITS | a_ids) << ID_BITS | links["b"]
    doc_indices = np.repeat(
        np.arange(len(docs)), np.diff(offsets) // LINK_DTYPE.itemsize
    )
    order = np.argsort(keys << _DOCUMENT_BITS | doc_indices)
    bucket_bounds = np.arange((1 << _RADIX_BITS) + 1) << (2 * ID_BITS)

    rows = [(_PASSTHROUGH_BUCKET, None, _serialize_rows(docs.drop_columns("links")))]
    for bucket, (start, stop) in enumerate(
        pairwise(keys.searchsorted(bucket_bounds, sorter=order))
    ):
        if start < stop:
            link_indices = order[start:stop]
            pair_starts = np.flatnonzero(np.diff(keys[link_indices], prepend=-1))
            pairs = links[link_indices[pair_starts]]
            pair_counts = np.column_stack(
                [pairs["a"], pairs["b"], np.diff(pair_starts, append=len(link_indices))]
            )
            postings = np.column_stack(
                [
                    np.diff(doc_indices[link_indices], prepend=0),
                    links["times"][link_indices],
                ]
            )
            rows.append((bucket, runs.encode_run(pair_counts), pack(postings)))
    buckets, blocks, postings = zip(*rows)
    columns = _build_run_columns(buckets, [spill_id] * len(rows), blocks)
    return pa.record_batch({**columns, "holders": pa.array(postings, pa.binary())})


def _merge_run_group(merge: pa.Table, is_last: bool) -> pa.Table:
    merged = runs.merge_counts(merge["blocks"].to_pylist())
    blocks = [runs.with_maxima(merged) if is_last else merged]
    return pa.table(
        _build_run_columns(
            [merge["bucket"][0].as_py()], [merge["into"][0].as_py()], blocks
        )
    )


def _distribute_group_totals(merge: pa.Table, merged: pa.Table) -> pa.Table:
    answers = runs.distribute_totals(
        merge["blocks"].to_pylist(), merged["blocks"][0].as_py()
    )
    return pa.table(
        _build_run_columns(
            merge["bucket"].to_pylist(), merge["run"].to_pylist(), answers
        )
    )


def _compute_document_stats(spill: pa.Table, answers: pa.Table) -> pa.Table:
    postings = dict(zip(spill["bucket"].to_pylist(), spill["holders"].to_pylist()))
    docs = pa.ipc.open_stream(postings[_PASSTHROUGH_BUCKET]).read_all()
    n_best, count_sum = np.zeros((2, len(docs)), np.int64)
    for bucket, run in zip(
        answers["bucket"].to_pylist(), answers["blocks"].to_pylist()
    ):
        doc_deltas, occurrences = unpack(postings[bucket], 2).T
        _, _, n_postings, total, max_total = runs.decode_run(run, runs.ANSWER_WIDTH).T
        doc_indices = np.cumsum(doc_deltas)
        np.add.at(count_sum, doc_indices, occurrences * np.repeat(total, n_postings))
        np.add.at(
            n_best, doc_indices, occurrences * np.repeat(total == max_total, n_postings)
        )
    return docs.append_column("n_best", [n_best]).append_column(
        "count_sum", [count_sum]
    )


def _unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["blocks"].flatten():
            a_ids, b_ids, _, total, max_total = unpack(
                block.as_py(), runs.ANSWER_WIDTH
            ).T
            columns = {
                "a_id": a_ids,
                "b_id": b_ids,
                "n_docs": total,
                "is_best": total == max_total,
            }
            yield pa.record_batch(columns)


def _build_run_columns(
    buckets: Sequence[int], run_ids: Sequence[int], blocks: Sequence[runs.Run | None]
) -> dict[str, pa.Array]:
    return {
        "bucket": pa.array(buckets, pa.int32()),
        "run": pa.array(run_ids, pa.int64()),
        "blocks": pa.array(blocks, _BLOCKS_TYPE),
    }


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()
