"""Sorted, compressed runs of id pairs, and their k-way merge within a single task.

A run is a list of zstd blocks. Its records are integer rows sorted by their first two columns, the
ids ``a`` and ``b``. Only one block per run is decompressed at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np

from panelcast.llm.compression import pack, unpack

Run = list[bytes]

# A count record (TALLY_WIDTH) is (a, b, documents). A result record (ANSWER_WIDTH) appends the
# pair's total and the maximum total for its ``a``.
TALLY_WIDTH, ANSWER_WIDTH = 3, 5
A, B, DOCUMENTS, TOTAL, HIGHEST = range(ANSWER_WIDTH)

_BLOCK_RECORDS = 8192


class RunWriter:
    """Buffers and compresses records into a run. Records must be added in ascending order."""

    def __init__(self) -> None:
        self._blocks: Run = []
        self._held: list[np.ndarray] = []
        self._n_held = 0

    def add(self, records: np.ndarray) -> None:
        self._held.append(records)
        self._n_held += len(records)
        if self._n_held >= _BLOCK_RECORDS:
            self._flush()

    def finish(self) -> Run:
        self._flush()
        return self._blocks

    def _flush(self) -> None:
        if self._held:
            self._blocks += encode_run(np.concatenate(self._held))
        self._held, self._n_held = [], 0


def encode_run(records: np.ndarray) -> Run:
    """Compress already sorted records into a run."""
    return list(
        map(pack, np.array_split(records, max(1, len(records) // _BLOCK_RECORDS)))
    )


def decode_run(run: Run, width: int) -> np.ndarray:
    """Decompress a run into a single array of records."""
    return np.concatenate([unpack(block, width) for block in run])


def merge_counts(count_runs: Sequence[Run]) -> Run:
    """Merge ``count_runs`` into one run, summing the counts for each pair."""
    writer = RunWriter()
    for _, chunks in _merge_runs([(run, TALLY_WIDTH) for run in count_runs]):
        writer.add(_sum_by_second_id(np.concatenate(chunks)))
    return writer.finish()


def with_maxima(totals: Run) -> Run:
    """Build result records from final counts, relying on the run being sorted by ``a``."""
    writer = RunWriter()
    for _, chunks in _merge_runs([(totals, TALLY_WIDTH)]):
        records = np.concatenate(chunks)
        counts = records[:, DOCUMENTS]
        writer.add(
            np.column_stack([records, counts, np.full(len(counts), counts.max())])
        )
    return writer.finish()


def distribute_totals(count_runs: Sequence[Run], results: Run) -> list[Run]:
    """Merge-join the ``results`` aggregated from ``count_runs`` back onto each input run."""
    writers = [RunWriter() for _ in count_runs]
    for run_ids, chunks in _merge_runs(
        [*((run, TALLY_WIDTH) for run in count_runs), (results, ANSWER_WIDTH)]
    ):
        n_count_chunks = run_ids.index(len(count_runs))
        counts = np.concatenate(chunks[:n_count_chunks])
        lookup = np.concatenate(chunks[n_count_chunks:])
        joined = lookup[np.searchsorted(lookup[:, B], counts[:, B])]
        joined[:, DOCUMENTS] = counts[:, DOCUMENTS]
        start = 0
        for run_id, chunk in zip(run_ids, chunks[:n_count_chunks]):
            writers[run_id].add(joined[start : start + len(chunk)])
            start += len(chunk)
    return [writer.finish() for writer in writers]


def _merge_runs(runs: Sequence[tuple[Run, int]]) -> Iterator[tuple[tuple, tuple]]:
    """Heap-merge (run, width) pairs, yielding the run indices and record chunks for each ``a``."""
    cursors = (
        _group_by_first_id(run_id, run, width)
        for run_id, (run, width) in enumerate(runs)
    )
    for _, group in groupby(heapq.merge(*cursors, key=itemgetter(0)), itemgetter(0)):
        _, run_ids, chunks = zip(*group)
        yield run_ids, chunks


def _group_by_first_id(
    run_id: int, run: Run, width: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    for block in run:
        records = unpack(block, width)
        ids, starts = np.unique(records[:, A], return_index=True)
        for a, (start, stop) in zip(
            ids.tolist(), pairwise([*starts.tolist(), len(records)])
        ):
            yield a, run_id, records[start:stop]


def _sum_by_second_id(records: np.ndarray) -> np.ndarray:
    """Sum the counts by ``b`` for records that share the same ``a``."""
    sorted_records = records[np.argsort(records[:, B])]
    group_starts = np.flatnonzero(np.diff(sorted_records[:, B], prepend=-1))
    summed = sorted_records[group_starts]
    summed[:, DOCUMENTS] = np.add.reduceat(sorted_records[:, DOCUMENTS], group_starts)
    return summed
