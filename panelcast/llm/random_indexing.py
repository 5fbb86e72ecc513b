"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Each word has a sparse random *index vector* for each position in the context window. A word's
vector is the sum of its neighbours' index vectors over the whole corpus. These sums are
order-independent, and words are hashed into a fixed number of slots, so the model size depends
only on its configuration.

A word is a sequence of letters, of digits or of other visible characters. Tokenization is
case-sensitive, so symbol sequences and all-caps words get their own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from panelcast.llm.compression import pack, unpack
from panelcast.llm.ragged import (
    rebatch_by_size,
    to_binary_array,
    flatten_bytes,
    slice_by_size,
)
from panelcast.llm.shipping import ship_library

_BATCH_BYTES = 1 << 20
_WORDS_PER_BATCH = 4096
_SLOTS_PER_SLICE = 1024
_TASKS_PER_PARTIAL_SUM = 1024

# Document features include the mean cosine similarity between words at each of these distances.
_CONTEXT_DISTANCES = (1, 2)

_SUMS_SCHEMA = "slice bigint, sums binary"

# Lookup table from byte to character class. All non-ASCII bytes are treated as letters.
_BLANK, _LETTER, _DIGIT, _SYMBOL = range(4)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _BLANK
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[[byte for byte in range(256) if byte >= 0x80 or chr(byte).isalpha()]] = (
    _LETTER
)


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Model hyperparameters. The model takes ``4 * slots * dimensions`` bytes (16 MB by default)."""

    slots: int = 1 << 16
    dimensions: int = 64
    window: int = 2
    nonzeros: int = 4
    seed: int = 0

    @property
    def offsets(self) -> list[int]:
        """Positions of the context words relative to the centre word."""
        return [offset for offset in range(-self.window, self.window + 1) if offset]


def learn_word_vectors(
    docs_df: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Learn a unit vector per slot from the untruncated ``text`` column; empty slots get zeros.

    Vectors are mean-centred, so each captures how a word's context differs from the corpus average.
    """
    sums = compute_context_sums(docs_df, indexing)
    contexts, counts = sums[:, :-1], sums[:, -1:]
    mean_context = (contexts.sum(axis=0) / max(counts.sum(), 1)).astype(np.float32)
    vectors = contexts.astype(np.float32) - counts.astype(np.float32) * mean_context
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def compute_context_sums(
    docs_df: DataFrame, indexing: RandomIndexingConfig
) -> np.ndarray:
    """Return the exact context sum for each slot, with the slot's word count in the last column.

    Each task aggregates its own partition and splits the result into slices, which are then merged
    in a two-level tree aggregation.
    """
    ship_library(docs_df.sparkSession)
    width = indexing.dimensions + 1
    sum_slices = partial(_sum_slices, width=width)
    texts_df = docs_df.select(col("text").cast("string"))
    task_sums_df = texts_df.mapInArrow(
        partial(_sum_contexts, indexing=indexing), _SUMS_SCHEMA
    )
    task_sums_df = task_sums_df.withColumn(
        "team", floor(spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
    )
    partial_sums_df = task_sums_df.repartition("team", "slice").mapInArrow(
        sum_slices, _SUMS_SCHEMA
    )
    sums = np.zeros((indexing.slots, width), np.int64)
    for start, block in (
        partial_sums_df.repartition("slice")
        .mapInArrow(sum_slices, _SUMS_SCHEMA)
        .collect()
    ):
        sums[start : start + _SLOTS_PER_SLICE] = unpack(block, width)
    return sums


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per untruncated text, all zeros if it is null or has no words.

    The features are the mean word vector, the mean cosine similarities between nearby words, the
    norm of the mean vector and the log word count. The similarities and the norm increase with
    repetition.
    """
    n_dimensions = vectors.shape[1]
    sums = np.zeros((len(texts), n_dimensions + len(_CONTEXT_DISTANCES)))
    n_words = np.zeros(len(texts))
    for batch_slice in slice_by_size(np.diff(flatten_bytes(texts)[1]), _BATCH_BYTES):
        slots, offsets = hash_words_to_slots(texts[batch_slice], len(vectors))
        n_words[batch_slice] = np.diff(offsets)
        for acc, text_slots in zip(sums[batch_slice], np.split(slots, offsets[1:-1])):
            _accumulate_word_vectors(acc, text_slots, vectors)
    means = sums / np.maximum(n_words, 1)[:, None]
    norms = np.linalg.norm(means[:, :n_dimensions], axis=1)
    return np.column_stack([means, norms, np.log1p(n_words)]).astype(np.float32)


def hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return a flat array of word slots and each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = classes[boundaries[:-1]] != _BLANK
    encoded = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    slots = (hashes % n_slots).astype(np.intp)[encoded.indices.to_numpy()]
    return slots, np.searchsorted(boundaries[:-1][is_word], offsets)


@lru_cache(maxsize=1)
def index_vectors(indexing: RandomIndexingConfig) -> np.ndarray:
    """Return each non-zero entry's dimension by (offset, entry, slot). Entries alternate +1 and -1."""
    shape = (len(indexing.offsets), indexing.nonzeros, indexing.slots)
    return np.random.default_rng(indexing.seed).integers(
        0, indexing.dimensions, shape, np.int16
    )


def _accumulate_word_vectors(
    acc: np.ndarray, slots: np.ndarray, vectors: np.ndarray
) -> None:
    n_dimensions = vectors.shape[1]
    for start in range(0, len(slots), _WORDS_PER_BATCH):
        word_vectors = vectors.take(
            slots[start : start + _WORDS_PER_BATCH + max(_CONTEXT_DISTANCES)], axis=0
        )
        acc[:n_dimensions] += word_vectors[:_WORDS_PER_BATCH].sum(axis=0)
        for feature_idx, distance in enumerate(_CONTEXT_DISTANCES, n_dimensions):
            shifted = word_vectors[distance : distance + _WORDS_PER_BATCH]
            acc[feature_idx] += np.einsum(
                "wd,wd->", word_vectors[: len(shifted)], shifted
            )


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], indexing: RandomIndexingConfig
) -> Iterator[pa.RecordBatch]:
    width = indexing.dimensions + 1
    sums = np.zeros(indexing.slots * width, np.int64)
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        slots, offsets = hash_words_to_slots(batch["text"], indexing.slots)
        text_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
        np.add.at(sums, slots * width + indexing.dimensions, 1)
        for offset, entries in zip(indexing.offsets, index_vectors(indexing)):
            pair_starts = np.flatnonzero(
                text_ids[: -abs(offset)] == text_ids[abs(offset) :]
            )
            centres = pair_starts - min(offset, 0)
            row_starts = slots[centres] * width
            neighbours = slots[centres + offset]
            for entry_idx, dimensions in enumerate(entries):
                np.add.at(
                    sums,
                    row_starts + dimensions[neighbours],
                    -1 if entry_idx % 2 else 1,
                )
    table = sums.reshape(-1, width)
    starts = range(0, indexing.slots, _SLOTS_PER_SLICE)
    yield _slices_to_batch(
        {start: table[start : start + _SLOTS_PER_SLICE] for start in starts}
    )


def _sum_slices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, block in zip(batch["slice"].to_pylist(), batch["sums"].to_pylist()):
            slices[start] = slices.get(start, 0) + unpack(block, width)
    yield _slices_to_batch(slices)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    blocks = {start: pack(sums) for start, sums in slices.items() if sums.any()}
    starts = pa.array(blocks.keys(), pa.int64())
    sums = pa.array(blocks.values(), pa.binary())
    return pa.record_batch({"slice": starts, "sums": sums})
