"""Word shingle sets, with each shingle represented as a 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.ragged import flatten_bytes, lengths_to_offsets, slice_by_size, spans

_BATCH_BYTES = 2 << 20


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated hashes of the ``width``-word shingles of each text.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words has
    a single shingle containing all of them. A null text, or one without words, has no shingles.
    """
    texts = texts.fill_null("")
    for batch_slice in slice_by_size(np.diff(flatten_bytes(texts)[1]), _BATCH_BYTES):
        hashes, offsets = _hash_shingles(*_hash_words(texts[batch_slice]), width)
        for start, stop in pairwise(offsets.tolist()):
            sorted_hashes = np.sort(hashes[start:stop])
            is_first = np.ones(len(sorted_hashes), bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            yield sorted_hashes[is_first]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = np.diff(lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()])
    return hashes[encoded.indices.to_numpy()[is_nonempty]], n_words


def _hash_shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = spans(lengths_to_offsets(n_words)[:-1], n_shingles)
    text_lengths = np.repeat(n_words, n_shingles)
    hashes = word_hashes[starts]
    for position in range(1, width):
        combined = splitmix64(hashes) ^ word_hashes.take(starts + position, mode="clip")
        hashes = np.where(position < text_lengths, combined, hashes)
    return splitmix64(hashes).view(np.int64), lengths_to_offsets(n_shingles)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
