"""PartEnum word signatures and a task-local self-join on them.

A word is represented as a binary vector with one dimension per letter occurrence: "first a",
"second a" and so on. One edit changes at most two dimensions. The dimensions are hashed into parts,
and a signature is the word's projection onto a subset of the parts. For any two differing
dimensions, at least one subset excludes both, so words within one edit always share a signature
(Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.ragged import flatten_bytes, slice_by_size, spans
from panelcast.llm.shingles import splitmix64

# Signature groups of up to this many words are compared pairwise; larger groups are split first.
SMALL_GROUP_SIZE = 8

_HAMMING_DISTANCE = 2
_LETTERS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that hashes dimensions into ``partitions``, each split into ``parts``."""

    partitions: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.parts <= self._differences:
            raise ValueError(
                f"{self.partitions} partitions need over {self._differences} parts"
            )

    @property
    def choices(self) -> list[tuple[int, ...]]:
        """The parts covered by each signature: all but ``_differences`` parts of one partition."""
        return [
            choice
            for first_part in range(0, self.partitions * self.parts, self.parts)
            for choice in combinations(
                range(first_part, first_part + self.parts), self._covered
            )
        ]

    @property
    def choices_for_insertions(self) -> list[int]:
        """Indexes of the ``choices`` needed to detect insertions.

        An insertion changes one dimension, so any choices with an empty intersection suffice.
        """
        choices = list(map(set, self.choices))
        selected, common_parts = [0], choices[0]
        while common_parts:
            selected.append(
                int(np.argmin([len(common_parts & choice) for choice in choices]))
            )
            common_parts = common_parts & choices[selected[-1]]
        return selected

    def signatures(self, words: pa.Array) -> np.ndarray:
        """Return one row per word, with a 64-bit hash of its projection onto each choice."""
        code_points, lengths = to_code_points(words)
        word_idx = np.repeat(np.arange(len(words)), lengths)
        sorted_keys = np.sort(word_idx << 32 | code_points)
        occurrence = np.arange(len(sorted_keys)) - np.searchsorted(
            sorted_keys, sorted_keys
        )
        dimension = splitmix64(
            ((occurrence + 1) << 32 | sorted_keys & 0xFFFFFFFF).view(np.uint64)
        )

        part_hashes = np.zeros((len(words), self.partitions * self.parts), np.uint64)
        np.add.at(
            part_hashes,
            (word_idx, (dimension % part_hashes.shape[1]).astype(np.intp)),
            dimension,
        )
        projections = part_hashes[:, np.array(self.choices)].sum(axis=2)
        return splitmix64(
            projections + np.arange(len(self.choices), dtype=np.uint64)
        ).view(np.int64)

    @property
    def _differences(self) -> int:
        """Words within one edit differ in at most this many dimensions of some partition."""
        return _HAMMING_DISTANCE // self.partitions

    @property
    def _covered(self) -> int:
        return self.parts - self._differences


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and each word's length in code points."""
    text = flatten_bytes(words)[0].tobytes().decode()
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4"),
        pc.utf8_length(words).to_numpy(),
    )


def find_one_edit_pairs(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of rows that share a ``signature`` and whose ``word`` differs by one edit.

    Each row targets pairs whose shorter word has ``length`` letters and whose edit lies between
    positions ``start`` and ``stop`` of that word. The row's own word therefore has ``length`` or
    ``length + 1`` letters.
    """
    code_points, word_lengths = to_code_points(members["word"].combine_chunks())
    ends = np.cumsum(word_lengths)
    signature, length, start, stop = (
        members[name].to_numpy() for name in ("signature", "length", "start", "stop")
    )
    matches = [np.zeros((2, 0), np.intp)]
    for shorter_length in np.unique(length):
        rows = np.flatnonzero(length == shorter_length)
        positions = np.arange(shorter_length)
        words = _WordMatrix(
            code_points[(ends - word_lengths)[rows, None] + positions],
            code_points[ends[rows, None] - 1 - positions],
            word_lengths[rows] > shorter_length,
        )
        for pairs in words.candidates(
            signature[rows].view(np.uint64), start[rows], stop[rows]
        ):
            matches.append(rows[pairs[:, words.are_near(*pairs)]])
    return tuple(np.concatenate(matches, axis=1))


@dataclass(frozen=True)
class _WordMatrix:
    """Fixed-width word prefixes (``forwards``) and reversed suffixes (``backwards``).

    ``is_longer`` flags the words that are one letter longer than that width.
    """

    forwards: np.ndarray
    backwards: np.ndarray
    is_longer: np.ndarray

    def candidates(
        self, signatures: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs from a sort-based self-join on the signatures.

        Oversized buckets are split by bisecting the edit range. Words one edit apart match outside
        the half that contains the edit, so each word goes into a bucket for each half, keyed by a
        hash of its letters outside that half, and no pair is missed.
        """
        prefix_hashes = _prefix_hashes(self.forwards, 1)
        suffix_hashes = _prefix_hashes(self.backwards, 2)
        length = self.forwards.shape[1]
        word_idx = np.arange(len(signatures))
        keys = signatures
        while len(word_idx):
            order = np.argsort(keys >> 1 << 1 | self.is_longer[word_idx])
            word_idx, keys, start, stop = (
                word_idx[order],
                keys[order],
                start[order],
                stop[order],
            )
            bucket = np.cumsum(np.append(False, keys[1:] >> 1 != keys[:-1] >> 1))
            sizes = np.bincount(bucket)
            can_split = np.bincount(bucket, stop - start > 1) == sizes
            should_split = ((sizes > SMALL_GROUP_SIZE) & can_split)[bucket]

            left = np.flatnonzero(~should_split & ~self.is_longer[word_idx])
            n_pairs = np.cumsum(sizes)[bucket[left]] - left - 1
            for chunk in slice_by_size(n_pairs, _LETTERS_PER_BATCH // (length + 1)):
                right = spans(left[chunk] + 1, n_pairs[chunk])
                yield word_idx[
                    np.stack([np.repeat(left[chunk], n_pairs[chunk]), right])
                ]

            word_idx = np.tile(word_idx[should_split], 2)
            keys = np.tile(keys[should_split], 2)
            start, middle, stop = (
                pos[should_split] for pos in (start, (start + stop) // 2, stop)
            )
            start, stop = np.concatenate([start, middle]), np.concatenate(
                [middle, stop]
            )
            context_hash = (
                prefix_hashes[word_idx, start] + suffix_hashes[word_idx, length - stop]
            )
            keys = splitmix64(keys + context_hash + start.astype(np.uint64))

    def are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the common prefix and suffix cover all but one letter of the longer word."""
        prefix_len = _common_prefix_length(self.forwards[left], self.forwards[right])
        suffix_len = _common_prefix_length(self.backwards[left], self.backwards[right])
        length = self.forwards.shape[1]
        is_insertion = self.is_longer[left] | self.is_longer[right]
        return np.where(
            is_insertion,
            prefix_len + suffix_len >= length,
            prefix_len + suffix_len == length - 1,
        )


def _prefix_hashes(code_points: np.ndarray, salt: int) -> np.ndarray:
    """Return a hash of every prefix of each word, starting with the empty prefix."""
    weights = splitmix64(np.arange(code_points.shape[1], dtype=np.uint64) << 2 | salt)
    return np.pad(np.cumsum(code_points * weights, axis=1), ((0, 0), (1, 0)))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differs = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=differs[:, :-1])
    return differs.argmax(axis=1)
