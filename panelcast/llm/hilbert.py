"""Hilbert curve sort keys that cluster similar documents together."""

from __future__ import annotations

from functools import cache

import numpy as np

_HASH_BITS = 10
_DIMENSIONS = 4
_GRID_BITS = 15
_DOCUMENTS_PER_BATCH = 1024


def compute_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute each document's Hilbert index from its token ids alone.

    Tokens are counted using signed feature hashing. The counts are square-root scaled, normalised
    and randomly projected to a few dimensions. The resulting coordinates are approximately normally
    distributed, so a sigmoid is used to spread them over the grid.
    """
    keys = []
    for start in range(0, len(offsets) - 1, _DOCUMENTS_PER_BATCH):
        batch_offsets = offsets[start : start + _DOCUMENTS_PER_BATCH + 1]
        points = _build_hashed_vectors(
            token_ids[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
        ) @ _build_random_projection(seed)
        cells = (1 + np.tanh(0.85 * points)) / 2 * ((1 << _GRID_BITS) - 1)
        keys.append(hilbert_index(cells.astype(np.int64), _GRID_BITS))
    return np.concatenate(keys)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``bits`` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert curve".
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    index, parity = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def _build_hashed_vectors(token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    buckets = (
        token_ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 31 - _HASH_BITS
    ).astype(np.int32)
    buckets += np.repeat(
        np.arange(len(lengths), dtype=np.int32) << _HASH_BITS + 1, lengths
    )
    counts_by_sign = np.bincount(buckets, minlength=len(lengths) << _HASH_BITS + 1)
    counts = (counts_by_sign[0::2] - counts_by_sign[1::2]).reshape(len(lengths), -1)
    l1_norms = np.maximum(np.abs(counts).sum(axis=1, keepdims=True), 1)
    return np.sign(counts) * np.sqrt(np.abs(counts) / l1_norms)


@cache
def _build_random_projection(seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((1 << _HASH_BITS, _DIMENSIONS))
