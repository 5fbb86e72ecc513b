"""Compress integer arrays into zstd blocks to reduce shuffle and temporary table size."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(rows: np.ndarray) -> bytes:
    """Compress a two-dimensional integer array.

    Values are zigzag-encoded and split into byte planes, so that small numbers produce long runs
    of zeros. High-order bytes that are zero in every value are omitted.
    """
    columns = np.ascontiguousarray(rows.T, "<i8").ravel()
    zigzag = ((columns << 1) ^ (columns >> 63)).view("<u8")
    n_bytes = max(1, (int(zigzag.max(initial=0)).bit_length() + 7) // 8)
    planes = zigzag.view(np.uint8).reshape(-1, 8)[:, :n_bytes].T
    return bytes([n_bytes]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(block: bytes, width: int) -> np.ndarray:
    """Decompress a ``block`` produced by ``pack`` into rows of ``width`` 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        block[0], -1
    )
    zigzag = np.zeros(planes.shape[1], np.uint64)
    for byte_index, plane in enumerate(planes):
        zigzag |= plane.astype(np.uint64) << (8 * byte_index)
    columns = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    return columns.reshape(width, -1).T
