"""Elias-Fano coding of non-decreasing integers (Vigna, "Quasi-succinct indices").

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
stored verbatim. The high bits of value ``i`` set bit ``high + i`` of a bit vector, so a value is
decoded by locating the ``i``-th set bit. A sampled index of set-bit positions speeds up the lookup.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_SAMPLE_INTERVAL = 256
_MAX_VALUES = 1 << 30

# Header fields: value count, low bits per value, and size of the high bit vector in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence that supports reading any range without decoding the rest."""

    count: int
    low_width: int
    samples: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit ``values``."""
        values, count = np.asarray(values, np.uint64), len(values)
        if count > _MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(
                f"expected at most {_MAX_VALUES} values in ascending order"
            )
        mean_gap = int(values[-1]) // count if count else 0
        low_width = max(mean_gap.bit_length() - 1, 0)

        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(positions[-1] + 1 if count else 0, bool)
        high[positions] = True
        low = np.empty((count, low_width), bool)
        for bit in range(low_width):
            low[:, bit] = values >> bit & 1
        return cls(
            count,
            low_width,
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
            _pack_bits(high),
            _pack_bits(low),
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, scanning from the preceding sample."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}..{stop} is not within 0..{self.count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_sample, n_skipped = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[n_skipped:][
                : stop - start
            ]
        )

        values = (positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_width
        low = _unpack_bits(self.low, start * self.low_width, stop * self.low_width)
        for bit in range(self.low_width):
            values |= low[bit :: self.low_width].astype(np.uint64) << bit
        return values

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.high))
        return b"".join(
            [header, self.samples.tobytes(), self.high.tobytes(), self.low.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, high_bytes = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        sample_bytes = 4 * -(-count // _SAMPLE_INTERVAL)
        samples, high, low = np.split(body, [sample_bytes, sample_bytes + high_bytes])
        return cls(count, low_width, samples.view("<u4"), high, low)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
