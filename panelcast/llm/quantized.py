"""Int8 quantization of unit vectors, with an error bound on their cosine similarity.

A unit vector is ``u = scale * codes + e`` with ``|e| <= error``. For two such vectors,

    u . v = scale_u * scale_v * (codes_u . codes_v) + e_u . v + (u - e_u) . e_v,

so by Cauchy-Schwarz the error of the first term is at most ``error_u + (1 + error_u) * error_v``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_CODE = 127
_PRODUCTS_PER_BATCH = 1 << 20

# Allows for floating-point rounding error in the bound itself.
_TOLERANCE = 1e-5


class QuantizedVectors(NamedTuple):
    """Int8 ``codes`` with a per-row ``scale`` and quantization ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        """Normalize and quantize ``vectors``, which must be finite and non-zero."""
        vectors = rescale_vectors(vectors)
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = np.abs(normalized).max(axis=1, initial=0) / _MAX_CODE
        codes = np.rint(normalized / scale[:, None])
        error = np.linalg.norm(normalized - codes * scale[:, None], axis=1)
        return cls(codes.astype(np.int8), scale, error)

    def possible_partners(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the higher-indexed ``columns`` whose cosine may reach ``threshold``.

        Integer dot products are computed in floating point for BLAS speed, using a dtype wide
        enough to keep them exact.
        """
        dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        other_codes, other_scale, other_error = (
            field[columns].astype(dtype) for field in self
        )
        batch_size = max(_PRODUCTS_PER_BATCH // max(len(columns), 1), 1)
        for batch_rows in np.split(rows, range(batch_size, len(rows), batch_size)):
            error_factor = 1 + self.error[batch_rows, None]
            bound = self.codes[batch_rows].astype(dtype) @ other_codes.T
            bound *= other_scale
            bound *= (self.scale[batch_rows, None] / error_factor).astype(dtype)
            bound += other_error
            cutoff = (
                threshold - _TOLERANCE - self.error[batch_rows, None]
            ) / error_factor
            is_candidate = (bound >= cutoff.astype(dtype)) & (
                batch_rows[:, None] < columns
            )
            for idx in np.flatnonzero(is_candidate.any(axis=1)):
                yield batch_rows[idx], columns[is_candidate[idx]]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two in float64, preserving cosines and preventing overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0, keepdims=True))[1]
    )
