"""Exact Shapley values for boosted trees against a single baseline, computed per batch on executors.

The log prediction is a sum over leaves. When a coalition of features takes a row's values and the
rest take the baseline's, a leaf is reached if and only if the coalition includes every feature on
which the baseline fails the leaf's split conditions, and none on which the row fails them. This
game has closed-form Shapley values, so no subsets are enumerated (Lundberg et al., "From local
explanations to global understanding", 2020).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark import cloudpickle

from panelcast.models.trees import bin_values

_MAX_INPUTS = 16
_CHUNK_SIZE = 32

# Pickle this module by value so executors can run the explainer without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ShapleyExplainer:
    """Computes a tree ensemble's Shapley values relative to ``baseline``.

    The model is given as its bin ``edges``, ``leaf_masks`` from ``build_leaf_masks`` and leaf
    ``factors``.
    """

    def __init__(
        self,
        edges: Sequence[Sequence[float]],
        leaf_masks: np.ndarray,
        factors: np.ndarray,
        baseline: Sequence[float],
    ):
        if len(edges) > _MAX_INPUTS:
            raise ValueError(f"cannot explain a model of over {_MAX_INPUTS} inputs")
        self._edges = edges
        self._worth = np.log(factors).ravel()

        # For each feature and bin, set the feature's bit on every leaf that the bin cannot reach.
        leaf_bits = np.arange(factors.shape[-1]).astype(leaf_masks.dtype)
        self._ruled_out = [
            (~bin_masks[:, :, None] >> leaf_bits & 1)
            .astype(np.uint16)
            .reshape(len(bin_masks), -1)
            << feature_idx
            for feature_idx, bin_masks in enumerate(leaf_masks)
        ]
        (self._baseline_lacks,) = self._lacking(
            bin_values(np.array(baseline)[:, None], edges)
        )

        # Shapley weight of each of ``a`` required features when ``b`` others must be excluded.
        sizes = range(len(edges) + 1)
        self._share = np.array(
            [[a and 1 / (a * comb(a + b, a)) for b in sizes] for a in sizes]
        )

    def effects(self, features: np.ndarray) -> np.ndarray:
        """Return (n_rows, n_features) Shapley values for unbinned (n_features, n_rows) ``features``."""
        binned_features = bin_values(features, self._edges)
        shap_values = np.zeros(features.shape[::-1])
        for start in range(0, len(shap_values), _CHUNK_SIZE):
            chunk = shap_values[start : start + _CHUNK_SIZE]
            failed_masks = self._lacking(
                [bins[start : start + _CHUNK_SIZE] for bins in binned_features]
            )
            row_idx, leaf_idx = np.nonzero(failed_masks & self._baseline_lacks == 0)
            required = self._baseline_lacks[leaf_idx]
            excluded = failed_masks[row_idx, leaf_idx]
            n_required = np.bitwise_count(required)
            n_excluded = np.bitwise_count(excluded)
            required_term = self._worth[leaf_idx] * self._share[n_required, n_excluded]
            excluded_term = self._worth[leaf_idx] * self._share[n_excluded, n_required]
            for feature_idx in range(len(self._edges)):
                contributions = required_term * (
                    required >> feature_idx & 1
                ) - excluded_term * (excluded >> feature_idx & 1)
                chunk[:, feature_idx] = np.bincount(row_idx, contributions, len(chunk))
        return shap_values

    def _lacking(self, binned_features: Sequence[np.ndarray]) -> np.ndarray:
        """Return, per row and leaf, a bitmask of the features that fail the leaf's split conditions."""
        return np.bitwise_or.reduce(
            [
                bin_masks[bins]
                for bin_masks, bins in zip(self._ruled_out, binned_features)
            ]
        )
