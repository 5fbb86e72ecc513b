"""Jaccard similarity filtering with bottom-k sketches.

A sketch holds the ``k`` smallest hashes of a set. The union sketch, i.e. the ``k`` smallest hashes
across two sketches, is a sample without replacement from the union of the sets, so the number of
its values found in both sets is hypergeometric (Broder, "On the resemblance and containment of
documents").
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, comb

import numpy as np

_UNBOUNDED = 10**9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. With sketches of ``sketch_size`` values, the false-negative probability is
    at most ``miss_chance`` for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold lies between 0 and 1"
            )
        if self.least_overlaps[1:].min() < 1:
            raise ValueError("sketches of this size are too small for this threshold")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(str(self.threshold))

    @cached_property
    def least_overlaps(self) -> np.ndarray:
        """The minimum union-sketch overlap required for a match, indexed by set size.

        The last entry applies to all larger sizes. Small sets are sampled almost completely, so
        they allow a tighter bound.
        """
        sizes = range(4 * self.sketch_size)
        by_union_size = [
            self._least_overlap(union_size)
            for union_size in range(int(len(sizes) / self.ratio))
        ]
        by_set_size = [
            min(by_union_size[size : int(size / self.ratio) + 1]) for size in sizes
        ]
        return np.array([*by_set_size, self._least_overlap(_UNBOUNDED)])

    @cached_property
    def least_shared_lists(self) -> int:
        """The minimum posting lists two unequal sets must share, to rule out chance collisions."""
        min_intersection = ceil(self.ratio / (1 - self.ratio))
        return int(
            min(3, min_intersection, self.least_overlaps[min_intersection:].min())
        )

    def plausible_partners(
        self,
        sketches: Sequence[np.ndarray],
        sizes: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per row, the ``candidate_mask[row, other]`` pairs with enough sketch overlap."""
        lengths = np.array([len(sketch) for sketch in sketches])
        hashes, hash_ids = np.unique(np.concatenate(sketches), return_inverse=True)
        ranks = np.arange(1, self.sketch_size + 1)
        padded = np.full((len(sketches), self.sketch_size), len(hashes))
        padded[ranks <= lengths[:, None]] = hash_ids
        min_overlaps = self.least_overlaps.take(sizes, mode="clip")

        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[row])
            rank_in_row = np.zeros(len(hashes) + 1, np.int32)
            rank_in_row[padded[row, : lengths[row]]] = ranks[: lengths[row]]
            match_ranks = rank_in_row[padded[candidates]]
            rank_in_union = match_ranks + ranks - np.cumsum(match_ranks > 0, axis=1)
            overlaps = ((match_ranks > 0) & (rank_in_union <= self.sketch_size)).sum(
                axis=1
            )
            yield row, candidates[
                overlaps >= np.maximum(min_overlaps[row], min_overlaps[candidates])
            ]

    def are_linked(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Check the Jaccard similarity against the threshold using exact integer arithmetic."""
        intersections = intersections.astype(object)
        unions = unions.astype(object)
        return intersections * self.ratio.denominator >= unions * self.ratio.numerator

    def _least_overlap(self, union_size: int) -> int:
        """Return the ``miss_chance`` quantile of the overlap of a pair exactly at the threshold."""
        n_draws = min(self.sketch_size, union_size)
        n_shared = ceil(union_size * self.ratio)
        outcome_counts = (
            comb(n_shared, n) * comb(union_size - n_shared, n_draws - n)
            for n in range(n_draws + 1)
        )
        max_misses = int(Fraction(self.miss_chance) * comb(union_size, n_draws))
        return next(
            n
            for n, total in enumerate(accumulate(outcome_counts))
            if total > max_misses
        )
