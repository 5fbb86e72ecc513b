"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

# The non-empty subsets of a partial partition, as (sum, subset id) pairs in descending order.
_Partition = list[tuple[float, int]]


def partition_evenly(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return a part index for each item, balancing the parts' totals on top of ``initial_loads``.

    Each item starts as its own partial partition, and ``initial_loads`` forms one more. The two
    with the greatest difference between their largest and smallest subset sums are merged, pairing
    largest with smallest, until only one remains. Ties are broken in favour of the earlier item.
    """
    n_items, n_parts = len(sizes), len(initial_loads)
    parent = list(range(n_items + n_parts))

    def make_heap_entry(
        subsets: _Partition, tiebreaker: int
    ) -> tuple[float, int, _Partition]:
        min_sum = subsets[-1][0] if len(subsets) == n_parts else 0
        return min_sum - subsets[0][0], tiebreaker, subsets

    heap = [make_heap_entry([(size, item)], item) for item, size in enumerate(sizes)]
    initial_subsets = sorted(
        ((load, n_items + part) for part, load in enumerate(initial_loads)),
        reverse=True,
    )
    heap.append(make_heap_entry(initial_subsets, n_items))
    heapq.heapify(heap)

    while len(heap) > 1:
        _, tiebreaker, first = heapq.heappop(heap)
        second = heap[0][2]
        n_unpaired_first = n_parts - len(second)
        n_unpaired_second = n_parts - len(first)
        merged = first[:n_unpaired_first] + second[:n_unpaired_second]
        for (sum_a, id_a), (sum_b, id_b) in zip(
            first[n_unpaired_first:], reversed(second[n_unpaired_second:])
        ):
            parent[min(id_a, id_b)] = max(id_a, id_b)
            merged.append((sum_a + sum_b, max(id_a, id_b)))
        heapq.heapreplace(
            heap, make_heap_entry(sorted(merged, reverse=True), tiebreaker)
        )

    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return np.array(parent[:n_items], np.int32) - n_items
