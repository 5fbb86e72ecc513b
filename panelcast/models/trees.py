"""Array routines for regression trees on binned inputs, run on blocks of rows inside Spark tasks.

``codes`` holds bin indices, with one row per input and one column per record. A tree's ``splits``
holds one ``(input, last_left_bin, missing_goes_right)`` per node, in level order; the children
of node ``i`` are ``2i + 1`` and ``2i + 2``. A node that does not split routes all records left.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# A tree's leaf bitmask must fit in one 64-bit word, and a bin index must fit in one byte.
MAX_DEPTH = 6
MAX_BINS = 256
NO_SPLIT = (0, MAX_BINS - 1, 0)

# A tree's splits, and the factor by which each of its leaves multiplies the expected count.
Tree = tuple[np.ndarray, np.ndarray]

# Codes, observed counts and expected counts of a block of training records.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Expected counts are quantized to multiples of this, so sums do not depend on summation order.
_QUANTUM = 2.0**-24

# Shifting a double's bits left by this many or more leaves only its mantissa.
_SIGN_AND_EXPONENT_BITS = 12

# Records per scoring chunk, sized so that their bitmasks for all trees stay in the CPU cache.
_CHUNK_SIZE = 64

# Trees traversed per batch, which bounds the bits and leaf indices stored for each record.
_TREES_PER_STEP = 24

# Records per training chunk, sized so that their counts stay in the CPU cache.
_STRETCH = 16_384

# Maximum number of leaf combinations in a group of trees that are aggregated together.
_MAX_CELLS = 1024

# Serialize these few functions with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_leaves(
    all_splits: Sequence[np.ndarray], codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every record for each tree in ``all_splits``.

    The records at a node are stored as a bitmap, and a repeated split is evaluated only once.
    Splits are evaluated in input order, so that each input's bins stay in the CPU cache.
    """
    n_records = codes.shape[1]
    trees = [list(map(tuple, splits[:, :2].tolist())) for splits in all_splits]
    buffer = np.empty(n_records, bool)
    n_bytes = -(-n_records // 8)
    goes_right = {
        (column, last_left): np.packbits(
            np.greater(codes[column], last_left, out=buffer)
        )
        for column, last_left in sorted(set().union(*trees) - {NO_SPLIT[:2]})
    }
    for nodes in trees:
        leaf = np.zeros(n_records, np.uint8)
        level = {0: np.full(n_bytes, 255, np.uint8)}
        for _ in range(len(nodes).bit_length()):
            next_level = {}
            right_mask = np.zeros(n_bytes, np.uint8)
            for node, node_mask in level.items():
                next_level[2 * node + 1] = node_mask
                if nodes[node] in goes_right:
                    next_level[2 * node + 2] = right = (
                        node_mask & goes_right[nodes[node]]
                    )
                    node_mask ^= right
                    right_mask |= right
            leaf += leaf
            leaf += np.unpackbits(right_mask, count=n_records)
            level = next_level
        yield leaf


def apply_trees(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with its expected counts multiplied by the leaf factors of ``trees``."""
    codes, observed, expected = block
    expected = np.full(codes.shape[1], expected, float)
    for start in range(0, len(trees), _TREES_PER_STEP):
        all_splits, all_factors = zip(*trees[start : start + _TREES_PER_STEP])
        leaves = list(assign_leaves(all_splits, codes))
        for chunk in _iter_record_slices(len(expected)):
            counts = expected[chunk]
            for leaf, factors in zip(leaves, all_factors):
                counts *= factors.take(leaf[chunk], mode="wrap")
    return codes, observed, expected


def histograms(
    block: Block, growing: Sequence[np.ndarray], n_bins: Sequence[int]
) -> np.ndarray:
    """Sum observed and expected counts per leaf of the ``growing`` trees and per bin of each input.

    ``n_bins`` is the number of bins of each input. The result has shape ``(2, leaves of all trees,
    bins of all inputs)`` and is additive across blocks.

    Records are aggregated by *cell*, the combination of their leaves in several trees. Each tree's
    sums are then rolled up from the cells without rescanning the records.
    """
    leaf_sums = []
    low_bits = _get_observed_bit_width(block)
    for group in _group_by_max_product(
        [len(splits) + 1 for splits in growing], _MAX_CELLS
    ):
        cell_ids, cell_masks = _assign_cells(growing[group], block[0])
        sums = _build_cell_histograms(
            block, cell_ids, cell_masks.shape[1], n_bins, low_bits
        )
        leaf_sums += [sums[mask].sum(axis=0) for mask in cell_masks]
    packed = np.array(leaf_sums)
    if low_bits is None:
        return np.array([packed.real, packed.imag])
    return np.array([packed & (2**low_bits - 1), (packed >> low_bits) * _QUANTUM])


def _get_observed_bit_width(block: Block) -> int | None:
    """Return the bit width for observed sums, or None if both sums cannot share one uint64."""
    _, observed, expected = block
    if observed.dtype != np.uint8:
        return None
    low_bits = max(int(observed.sum()).bit_length(), _SIGN_AND_EXPONENT_BITS)
    return (
        low_bits
        if expected.sum() / _QUANTUM + len(expected) < 2 ** (64 - low_bits)
        else None
    )


def _pack_counts(
    observed: np.ndarray, expected: np.ndarray, low_bits: int | None
) -> np.ndarray:
    """Pack each record's two counts into a uint64 if they fit, or else into a complex number."""
    if low_bits is None:
        counts = np.empty(len(observed), complex)
        counts.real, counts.imag = observed, np.rint(expected / _QUANTUM) * _QUANTUM
        return counts
    # Doubles of this magnitude are _QUANTUM apart, so the sum's mantissa is the quantized value.
    counts = (expected + _QUANTUM * 2**52).view(np.uint64)
    counts <<= low_bits
    counts += observed
    return counts


def _assign_cells(
    trees: Sequence[np.ndarray], codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's dense ID among the non-empty cells, and a cell mask for each leaf."""
    sizes = [len(splits) + 1 for splits in trees]
    cell_ids = np.zeros(codes.shape[1], np.uint16)
    seen = []
    for leaf, size in zip(assign_leaves(trees, codes), sizes):
        cell_ids *= size
        cell_ids += leaf
    id_lookup = np.full(math.prod(sizes), _MAX_CELLS, np.uint16)
    for chunk in _iter_record_slices(len(cell_ids)):
        dense_ids = id_lookup.take(cell_ids[chunk], mode="wrap")
        if dense_ids.max() == _MAX_CELLS:
            unmapped = np.flatnonzero(dense_ids == _MAX_CELLS)
            new_cells = np.flatnonzero(np.bincount(cell_ids[chunk][unmapped]))
            id_lookup[new_cells] = len(seen) + np.arange(len(new_cells))
            dense_ids[unmapped] = id_lookup.take(cell_ids[chunk][unmapped])
            seen.extend(new_cells)
        cell_ids[chunk] = dense_ids
    leaves = np.unravel_index(np.array(seen, int), sizes)
    return cell_ids, np.vstack(
        [leaf == np.arange(size)[:, None] for leaf, size in zip(leaves, sizes)]
    )


def _build_cell_histograms(
    block: Block,
    cell_ids: np.ndarray,
    n_cells: int,
    n_bins: Sequence[int],
    low_bits: int | None,
) -> np.ndarray:
    """Sum observed and expected counts per cell and input bin, in the ``_pack_counts`` format.

    Adjacent inputs with few bin combinations share a joint histogram that is then marginalized.
    The input with the most bins comes last, so that marginalizing adds long contiguous rows.
    """
    codes, observed, expected = block
    runs = _group_by_max_product(n_bins, 2 * MAX_BINS)
    groups = [sorted(range(len(n_bins))[run], key=lambda i: n_bins[i]) for run in runs]
    dtype = complex if low_bits is None else np.uint64
    joint = [
        np.zeros((n_cells, *(n_bins[i] for i in inputs)), dtype) for inputs in groups
    ]
    cell_ids = cell_ids.astype(
        np.min_scalar_type(max(MAX_BINS, *map(np.size, joint))), copy=False
    )
    for chunk in _iter_record_slices(len(cell_ids)):
        counts = _pack_counts(observed[chunk], expected[chunk], low_bits)
        for inputs, sums in zip(groups, joint):
            flat_indices = cell_ids[chunk]
            for i in inputs:
                flat_indices = flat_indices * n_bins[i] + codes[i, chunk]
            np.add.at(sums.reshape(-1), flat_indices.astype(np.intp), counts)
    marginals = {}
    for inputs, sums in zip(groups, joint):
        axes = set(range(1, sums.ndim))
        marginals |= {
            i: sums.sum(axis=tuple(axes - {axis})) for axis, i in enumerate(inputs, 1)
        }
    return np.concatenate([marginals[i] for i in range(len(n_bins))], axis=1)


def _group_by_max_product(sizes: Sequence[int], max_product: int) -> Iterator[slice]:
    """Yield runs of ``sizes`` with a product up to ``max_product``. 1 counts as 2 to limit runs."""
    start, product = 0, 1
    for index, size in enumerate(sizes):
        if product * size > max_product:
            yield slice(start, index)
            start, product = index, 1
        product *= max(size, 2)
    yield slice(start, len(sizes))


def _iter_record_slices(n_records: int) -> Iterator[slice]:
    return (slice(start, start + _STRETCH) for start in range(0, n_records, _STRETCH))


def build_leaf_masks(trees: Sequence[Tree], n_inputs: int, n_bins: int) -> np.ndarray:
    """Build a bitmask of the reachable leaves for each input, bin and tree.

    An extra last bin represents a missing value. All trees must have the same depth.
    """
    n_leaves = len(trees[0][1]) if trees else 1
    mask_type = np.min_scalar_type(2**n_leaves - 1).type
    masks = np.full((n_inputs, n_bins + 1, len(trees)), mask_type(2**n_leaves - 1))
    all_splits = np.array([splits for splits, _ in trees])
    bins = np.arange(n_bins + 1)
    for node in range(n_leaves - 1):
        level = (node + 1).bit_length() - 1
        half = n_leaves >> (level + 1)
        left = mask_type((2**half - 1) << ((node + 1 - 2**level) * 2 * half))
        column, last_left, missing_right = all_splits[:, node].T
        goes_right = np.where(
            bins == n_bins, missing_right[:, None], bins > last_left[:, None]
        )
        masks[column, :, np.arange(len(trees))] &= ~np.where(
            goes_right, left, left << mask_type(half)
        )
    return masks


def bin_values(
    values: np.ndarray, edges: Sequence[Sequence[float]]
) -> list[np.ndarray]:
    """Map raw ``values`` to bin indices, using -1 for missing values."""
    return [
        np.where(np.isnan(v), -1, np.searchsorted(e, v)) for e, v in zip(edges, values)
    ]


def iter_tree_factors(
    values: np.ndarray,
    edges: Sequence[Sequence[float]],
    masks: np.ndarray,
    factors: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice and its factors per record and tree, given raw ``values``."""
    for chunk, leaf_indices in _iter_leaf_indices(values, edges, masks, factors):
        yield chunk, factors.take(leaf_indices)


def compute_ensemble_factors(
    values: np.ndarray,
    edges: Sequence[Sequence[float]],
    splits: np.ndarray,
    split_indices: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    """Return the product of each record's factors over all trees, given raw ``values``.

    ``splits`` holds the distinct splits, and ``split_indices`` maps each tree's nodes to them.
    Each split is evaluated once and stored as a bitmap, so one operation routes eight records.
    """
    n_records = values.shape[1]
    codes = np.array(bin_values(values, edges), np.int16)
    codes_by_side = codes, np.where(codes < 0, MAX_BINS, codes)
    goes_right = np.array(
        [
            np.packbits(codes_by_side[side][column] > last)
            for column, last, side in splits.tolist()
        ]
    )
    product = np.ones(n_records)
    for start in range(0, len(factors), _TREES_PER_STEP):
        batch = slice(start, start + _TREES_PER_STEP)
        node_masks = goes_right[split_indices[batch].T]
        path = []
        leaves = np.zeros((node_masks.shape[1], n_records), np.uint8)
        for level in range(len(node_masks).bit_length()):
            masks = node_masks[2**level - 1 : 2 ** (level + 1) - 1]
            for right_mask in path:
                left = masks[: len(masks) // 2]
                right = masks[len(masks) // 2 :]
                masks = left ^ ((left ^ right) & right_mask)
            path.append(masks[0])
            leaves += leaves
            leaves += np.unpackbits(path[-1], axis=1, count=n_records)
        for leaf_factors, leaf in zip(factors[batch], leaves):
            product *= leaf_factors.take(leaf, mode="wrap")
    return product


def deduplicate_splits(trees: Sequence[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct splits of equal-depth ``trees`` and each node's index into them."""
    all_splits = np.array([splits for splits, _ in trees], int)
    distinct, inverse = np.unique(
        all_splits.reshape(-1, len(NO_SPLIT)), axis=0, return_inverse=True
    )
    return distinct, inverse.reshape(all_splits.shape[:2])


def compute_staged_losses(
    values: np.ndarray,
    counts: np.ndarray,
    mean: float,
    edges: Sequence[Sequence[float]],
    masks: np.ndarray,
    factors: np.ndarray,
) -> np.ndarray:
    """Return the total Poisson deviance and squared error, before any tree and after each one.

    The log of a prediction is a sum over its leaves, so logarithms are computed once per leaf
    rather than per record and tree.
    """
    log_factors = np.log(factors)
    log_gain, predicted, squared_error = np.zeros((3, len(factors) + 1))
    for chunk, leaf_indices in _iter_leaf_indices(values, edges, masks, factors):
        y = counts[chunk, None]
        p = np.empty((len(leaf_indices), len(factors) + 1))
        p[:, 0], p[:, 1:] = mean, factors.take(leaf_indices)
        np.cumprod(p, axis=1, out=p)
        log_gain[1:] += (y * log_factors.take(leaf_indices)).sum(axis=0)
        predicted += p.sum(axis=0)
        p -= y
        squared_error += np.square(p, out=p).sum(axis=0)
    baseline = (counts * np.log(np.where(counts > 0, counts, 1) / mean) - counts).sum()
    return np.array([2 * (baseline + predicted - log_gain.cumsum()), squared_error])


def _iter_leaf_indices(
    values: np.ndarray,
    edges: Sequence[Sequence[float]],
    masks: np.ndarray,
    factors: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's slice and its flat leaf indices into ``factors``, per record and tree.

    Intersecting a record's masks from ``build_leaf_masks`` leaves one bit per tree, so all trees
    are evaluated at once without branching (Lucchese et al., "QuickScorer", 2015).
    """
    codes = bin_values(values, edges)
    leaf_offsets = np.arange(len(factors)) * factors.shape[-1]
    for start in range(0, values.shape[1], _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        reachable = masks[0][codes[0][chunk]]
        for input_masks, bins in zip(masks[1:], codes[1:]):
            reachable &= input_masks[bins[chunk]]
        yield chunk, leaf_offsets + np.bitwise_count(reachable - 1)
