"""Tests for the vectorized tree routines against loop-based references, on random bins and counts."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from panelcast.models import trees
from panelcast.models.trees import apply_trees, histograms

WIDTHS = [40, 256, 2, 1, 50, 256, 2]


def random_case(depth: int, n_records: int = 501):
    rng = np.random.default_rng(depth)
    codes = np.array([rng.integers(0, width, n_records) for width in WIDTHS], np.uint8)
    block = codes, rng.poisson(2, n_records) / 1, rng.integers(1, 900, n_records) / 256
    partial_trees = []
    for n_levels in reversed(range(depth)):
        features = rng.integers(0, len(WIDTHS), 2**n_levels - 1)
        thresholds = rng.integers(0, np.take(WIDTHS, features))
        partial_trees.append(
            np.column_stack([features, thresholds, np.zeros_like(features)])
        )
    return block, partial_trees


@pytest.mark.parametrize("depth", [1, 3, 5, 6])
def test_histograms_match_per_record_sums(depth, monkeypatch):
    monkeypatch.setattr(trees, "_STRETCH", 200)
    (codes, observed, expected), partial_trees = random_case(depth)
    bin_offsets = np.cumsum([0, *WIDTHS[:-1]])
    reference = []
    for splits in partial_trees:
        sums = np.zeros((2, len(splits) + 1, sum(WIDTHS)))
        for bins, *counts in zip(codes.T, observed, expected):
            node = 0
            while node < len(splits):
                node = 2 * node + 1 + int(bins[splits[node, 0]] > splits[node, 1])
            sums[:, node - len(splits), bin_offsets + bins] += np.reshape(
                counts, (2, 1)
            )
        reference.append(sums)
    actual = histograms((codes, observed, expected), partial_trees, WIDTHS)
    assert np.array_equal(actual, np.concatenate(reference, axis=1))


def test_histograms_share_aggregation_passes_across_trees(monkeypatch):
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    histograms(*random_case(depth=5), WIDTHS)
    assert 0 < bincount_spy.call_count + add_spy.at.call_count <= len(WIDTHS)


def test_staged_losses_are_exact_without_logarithm_per_record_and_tree(monkeypatch):
    (codes, y, _), (splits, *_) = random_case(depth=4)
    rng = np.random.default_rng(0)
    edges = [np.arange(width - 1) + 0.5 for width in WIDTHS]
    factors = rng.uniform(0.9, 1.1, (40, 8))
    ensemble = [(rng.permutation(splits), leaf_factors) for leaf_factors in factors]
    y_pred = np.array(
        [apply_trees((codes, y, 2.0), ensemble[:n_trees])[2] for n_trees in range(41)]
    )
    reference = np.array(
        [
            2 * (y * np.log(np.where(y > 0, y, 1) / y_pred) - y + y_pred),
            (y - y_pred) ** 2,
        ]
    )

    masks = trees.build_leaf_masks(ensemble, len(WIDTHS), max(WIDTHS))
    monkeypatch.setattr(np, "log", log_spy := Mock(wraps=np.log))
    actual = trees.compute_staged_losses(codes / 1, y, 2.0, edges, masks, factors)
    assert actual == pytest.approx(reference.sum(axis=-1), rel=1e-12)
    assert (
        sum(call.args[0].size for call in log_spy.call_args_list)
        <= len(y) + factors.size
    )


@pytest.mark.parametrize("depth", [1, 5, 6])
@pytest.mark.parametrize(
    ("most_observed", "most_expected", "n_bytes"),
    [
        (0, 1e-6, 8),
        (9, 4, 8),
        (9, 1e6, 8),
        (9, 1.2e6, 16),
        (255, 3e4, 8),
        (255, 2e5, 16),
    ],
)
def test_counts_are_packed_into_64_bits_when_they_fit(
    monkeypatch, depth, most_observed, most_expected, n_bytes
):
    monkeypatch.setattr(trees, "_STRETCH", 200)
    (codes, *_), partial_trees = random_case(depth)
    rng = np.random.default_rng(0)
    observed = rng.integers(0, most_observed + 1, codes.shape[1]).astype(np.uint8)
    expected = rng.integers(0, int(most_expected * 2**26), codes.shape[1]) / 2**26
    reference = histograms((codes, observed / 1, expected), partial_trees, WIDTHS)

    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    assert np.array_equal(
        histograms((codes, observed, expected), partial_trees, WIDTHS), reference
    )
    assert {call.args[0].itemsize for call in add_spy.at.call_args_list} == {n_bytes}


def random_trees(depth: int, n_trees: int) -> list[trees.Tree]:
    rng, ensemble = np.random.default_rng(depth), []
    for _ in range(n_trees):
        features = rng.integers(0, len(WIDTHS), 2**depth - 1)
        thresholds = rng.integers(0, np.take(WIDTHS, features))
        splits = np.column_stack(
            [features, thresholds, rng.integers(0, 2, len(features))]
        )
        splits[rng.random(len(splits)) < 0.2] = trees.NO_SPLIT
        ensemble.append((splits, rng.uniform(0.9, 1.1, 2**depth)))
    return ensemble


def reference_predict(ensemble: list[trees.Tree], record: np.ndarray) -> float:
    product = 1.0
    for splits, factors in ensemble:
        node = 0
        while node < len(splits):
            feature, threshold, missing_right = splits[node]
            value = record[feature]
            node = (
                2 * node
                + 1
                + int(missing_right if np.isnan(value) else value > threshold)
            )
        product *= factors[node - len(splits)]
    return product


@pytest.mark.parametrize(("depth", "n_trees"), [(1, 0), (1, 30), (5, 50), (6, 25)])
def test_scoring_evaluates_each_distinct_split_once(monkeypatch, depth, n_trees):
    ensemble = random_trees(depth, n_trees)
    values = random_case(depth, 101)[0][0] / 1
    values[np.random.default_rng(0).random(values.shape) < 0.2] = np.nan
    edges = [np.arange(width - 1) + 0.5 for width in WIDTHS]
    factors = np.array([factors for _, factors in ensemble])

    monkeypatch.setattr(np, "packbits", packbits_spy := Mock(wraps=np.packbits))
    actual = trees.compute_ensemble_factors(
        values, edges, *trees.deduplicate_splits(ensemble), factors
    )
    assert actual.tolist() == [
        reference_predict(ensemble, record) for record in values.T
    ]
    assert packbits_spy.call_count == len(
        {tuple(split) for splits, _ in ensemble for split in splits}
    )


@pytest.mark.parametrize(("depth", "n_trees"), [(1, 0), (1, 30), (5, 50), (6, 25)])
def test_apply_trees_matches_reference_without_mutating_input(depth, n_trees):
    (codes, observed, _), _ = random_case(depth, 101)
    ensemble = random_trees(depth, n_trees)
    ones = np.ones(101)
    *_, actual = apply_trees((codes, observed, ones), ensemble)
    assert actual.tolist() == [
        reference_predict(ensemble, record) for record in codes.T / 1
    ]
    assert (ones == 1).all()


def test_apply_trees_evaluates_splits_in_feature_order_and_skips_unsplit_nodes(
    monkeypatch,
):
    block = random_case(depth=5)[0]
    ensemble = random_trees(depth=5, n_trees=8)
    active_splits = {
        (feature, threshold)
        for splits, _ in ensemble
        for feature, threshold, _ in splits
    } - {trees.NO_SPLIT[:2]}
    original_packbits, comparisons = np.packbits, []
    monkeypatch.setattr(
        np,
        "packbits",
        lambda bits: comparisons.append(bits.copy()) or original_packbits(bits),
    )
    apply_trees(block, ensemble)
    assert np.array_equal(
        comparisons,
        [block[0][feature] > threshold for feature, threshold in sorted(active_splits)],
    )
