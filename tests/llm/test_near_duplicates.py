"""Test MinHash near-duplicate detection against exact all-pairs Jaccard similarity."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import near_duplicates
from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from panelcast.llm.shingles import shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_connected_components,
    random_words,
)

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    docs_with_id = [entry for entry in doc_shingles if entry[0] is not None]
    pairs = combinations(docs_with_id, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = reference_connected_components(
        (doc_id for doc_id, _ in docs_with_id), edges
    )
    return [
        (i, len(shingle_set), component_ids.get(i), component_ids.get(i) == i)
        for i, shingle_set in doc_shingles
    ]


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    edited = list(original)
    positions = random.Random(seed).sample(range(len(original)), n_edits)
    for position, word in zip(positions, random_words(n_edits, seed)):
        edited[position] = word
    return edited


def make_document_rows(texts: list[list[str]]) -> list[tuple]:
    ids = random.Random(0).sample(range(10_000), len(texts))
    return [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts)]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    intersection_sizes = [len(x & y) for x in hashed_sets for y in hashed_sets]
    assert intersection_sizes == [
        len(x & y) for x in reference_sets for y in reference_sets
    ]


@pytest.mark.parametrize("union", [5, 60, 100, 300, 5000])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(union):
    rng = np.random.default_rng(union)

    def is_candidate_pair(similarity: float) -> bool:
        values = rng.integers(-(2**62), 2**62, union)
        n_unshared = round(union * (1 - similarity))
        hash_sets = [
            np.sort(values[n_unshared // 2 :]),
            np.sort(values[: union - n_unshared + n_unshared // 2]),
        ]
        sketches = [hashes[: BIGRAM_SIMILARITY.sketch_size] for hashes in hash_sets]
        pair_mask = np.array([[False, True], [False, False]])
        sizes = np.array([len(hashes) for hashes in hash_sets])
        ((_, candidates),) = BIGRAM_SIMILARITY.plausible_partners(
            sketches, sizes, pair_mask
        )
        return len(candidates) == 1

    assert all(is_candidate_pair(0.8) for _ in range(2000))
    assert not any(is_candidate_pair(0.2) for _ in range(200))


def test_pairs_match_at_threshold_but_not_just_below(spark):
    texts = []
    for size in (5, 50, 100, 500, 3000):
        for shortfall in (0, 1):
            words = random_words(size + 1, seed=2 * size + shortfall)
            texts += [words, words[: 4 * size // 5 + 1 - shortfall]]
    rows = make_document_rows(texts)
    expected = reference_near_duplicates(rows, 2)
    assert sum(not is_kept for *_, is_kept in expected) == 5
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), BIGRAM_SIMILARITY), expected
    )


@pytest.mark.parametrize("width", [2, 5])
def test_large_clusters_transitive_chains_and_shared_passages_match_reference(
    spark, as_if_huge, width
):
    original = random_words(150, 0)
    passage = random_words(60, 1)
    texts = [original] * 30 + [
        apply_random_edits(original, 1 + seed % 7, seed) for seed in range(100, 190)
    ]
    texts += [passage + random_words(seed % 40, seed) for seed in range(200, 280)]
    revision = random_words(300, 2)
    texts += [
        revision := apply_random_edits(revision, 4, seed) for seed in range(300, 330)
    ]
    rows = make_document_rows(texts)
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(width), block_sets=8
    )
    assert_same_rows(result_df, reference_near_duplicates(rows, width))


def test_tile_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_compare = near_duplicates._compare
    tile_counts = []

    def spy_compare(tiles_df, blocks_df, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, blocks_df, **kwargs)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    rows = make_document_rows(
        [apply_random_edits(random_words(100, 0), 1, seed) for seed in range(1, 1601)]
    )
    result_df = find_near_duplicates(
        documents(spark, rows), BIGRAM_SIMILARITY, block_sets=8
    )
    assert result_df.filter("kept").count() == 1
    assert sum(tile_counts) < 3 * len(rows) / 8


def test_fetched_text_count_scales_linearly_with_templated_pages(spark, monkeypatch):
    original_fetch = near_duplicates._fetch
    fetched_text_counts = []

    def spy_fetch(payload_df, assignments_df, key, workspace):
        fetched_df = original_fetch(payload_df, assignments_df, key, workspace)
        fetched_text_counts[-1] += fetched_df.count() * ("text" in payload_df.columns)
        return fetched_df

    monkeypatch.setattr(near_duplicates, "_fetch", spy_fetch)
    for n_pages in (200, 800):
        pages = [
            random_words(100, 0) + random_words(20, seed)
            for seed in range(1, n_pages + 1)
        ]
        rows = make_document_rows(
            pages
            + [
                apply_random_edits(page, 2, n)
                for n, page in enumerate(pages[::20], 5000)
            ]
        )
        fetched_text_counts.append(0)
        result_df = find_near_duplicates(
            documents(spark, rows), BIGRAM_SIMILARITY, block_sets=8
        )
        assert_same_rows(result_df, reference_near_duplicates(rows, 2))
    assert fetched_text_counts[1] <= 5 * fetched_text_counts[0]


def test_long_repetitive_texts_are_distributed_across_blocks_by_byte_size(
    spark, monkeypatch
):
    original_compare = near_duplicates._compare
    max_block_sizes = []

    def spy_compare(tiles_df, blocks_df, **kwargs):
        max_block_sizes.append(
            max(row["count"] for row in blocks_df.groupBy("block").count().collect())
        )
        return original_compare(tiles_df, blocks_df, **kwargs)

    monkeypatch.setattr(near_duplicates, "_compare", spy_compare)
    rows = make_document_rows(
        [random_words(40, 0) * 500 + random_words(1, seed) for seed in range(1, 13)]
    )
    result_df = find_near_duplicates(
        documents(spark, rows), BIGRAM_SIMILARITY, block_sets=8
    )
    assert_same_rows(result_df, reference_near_duplicates(rows, 2))
    assert max(max_block_sizes) <= 2


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "ANOTHER text\tunder a repeated id"),
        (10, "no id"),
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), reference_near_duplicates(rows, 5)
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(3, "a b"), (1, "A  B"), (2, "c"), (4, None), (5, None), (None, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (2,), (4,), (5,), (None,)]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.3, sketch_size=8)
