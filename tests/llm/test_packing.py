"""Test the Hilbert curve, and verify sequence packing by reconstructing the documents."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from panelcast.llm.hilbert import compute_hilbert_keys, hilbert_index
from panelcast.llm.packing import assemble_sequences, pack_documents
from panelcast.llm.tokenizing import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, BYTE_BPE)


def collect_in_stream_order(segments_df) -> list:
    return sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_are_packed_losslessly_without_gaps(
    spark, configure, vocabulary
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*make_edge_case_rows(), *((100 + n, random_text(n, n)) for n in range(80))]
    packed_df = pack_documents(documents(spark, rows), vocabulary, length=64, end_id=0)

    position, reconstructed = 0, []
    for segment in collect_in_stream_order(packed_df):
        assert (segment.sequence_id, segment.offset) == divmod(position, 64)
        assert 0 < segment.length == len(segment.token_ids) // 4 <= 64 - segment.offset
        if segment.start == 0:
            reconstructed.append([segment.doc_id, segment.doc_tokens, b""])
        assert (segment.doc_id, 4 * segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2] += segment.token_ids
        position += segment.length
    encoded = [
        (doc_id, [*reference_token_ids(BYTE_BPE, text), 0]) for doc_id, text in rows
    ]
    assert_same_rows(
        reconstructed,
        [(doc_id, len(ids), token_ids_to_bytes(ids)) for doc_id, ids in encoded],
    )

    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(3), vocabulary, 64, end_id=0
    )
    assert_same_rows(repacked_df, packed_df)


def test_documents_are_sorted_by_hilbert_key(spark, vocabulary):
    rows = [(n, random_text(20, n % 50)) for n in range(60)]
    token_ids = [
        np.array([*reference_token_ids(BYTE_BPE, text), 0]) for _, text in rows
    ]
    keys = [compute_hilbert_keys(ids, np.array([0, len(ids)]))[0] for ids in token_ids]
    packed_df = pack_documents(documents(spark, rows), vocabulary, length=64, end_id=0)
    doc_order = [
        segment.doc_id
        for segment in collect_in_stream_order(packed_df)
        if segment.start == 0
    ]
    assert doc_order == sorted(range(60), key=lambda n: (keys[n], n))


def test_similar_documents_are_adjacent_but_duplicate_rows_are_not(spark, vocabulary):
    topics = ["abcd", "efgh", "ijkl", "mnop"]
    rows = [(n, random_text(150, n, letters=topics[n % 4])) for n in range(120)]
    packed_df = pack_documents(
        documents(spark, rows * 2), vocabulary, length=1024, end_id=0
    )
    doc_order = [
        segment.doc_id
        for segment in collect_in_stream_order(packed_df)
        if segment.start == 0
    ]
    assert np.mean([a % 4 == b % 4 for a, b in pairwise(doc_order)]) > 0.7
    assert all(a != b for a, b in pairwise(doc_order))


@pytest.mark.parametrize(("n_words", "padding"), [(10, [9] * 5), (11, [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, n_words, padding
):
    text = " a" * n_words
    segments_df = pack_documents(
        documents(spark, [(5, text)]), vocabulary, length=8, end_id=0
    )
    first, last = sorted(assemble_sequences(segments_df, length=8, pad_id=9).collect())
    assert first.token_ids + last.token_ids == token_ids_to_bytes(
        [*reference_token_ids(BYTE_BPE, text), 0, *padding]
    )
    assert (first.n_tokens, last.n_tokens, last.doc_ids, last.offsets) == (
        8,
        n_words - 7,
        [5],
        [0],
    )


def test_empty_input(spark, vocabulary):
    assert pack_documents(
        documents(spark, []), vocabulary, length=8, end_id=0
    ).isEmpty()
