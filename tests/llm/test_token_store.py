"""Round-trip tests for Elias-Fano encoding and token files."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.token_file import TokenFile, write_token_file
from panelcast.llm.token_store import read_token_store, write_token_store
from panelcast.llm.tokenizing import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    WORD_BPE,
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, WORD_BPE)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)),
    st.integers(1, 200),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(base_values, repeats, data):
    values = sorted(base_values * repeats)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_encoded_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 700, 50_000))
    encoded = EliasFano.encode(offsets)
    bits_per_offset = 8 * len(encoded.to_bytes()) / len(offsets)
    assert bits_per_offset <= math.log2(offsets[-1] / len(offsets)) + 2.2
    assert all(
        encoded.select(i, i + 1)[0] == offsets[i] for i in (0, 255, 256, 257, 49_999)
    )


def test_rejects_decreasing_values():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def test_token_file_supports_random_access_and_detects_truncation(tmp_path):
    path = tmp_path / "wide ids.tokens"
    ids = np.array([5, 70_000, 6, 7, 8, 9], "<u4")
    offsets = np.array([0, 2, 3, 6])
    write_token_file(path.as_uri(), [(pa.array([None, -4, 9]), ids, offsets)])
    with TokenFile(path.as_uri()) as file:
        assert [file[i].tolist() for i in (2, 0, 1)] == [[7, 8, 9], [5, 70_000], [6]]
        assert file.doc_ids(0, 3).to_pylist() == [None, -4, 9]

    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(path.as_uri())


def test_edge_case_rows_round_trip_in_id_order_across_files(
    spark, configure, vocabulary, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *make_edge_case_rows(),
        *((1000 - 3 * n, random_text(n, n)) for n in range(150)),
    ]
    store_path = tmp_path / "a store"
    write_token_store(
        documents(spark, rows), str(store_path), vocabulary, end_id=1, file_bytes=2000
    )
    assert len(list((store_path / "files").iterdir())) > 16
    (store_path / "files" / "left-by-a-lost-executor.tokens").write_bytes(b"\x01\x02")

    stored = sorted(
        read_token_store(spark, str(store_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, token_ids_to_bytes([*reference_token_ids(WORD_BPE, text), 1]))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.token_ids)) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, vocabulary, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary, end_id=1)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, [(1, "a")]), str(tmp_path), vocabulary, end_id=1
        )
