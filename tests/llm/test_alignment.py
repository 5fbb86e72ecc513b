"""Test token alignment and spilled link counts against a reference built on the tokenizer libraries."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.llm import queries, runs
from panelcast.llm.alignment import align_texts, align_tokens, with_link_counts
from panelcast.llm.compression import pack, unpack
from panelcast.llm.link_counts import LINK_DTYPE, LinkCounts
from panelcast.llm.tokenizing import (
    HuggingFaceEncoder,
    SentencePieceEncoder,
    Vocabulary,
)
from panelcast.sources.storage import Workspace
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE,
    PIECE_BPE,
    documents,
    library_tokenizer,
    make_edge_case_rows,
    piece_model,
    random_text,
)
from tests.llm.test_tokens import TEXT_STRATEGY

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@cache
def byte_level():
    tokenizer = library_tokenizer(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def encoders() -> tuple[HuggingFaceEncoder, SentencePieceEncoder]:
    return HuggingFaceEncoder(byte_level()), SentencePieceEncoder(piece_model())


def piece_bytes(token: int) -> bytes:
    piece = piece_model().id_to_piece(token)
    if piece_model().is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("\u2581", " ").encode()


def reference_alignment(
    text: str | None,
) -> tuple[int, int, int, str, list[tuple[int, int]]]:
    """Return both token counts, the group count, the serialized groups and all links."""
    encoded = byte_level().encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    b_ids = piece_model().encode(text or "")
    token_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoded.tokens], [
        *map(piece_bytes, b_ids)
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return 0, 0, 0, "", []
    a_ends, b_ends = (list(accumulate(map(len, side))) for side in token_bytes)

    def get_overlapping_ids(
        ids: list[int], ends: list[int], start: int, stop: int
    ) -> list[int]:
        return ids[bisect_right(ends, start) : bisect_left(ends, stop) + 1]

    groups = [
        "|".join(
            ",".join(map(str, get_overlapping_ids(*side, *span)))
            for side in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for span in pairwise([0, *sorted(set(a_ends) & set(b_ends))])
    ]
    spans = zip(a_ids, pairwise([0, *a_ends]))
    links = [
        (a_id, b_id)
        for a_id, span in spans
        for b_id in get_overlapping_ids(b_ids, b_ends, *span)
    ]
    return len(a_ids), len(b_ids), len(groups), ";".join(groups), links


def reference_counts(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document rows and per-token-pair rows."""
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (token, _), n in counts.items():
        max_counts[token] = max(max_counts[token], n)
    per_document = [
        (
            *(doc_id, n_a, n_b, n_groups, len(links), groups),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
        )
        for (doc_id, _), (n_a, n_b, n_groups, groups, links) in zip(rows, alignments)
    ]
    return per_document, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    ]


@pytest.fixture(scope="module")
def vocabularies(spark) -> tuple[Vocabulary, Vocabulary]:
    return Vocabulary.load(spark, BYTE_BPE, plain_specials=True), Vocabulary.load(
        spark, PIECE_BPE
    )


@given(arrays(np.int64, st.tuples(st.integers(0, 9), st.integers(1, 4))))
def test_pack_unpack_round_trip(rows):
    assert np.array_equal(unpack(pack(rows), rows.shape[1]), rows)


PAIR_STRATEGY = st.tuples(st.integers(0, 4), st.integers(0, 6))


@settings(deadline=None)
@given(
    st.lists(
        st.dictionaries(PAIR_STRATEGY, st.integers(1, 3), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_merged_totals_are_distributed_to_every_run_across_block_boundaries(run_counts):
    totals = sum(map(Counter, run_counts), Counter())
    with patch.object(runs, "_BLOCK_RECORDS", 2):
        encoded_runs = [
            runs.encode_run(np.array([(*p, n) for p, n in sorted(c.items())]))
            for c in run_counts
        ]
        results = runs.distribute_totals(
            encoded_runs, runs.with_maxima(runs.merge_counts(encoded_runs))
        )
    for counts, result in zip(run_counts, results, strict=True):
        assert runs.decode_run(result, runs.ANSWER_WIDTH).tolist() == [
            [
                a,
                b,
                n,
                totals[a, b],
                max(total for (x, _), total in totals.items() if x == a),
            ]
            for (a, b), n in sorted(counts.items())
        ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_batch_alignment_matches_per_text_reference(texts):
    aligned_rows = pa.table(
        align_texts(pa.array(texts, pa.string()), *encoders())
    ).to_pylist()
    for text, row in zip(texts, aligned_rows, strict=True):
        *expected, links = reference_alignment(text)
        assert [row[name] for name in ("n_a", "n_b", "n_groups", "groups")] == expected
        link_counts = {
            (a, b): count
            for a, b, count in np.frombuffer(row["links"], LINK_DTYPE).tolist()
        }
        assert link_counts == Counter(links) and row["n_links"] == len(links)


def test_edge_case_rows(spark, vocabularies):
    rows = [
        *make_edge_case_rows(),
        (9, "a \u2581 is read as a space"),
        (10, "<s> and </s>"),
    ]
    counts_df = with_link_counts(align_tokens(documents(spark, rows), *vocabularies))
    assert_same_rows(counts_df, reference_counts(rows)[0])
    assert_same_rows(
        counts_df.filter("n_a = 0").select("doc_id"), [(1,), (2,), (9,), (None,)]
    )


def test_counts_match_reference_with_multiple_spills_and_merge_levels(
    spark, vocabularies
):
    duplicate_rows = [(100 + n, "the same few words") for n in range(20)]
    rows = [
        *((n, random_text(30, n, letters="aeinrst")) for n in range(40)),
        *duplicate_rows,
    ]
    aligned_df = align_tokens(documents(spark, rows).repartition(3), *vocabularies)
    with Workspace(spark, "test") as workspace:
        counts = LinkCounts(aligned_df, workspace, spill_bytes=4000, fan_in=3)
        per_document, per_pair = reference_counts(rows)
        assert_same_rows(counts.documents(), per_document)
        assert_same_rows(counts.pairs(), per_pair)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_texts(spark, vocabularies, rows):
    counts_df = with_link_counts(align_tokens(documents(spark, rows), *vocabularies))
    assert_same_rows(counts_df, [(doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows])


def test_token_alignment_query_matches_reference_on_sample_data(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet")
    per_document, _ = reference_counts(
        list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    )
    expected = [
        (
            *leading_fields,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *leading_fields, groups, n_best, count_sum in per_document
    ]
    assert_same_rows(queries.token_alignment(spark, small_data), expected)
