"""Test chunked encoding and token counts against the tokenizer library's full-text encoding."""

from __future__ import annotations

import random
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from panelcast.llm import safe_cuts
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.tokenizing import (
    CachingEncoder,
    HuggingFaceEncoder,
    SentencePieceEncoder,
    Vocabulary,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_rows,
    piece_model,
    random_text,
)

# Text fragments that could tokenize differently next to a chunk boundary.
FRAGMENTS = [
    *(
        "a",
        "The",
        "s",
        "ll",
        "İ",
        "Σ",
        "é",
        "e\u0301",
        "\u0338",
        "à",
        "ß",
        "語",
        "。",
        "😀",
        "42",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u180e",
        "\u2003",
    ),
    *("\u2028", "\u3000", "\u200b", "\ufeff", "'", "'s", ".", "!!", "<", "=", "|", "_"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<s>", "\u2581"),
    *(
        "，",
        "、",
        "»",
        "…",
        "،",
        "।",
        "ж",
        "한",
        "क़",
        "\u0958",
        "٣",
        "½",
        "Ⅷ",
        ",",
        "-",
        "\u037e",
    ),
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@cache
def cramped_encoder(name: str) -> CachingEncoder:
    """Return an encoder with tiny limits, so most texts span batches and cache eviction is frequent."""
    if name == PIECE_BPE:
        return SentencePieceEncoder(piece_model(), batch_bytes=24, cache_bytes=2000)
    return HuggingFaceEncoder(library_tokenizer(name), batch_bytes=24, cache_bytes=2000)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_chunking_preserves_token_ids(name, texts):
    column = pa.array(texts, pa.string())
    expected = [reference_token_ids(name, text) for text in texts]
    with patch.object(safe_cuts, "_LONGEST_USUAL_WORD", 0):
        ids, offsets = cramped_encoder(name).encode(column, end_id=1)
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        [*e, 1] for e in expected
    ]
    assert cramped_encoder(name).count(column).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_long_text_is_split_into_evenly_sized_batches(name):
    text = random_text(1000, 0)
    n_batches = sum(1 for _ in cramped_encoder(name)._batches(pa.array([text])))
    assert len(text) / 24 <= n_batches <= len(text) / 12


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize(
    ("letters", "marks"),
    [("天地玄黄宇宙洪荒", "，。"), ("0123456789", ","), ("абвгд", ",;")],
)
def test_long_text_without_spaces_is_chunked(name, letters, marks):
    rng = random.Random(0)
    text = "".join(
        word + rng.choice(marks)
        for word in random_text(4000, 0, letters=letters).split()
    )
    encoder = HuggingFaceEncoder(library_tokenizer(name), batch_bytes=1000)
    column = pa.array([text])
    assert sum(1 for _ in encoder._batches(column)) >= len(text.encode()) / 1000
    assert encoder.encode(column, end_id=1)[0].tolist() == [
        *reference_token_ids(name, text),
        1,
    ]


def test_falls_back_to_full_texts_when_tokenizer_does_not_support_chunking():
    tokenizer = library_tokenizer(BYTE_BPE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One.\nTwo, three"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(2)
    ids, _ = HuggingFaceEncoder(tokenizer, batch_bytes=4096).encode(
        pa.array([text]), end_id=70_000
    )
    assert ids.tolist() == [*expected, 70_000]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "x" * 20_000),
        (10, " a" * 1024),
        (11, " a" * 1025),
    ]
    counts = [len(reference_token_ids(BYTE_BPE, text)) for _, text in rows]
    assert counts[-2:] == [1024, 1025]
    expected = [
        (i, len((text or "").encode()), n, n > 1024)
        for (i, text), n in zip(rows, counts)
    ]
    counts_df = count_tokens(
        documents(spark, rows), Vocabulary.load(spark, BYTE_BPE), limit=1024
    )
    assert_same_rows(counts_df, expected)


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(
        documents(spark, []), Vocabulary.load(spark, BYTE_BPE), 1
    ).isEmpty()
