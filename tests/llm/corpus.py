"""Small test corpora. All texts, sources and vectors are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "size",
        "score",
        "shard",
        "slot",
        "group",
        "identity",
        "kept",
        "component_id",
        "rank",
    ),
    *(
        "position",
        "start",
        "length",
        "n_tokens",
        "fingerprint",
        "place",
        "part",
        "_range",
        "a.b",
    ),
    *(
        "word",
        "n",
        "links",
        "groups",
        "n_best",
        "draw",
        "features",
        "predicted",
        "quality",
    ),
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``DOCUMENT_SCHEMA`` DataFrame plus conflicting columns, null-padding short rows."""
    padded_rows = [[*row, *[None] * (4 - len(row))] for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an ``EMBEDDING_SCHEMA`` DataFrame plus conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, EMBEDDING_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words, deterministically for the given arguments."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count: int, seed: int, **kwargs) -> str:
    return " ".join(random_words(count, seed, **kwargs))


def make_edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return (id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    return [
        (7, random_text(700, 1)),
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, random_text(long_words, 2)),
        (5, "Twice the same.  Ünïcode 語 😀 <|endoftext|>"),
        (6, "Twice the same.  Ünïcode 語 😀 <|endoftext|>"),
        (8, "a repeated row"),
        (8, "a repeated row"),
        (8, "another text under a repeated id"),
        (None, "no id"),
        (None, None),
        (-(2**63), "the smallest id"),
        (2**63 - 1, "the largest id"),
    ]


def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the vocabulary's tokenizer library."""
    if name == PIECE_BPE:
        return piece_model().encode(text or "")
    return _cached_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


_cached_tokenizer = cache(library_tokenizer)
