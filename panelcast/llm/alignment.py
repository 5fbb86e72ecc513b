"""Token alignment between two vocabularies, based on the byte spans that the tokens cover.

Cross-tokenizer distillation needs two things: the *groups* of tokens that decode to the same
bytes, and, for each token id, the id in the other vocabulary that overlaps it most often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.link_counts import ID_BITS, LINK_DTYPE, LinkCounts
from panelcast.llm.ragged import (
    rebatch_by_size,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from panelcast.llm.tokenizing import (
    CachingEncoder,
    SentencePieceEncoder,
    Vocabulary,
    with_leading_space,
)
from panelcast.sources.storage import Workspace, materialize

ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "links binary"
)

_BATCH_BYTES = 1 << 20

# Separator after an id in ``groups``: same side, other side, next group or end of text.
_SEPARATORS = (",", "|", ";", "")
_SAME_SIDE, _OTHER_SIDE, _NEXT_GROUP, _NOTHING = range(len(_SEPARATORS))

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3


class _TokenBatch(NamedTuple):
    """Flattened token ids for a batch of texts, with byte lengths and per-text token counts."""

    ids: np.ndarray
    widths: np.ndarray
    counts: np.ndarray

    def only(self, texts: np.ndarray) -> _TokenBatch:
        token_mask = np.repeat(texts, self.counts)
        return _TokenBatch(
            self.ids[token_mask], self.widths[token_mask], self.counts * texts
        )


def align_tokens(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Align the ``vocab_a`` and ``vocab_b`` tokens of each text in ``docs``, prefixed by a space.

    Token boundaries shared by both sides split the tokens into groups. ``groups`` lists their ids,
    e.g. ``1,2|7;3|8,9``. A link is a pair of tokens whose byte spans overlap, and ``links`` holds
    the distinct linked id pairs as ``LINK_DTYPE`` records. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` are the token, group and link counts.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip.
    Texts are never split and no shuffle is needed. Null and duplicate ids are passed through, other
    columns are ignored, and empty input produces empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            aligned = align_texts(batch["text"], vocab_a.encoder(), vocab_b.encoder())
            yield pa.record_batch({"doc_id": batch["doc_id"], **aligned})

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(align_batches, ALIGNMENT_SCHEMA)


def with_link_counts(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with the corpus-wide ``n_best`` and ``count_sum``; see ``LinkCounts``.

    All other columns go through one shuffle, so drop ``groups`` first if it is not needed.
    """
    with Workspace(aligned_df.sparkSession, "link-counts") as work:
        return materialize(LinkCounts(aligned_df, work).documents(), "counted-links")


def align_texts(
    texts: pa.Array, encoder_a: CachingEncoder, encoder_b: CachingEncoder
) -> dict[str, pa.Array]:
    """Compute the ``align_tokens`` output columns for one batch of texts."""
    n_ids = max(len(encoder_a.token_bytes), len(encoder_b.token_bytes))
    if n_ids > 1 << ID_BITS:
        raise ValueError(f"cannot align a vocabulary of {n_ids} ids")
    (left, left_valid), (right, right_valid) = _tokenize(texts, encoder_a), _tokenize(
        texts, encoder_b
    )
    left, right = (side.only(left_valid & right_valid) for side in (left, right))

    # The token boundaries of both sides split the bytes into segments, each exactly one link.
    end_flags = np.zeros(left.widths.sum() + 1, np.uint8)
    end_flags[np.cumsum(left.widths)] = _A_ENDS
    end_flags[np.cumsum(right.widths)] |= _B_ENDS
    end_flags = end_flags[end_flags != 0]
    a_ends = np.flatnonzero(end_flags != _B_ENDS)
    b_ends = np.flatnonzero(end_flags != _A_ENDS)
    a_ends_group = end_flags[a_ends] == _BOTH_END
    b_ends_group = end_flags[b_ends] == _BOTH_END

    n_links = np.diff(
        np.concatenate([[0], a_ends + 1])[lengths_to_offsets(left.counts)]
    )
    linked_a = np.repeat(left.ids, np.diff(a_ends, prepend=-1))
    linked_b = np.repeat(right.ids, np.diff(b_ends, prepend=-1))
    return {
        "n_a": pa.array(left.counts),
        "n_b": pa.array(right.counts),
        "n_groups": pa.array(
            np.diff(lengths_to_offsets(a_ends_group)[lengths_to_offsets(left.counts)])
        ),
        "n_links": pa.array(n_links),
        "groups": _format_groups(left, a_ends_group, right, b_ends_group, n_ids),
        "links": _encode_distinct_links(linked_a, linked_b, n_links),
    }


def _tokenize(
    texts: pa.Array, encoder: CachingEncoder
) -> tuple[_TokenBatch, np.ndarray]:
    """Tokenize each text with a leading space, and flag the texts that round-trip exactly."""
    prefixed = with_leading_space(texts)
    ids, offsets = encoder.encode(
        texts if isinstance(encoder, SentencePieceEncoder) else prefixed, end_id=0
    )
    ids = np.delete(ids, offsets[1:] - 1)
    counts = np.diff(offsets) - 1
    decoded, token_offsets = flatten_bytes(encoder.token_bytes.take(ids))
    round_trips = pc.equal(
        to_binary_array(decoded, token_offsets[lengths_to_offsets(counts)]), prefixed
    )
    widths = np.diff(token_offsets).astype(np.int32)
    return _TokenBatch(ids, widths, counts), round_trips.to_numpy(zero_copy_only=False)


def _format_groups(
    left: _TokenBatch,
    a_ends_group: np.ndarray,
    right: _TokenBatch,
    b_ends_group: np.ndarray,
    n_ids: int,
) -> pa.Array:
    """Interleave the two sides group by group, each id followed by its separator."""
    sep_a = np.where(a_ends_group, np.int32(_OTHER_SIDE), np.int32(_SAME_SIDE))
    sep_b = np.where(b_ends_group, np.int32(_NEXT_GROUP), np.int32(_SAME_SIDE))
    sep_b[np.cumsum(right.counts[right.counts > 0]) - 1] = _NOTHING

    group_sizes = [
        np.diff(np.flatnonzero(mask), prepend=-1)
        for mask in (a_ends_group, b_ends_group)
    ]
    is_a = np.repeat(
        np.tile([True, False], len(group_sizes[0])),
        np.column_stack(group_sizes).ravel(),
    )
    indices = np.empty(len(is_a), np.int32)
    indices[is_a], indices[~is_a] = sep_a * n_ids + left.ids, sep_b * n_ids + right.ids
    data, offsets = flatten_bytes(_build_id_strings(n_ids).take(indices))
    return to_binary_array(
        data, offsets[lengths_to_offsets(left.counts + right.counts)]
    ).cast(pa.string())


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> pa.Array:
    id_strings = [
        f"{token_id}{sep}".encode() for sep in _SEPARATORS for token_id in range(n_ids)
    ]
    return pa.array(id_strings, pa.large_binary())


def _encode_distinct_links(
    a_ids: np.ndarray, b_ids: np.ndarray, links_per_text: np.ndarray
) -> pa.Array:
    key_prefixes = np.arange(len(links_per_text) + 1) << (2 * ID_BITS)
    keys = (
        np.repeat(key_prefixes[:-1], links_per_text)
        | a_ids.astype(np.int64) << ID_BITS
        | b_ids
    )
    keys, counts = np.unique(keys, return_counts=True)
    links = np.empty(len(keys), LINK_DTYPE)
    id_mask = (1 << ID_BITS) - 1
    links["a"], links["b"], links["times"] = (
        keys >> ID_BITS & id_mask,
        keys & id_mask,
        counts,
    )
    byte_offsets = np.searchsorted(keys, key_prefixes) * LINK_DTYPE.itemsize
    return to_binary_array(links.view(np.uint8), byte_offsets).cast(pa.binary())
