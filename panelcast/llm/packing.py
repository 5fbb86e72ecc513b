"""Pack documents into training sequences, keeping similar documents adjacent.

Documents are sorted by Hilbert curve key (``hilbert``) and concatenated. The resulting token stream
is split every ``length`` tokens, so only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from panelcast.llm.hilbert import compute_hilbert_keys
from panelcast.llm.ragged import (
    rebatch_by_size,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    spans,
)
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.llm.tokenizing import Vocabulary
from panelcast.sources.storage import Workspace, materialize

_BATCH_BYTES = 4 << 20

_ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, length: int, end_id: int, seed: int = 0
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``length`` tokens, with one row per document piece.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``.
    They are stored in ``token_ids`` as little-endian uint32 and placed at ``offset`` in
    ``sequence_id``. Sequences are numbered from 0 in curve order. Each document ends with
    ``end_id``.

    Reads only ``doc_id`` and the full ``text``. Null texts are treated as empty, and null ids are
    passed through. Curve key ties are broken by id. Duplicate rows, such as those from source
    mixing, go in later passes over the curve so that copies of a document are not adjacent. Empty
    input yields empty output.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    encode = partial(_encode_documents, vocabulary=vocabulary, end_id=end_id, seed=seed)
    encoded = texts.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )
    encoded = materialize(encoded, "token-ids")

    with Workspace(docs.sparkSession, "packing") as work:
        doc_keys = ["curve_key", "doc_id", "doc_tokens"]
        occurrences = with_prefix_sums(
            encoded.drop("ids"), work, doc_keys, ["row"], lap=lit(1)
        )
        occurrences = work.save(occurrences, "laps")
        positioned = with_prefix_sums(
            occurrences, work, [], ["lap", *doc_keys], position=col("doc_tokens")
        )
        positions = materialize(positioned.select("row", "position"), "positions")

    positioned = encoded.join(positions, "row").select(
        "doc_id", "doc_tokens", "position", "ids"
    )
    return positioned.mapInArrow(
        partial(_split_into_pieces, length=length), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, padded ``token_ids``, ``doc_ids`` and ``offsets``.

    Each sequence is padded to ``length`` unless its token count is already a power of two.
    """
    piece = struct("offset", "doc_id", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (4 * padded_length).cast("int"), padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": compute_hilbert_keys(ids, offsets, seed),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets).cast(pa.binary()),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "ids", _BATCH_BYTES):
        doc_starts = batch["position"].to_numpy()
        sizes = batch["doc_tokens"].to_numpy()
        n_pieces = (doc_starts + sizes - 1) // length - doc_starts // length + 1
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        sequence_ids = spans(doc_starts // length, n_pieces)
        piece_starts = np.maximum(sequence_ids * length, doc_starts[doc_idx])
        piece_ends = np.minimum(
            (sequence_ids + 1) * length, (doc_starts + sizes)[doc_idx]
        )

        id_bytes = flatten_bytes(batch["ids"])[0]
        ids = id_bytes.view(f"<u{len(id_bytes) // sizes.sum()}").astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": piece_ends - piece_starts,
                "doc_tokens": sizes[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "token_ids": to_binary_array(
                    ids, lengths_to_offsets(piece_ends - piece_starts)
                ).cast(pa.binary()),
            }
        )
