"""Exact, fast encoding of text columns with a ``tokenizers`` or ``sentencepiece`` vocabulary file.

A tokenizer pre-tokenizes text into words, so a text can be split at word boundaries without
changing its token ids. These safe splits serve two purposes: they keep batches at about the same
byte size, however long the texts are, and they produce recurring pieces that can be cached, so the
library encodes each piece only once.
"""

from __future__ import annotations

import hashlib
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelcast.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
    spans,
)
from panelcast.llm.safe_cuts import SplitRule
from panelcast.llm.shipping import ship_library
from panelcast.sources.storage import Location

_LIBRARY_CALL_BYTES = 64 << 10

# Covers every kind of split point next to every kind of adjacent character.
_PROBE_TEXT = "".join(
    word + suffix + separator
    for word in ("a", "The", "it's", "über", "1984", "語")
    for suffix in ("", *string.punctuation, "...", "'ll", ".com", ",5", "。語", "»")
    for separator in (" ", "  ", "\n", "\r\n\n", "\t ")
)

# SentencePiece represents a space as this character, and treats it as a space in input text.
_SPACE_MARK = "\u2581"

# Size of each worker's LRU cache of encoders, which are reused with their caches across tasks.
_MAX_CACHED_ENCODERS = 2
_encoder_cache: dict[tuple[str, bool], CachingEncoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to the executors, so they need no local copy."""

    definition: Broadcast
    digest: str
    is_sentencepiece: bool
    plain_specials: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        plain_specials: bool = False,
    ) -> Vocabulary:
        """Read and broadcast the file ``name`` from ``folder``, by default ``$TOKENIZER_DIR``.

        With ``plain_specials``, special token strings are encoded as ordinary text, as they always
        are for a SentencePiece ``.model``.
        """
        ship_library(spark)
        content = (
            Location(spark, folder or os.environ["TOKENIZER_DIR"]) / name
        ).read_bytes()
        broadcast = spark.sparkContext.broadcast(content)
        digest = hashlib.sha256(content).hexdigest()
        return cls(broadcast, digest, name.endswith(".model"), plain_specials)

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached for reuse by later tasks."""
        key = self.digest, self.plain_specials
        _encoder_cache[key] = _encoder_cache.pop(key, None) or self._new_encoder()
        if len(_encoder_cache) > _MAX_CACHED_ENCODERS:
            del _encoder_cache[next(iter(_encoder_cache))]
        return _encoder_cache[key]

    def _new_encoder(self) -> CachingEncoder:
        if self.is_sentencepiece:
            return SentencePieceEncoder(
                SentencePieceProcessor(model_proto=self.definition.value)
            )
        tokenizer = Tokenizer.from_buffer(self.definition.value)
        tokenizer.encode_special_tokens = self.plain_specials
        return HuggingFaceEncoder(tokenizer)


class CachingEncoder(ABC):
    """Encoder that matches the library's ids for whole texts, without BOS, EOS or truncation.

    Null text is treated as empty. Splitting is disabled if it changes the ids of a probe text, as
    with a tokenizer that adds a space before every input. A span with no safe split point is a
    single word and is also encoded whole, however long it is.
    """

    def __init__(
        self, split_rule: SplitRule, max_id: int, batch_bytes: int, cache_bytes: int
    ):
        self._cuts = split_rule
        self._batch_bytes = batch_bytes
        self._cache_bytes = cache_bytes
        self._id_type = _smallest_id_dtype(max_id)
        self._forget()
        probe_ids = np.concatenate(
            [ids for _, ids in self._encode_batches(pa.array([_PROBE_TEXT]))]
        )
        if probe_ids.tolist() != self._ids_of_text(_PROBE_TEXT):
            self._cuts = SplitRule.never()

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by id."""

    @abstractmethod
    def _ids_of_text(self, text: str) -> list[int]:
        """Encode a whole text with the underlying library."""

    @abstractmethod
    def _ids_of_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces split from longer texts with the underlying library."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for slots, text_starts in self._batches(texts):
            counts += np.diff(lengths_to_offsets(self._lengths(slots))[text_starts])
        return counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, each followed by ``end_id``, and their offsets.

        Ids are 16-bit if the vocabulary and ``end_id`` allow it, and 32-bit otherwise.
        """
        counts = np.zeros(len(texts), np.int64)
        id_chunks = [np.zeros(0, _smallest_id_dtype(end_id))]
        for batch_counts, ids in self._encode_batches(texts):
            counts += batch_counts
            id_chunks.append(ids)
        ids = np.concatenate(
            id_chunks, dtype=np.promote_types(id_chunks[0].dtype, self._id_type)
        )
        return np.insert(ids, np.cumsum(counts), end_id), lengths_to_offsets(counts + 1)

    def _encode_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for slots, text_starts in self._batches(texts):
            lengths = self._lengths(slots)
            ids = self._ids[spans(self._offsets[slots], lengths)]
            yield np.diff(lengths_to_offsets(lengths)[text_starts]), ids

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the cache slots of its pieces and each text's starting piece index."""
        data, offsets = flatten_bytes(texts)
        start, window_bytes = 0, self._batch_bytes
        while start < len(data):
            is_split = self._cuts.places(data[start : start + window_bytes])
            is_split[
                offsets[(offsets >= start) & (offsets < start + len(is_split))] - start
            ] = True
            is_split[0] = True
            split_points = start + np.flatnonzero(is_split)
            if len(split_points) == 1:
                window_bytes *= 2
                continue
            text_starts = np.searchsorted(
                split_points, np.clip(offsets, start, split_points[-1])
            )
            yield self._slots(to_binary_array(data, split_points)), text_starts
            start = split_points[-1]
            window_bytes = self._batch_bytes

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each piece, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._cache_bytes
        ):
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        hit_indices = pc.index_in(self._pieces, dict_encoded.dictionary)
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[hit_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            hit_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        return slots[dict_encoded.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        lengths, ids = [], [self._ids]
        for batch_slice in slice_by_size(
            pc.binary_length(pieces).to_numpy(), _LIBRARY_CALL_BYTES
        ):
            texts = [
                p.decode(errors="replace")
                for p in pieces[batch_slice].to_numpy(zero_copy_only=False)
            ]
            encoded = self._ids_of_pieces(texts)
            lengths += map(len, encoded)
            ids.append(np.fromiter(chain.from_iterable(encoded), self._id_type))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]]
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), np.concatenate(ids)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, self._id_type), np.zeros(1, np.int64)

    def _lengths(self, slots: np.ndarray) -> np.ndarray:
        return self._offsets[slots + 1] - self._offsets[slots]


class HuggingFaceEncoder(CachingEncoder):
    """Matches the ``tokenizers`` library's ``encode(text, add_special_tokens=False)``."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        batch_bytes: int = 2 << 20,
        cache_bytes: int = 48 << 20,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        split_rule = SplitRule.at_word_ends(
            tokenizer.get_added_tokens_decoder().values()
        )
        super().__init__(
            split_rule, max(tokenizer.get_vocab().values()), batch_bytes, cache_bytes
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Each token's bytes, reversing the byte-level mapping of unprintable bytes to U+0100+."""
        unprintable = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        code_point_to_byte = dict(enumerate(unprintable, start=256))
        n_ids = max(self._tokenizer.get_vocab().values()) + 1
        tokens = (
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(n_ids)
        )
        decoded = [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(decoded, pa.large_binary())

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ]


class SentencePieceEncoder(CachingEncoder):
    """Matches the ``sentencepiece`` library's ``encode(text)``, which prepends a space."""

    def __init__(
        self,
        model: SentencePieceProcessor,
        batch_bytes: int = 2 << 20,
        cache_bytes: int = 48 << 20,
    ):
        self._model = model
        self._ids_of_line_break = len(model.encode("\n"))
        split_rule = SplitRule.where_no_token_spans(self.token_bytes.to_pylist())
        super().__init__(
            split_rule, model.get_piece_size() - 1, batch_bytes, cache_bytes
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(
            map(decode_token, range(self._model.get_piece_size())), pa.large_binary()
        )

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return super()._batches(
            pc.replace_substring(with_leading_space(texts), _SPACE_MARK, " ")
        )

    def _ids_of_text(self, text: str) -> list[int]:
        return self._model.encode(text)

    def _ids_of_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces, compensating for the space that the library prepends.

        A piece's own leading space is stripped, since the library adds it back. Other pieces get a
        newline prefix to separate them from the added space, and the prefix's ids are dropped.
        """
        space_flags = [len(piece) > 1 and piece[0] == " " for piece in pieces]
        inputs = [
            piece[1:] if has_space else f"\n{piece}"
            for piece, has_space in zip(pieces, space_flags)
        ]
        encoded = self._model.encode(inputs, num_threads=1)
        return [
            ids if has_space else ids[self._ids_of_line_break :]
            for ids, has_space in zip(encoded, space_flags)
        ]


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Return the bytes of each text with a space prepended. Null or empty texts yield no bytes."""
    data, offsets = flatten_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    prefixed = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    return to_binary_array(prefixed, offsets + lengths_to_offsets(is_non_empty))


def _smallest_id_dtype(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")
