"""A small convolutional classifier over byte windows.

The network consists of a byte embedding, convolution filters of several widths, max-over-time
pooling and a softmax output layer (Kim, "Convolutional neural networks for sentence
classification").
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.ragged import spans

WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 64

_FILTER_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_PAD = ord(" ")

_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH

# All filters share one weight matrix sized for the widest. The mask selects each filter's rows.
_FILTER_MASK = np.less.outer(
    np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE),
    np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH),
)


class Windows(NamedTuple):
    """Fixed-length byte windows (``codes``), with ``text`` index and new-byte count (``fresh``)."""

    codes: np.ndarray
    text: np.ndarray
    fresh: np.ndarray


def iter_windows(
    data: np.ndarray, offsets: np.ndarray, at_once: int = 4096
) -> Iterator[Windows]:
    """Yield batches of space-padded windows that cover every byte of every text.

    Windows overlap by the maximum filter width, so no n-gram is missed. Empty texts yield none.
    """
    n_windows = -(-np.diff(offsets) // _STRIDE)
    texts = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = offsets[texts] + _STRIDE * spans(np.zeros_like(n_windows), n_windows)
    for batch in (slice(i, i + at_once) for i in range(0, len(texts), at_once)):
        yield _extract_windows(data, offsets, texts[batch], starts[batch])


def sample_windows(
    data: np.ndarray, offsets: np.ndarray, texts: np.ndarray, random_ints: np.ndarray
) -> np.ndarray:
    """Sample one window from each of the non-empty ``texts``, selected by ``random_ints``."""
    n_windows = -(-np.diff(offsets)[texts] // _STRIDE)
    return _extract_windows(
        data, offsets, texts, offsets[texts] + _STRIDE * (random_ints % n_windows)
    ).codes


def _extract_windows(
    data: np.ndarray, offsets: np.ndarray, text_indices: np.ndarray, starts: np.ndarray
) -> Windows:
    remaining = offsets[text_indices + 1] - starts
    codes = data.take(starts[:, None] + np.arange(-1, WINDOW_BYTES - 1), mode="clip")
    codes[np.arange(WINDOW_BYTES) > remaining[:, None]] = _PAD
    codes[starts == offsets[text_indices], 0] = _PAD
    return Windows(codes, text_indices, np.minimum(remaining, _STRIDE))


class ByteNetwork(NamedTuple):
    """The network weights, a few kilobytes in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> ByteNetwork:
        n_filters = _FILTER_MASK.shape[1]
        weights = (
            rng.normal(0, 1, (256, _EMBEDDING_SIZE)),
            rng.normal(0, _FILTER_MASK / np.sqrt(_FILTER_MASK.sum(axis=0))),
            np.zeros(n_filters),
            rng.normal(0, 0.1 / np.sqrt(n_filters), (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = np.split(
            codes, range(WINDOWS_PER_BATCH, len(codes), WINDOWS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch)[1].max(axis=0) for batch in batches]
        )
        return self._softmax(np.maximum(pooled + self.filter_bias, 0))

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the mean cross-entropy gradient, which flows only through max-pooled positions."""
        ngrams, feature_maps = self._responses(codes)
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        d_logits = self._softmax(pooled)
        d_logits[np.arange(len(codes)), labels] -= 1
        d_logits /= len(codes)
        d_max = d_logits @ self.classes.T * (pooled > 0)

        argmax_bytes = ngrams[
            feature_maps.argmax(axis=0), np.arange(len(codes))[:, None]
        ]
        argmax_inputs = self.embedding[argmax_bytes].reshape(*d_max.shape, -1)
        d_filters = np.einsum("wf,wfi->if", d_max, argmax_inputs) * _FILTER_MASK
        d_inputs = (d_max[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(argmax_bytes.ravel(), column, 256) for column in d_inputs.T], 1
        )
        return ByteNetwork(
            d_embedding, d_filters, d_max.sum(0), pooled.T @ d_logits, d_logits.sum(0)
        )

    def _responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte n-grams and their convolution outputs, indexed by position and window."""
        ngrams = sliding_window_view(codes.T, _MAX_FILTER_WIDTH, axis=0)
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return ngrams, (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.classes + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    codes: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam for one epoch, split into ``steps`` mini-batches.

    About half of each batch is randomly truncated so that the network also learns very short texts.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(n_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    batches = np.array_split(rng.permutation(len(codes)), steps)
    for step, batch in enumerate(batches, start=1):
        lengths = 4 * (WINDOW_BYTES / 4) ** rng.uniform(0, 2, (len(batch), 1))
        truncated = np.where(
            np.arange(WINDOW_BYTES) < lengths, codes[batch], np.uint8(_PAD)
        )
        lr = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        grads = network.gradient(truncated, labels[batch])
        for weight, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-8)
    return network
