"""A two-layer neural network for binary classification, calibrated by temperature scaling.

The logits are divided by a temperature fitted on held-out rows (Guo et al., "On calibration of
modern neural networks", 2017). This changes the confidence but never the predicted class.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 128
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(1 / 16, 16, 401)

# Clip standardised inputs so that an outlier far outside the training range cannot dominate.
_MAX_Z_SCORE = 8.0


class Layers(NamedTuple):
    """The weights of the hidden ReLU layer and the linear output layer."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._units(inputs) @ self.output + self.output_bias

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> Layers:
        """Return the gradient of the mean cross-entropy loss."""
        activations = self._units(inputs)
        d_logits = (
            sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        d_hidden = np.outer(d_logits, self.output) * (activations > 0)
        d_output_bias = d_logits.sum(keepdims=True)
        return Layers(
            inputs.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_logits,
            d_output_bias,
        )

    def _units(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)


@dataclass(frozen=True)
class DenseNetwork:
    """Trained ``layers``, with the mean (``centre``) and std (``spread``) that scale the inputs."""

    centre: np.ndarray
    spread: np.ndarray
    layers: Layers
    temperature: float = 1.0

    @classmethod
    def train(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_units: int,
        steps: int,
        seed: int,
    ) -> DenseNetwork:
        """Train with Adam and weight decay. ``labels`` must be between 0 and 1."""
        rng = np.random.default_rng(seed)
        n_inputs = features.shape[1]
        hidden = rng.normal(0, 0.3 / np.sqrt(n_inputs), (n_inputs, n_units))
        layers = Layers(
            hidden, np.zeros(n_units), rng.normal(0, 0.1, n_units), np.zeros(1)
        )
        std = np.maximum(features.std(axis=0, dtype=float), 1e-6)
        network = cls(features.mean(axis=0, dtype=float), std, layers)

        inputs = network._standardised(features)
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in layers] for _ in range(2)
        )
        batches = rng.integers(0, len(inputs), (steps, _BATCH_ROWS))
        for step, batch in enumerate(batches, start=1):
            lr = (
                0.01
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            grads = layers.gradient(inputs[batch], labels[batch])
            for weight, grad, m, v in zip(layers, grads, first_moments, second_moments):
                grad += _WEIGHT_DECAY * weight
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weight -= lr * m / (np.sqrt(v) + 1e-8)
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> DenseNetwork:
        """Return a copy with the temperature fitted to these rows, or self if there are none."""
        if not len(labels):
            return self
        logits = self.layers.logits(self._standardised(features))
        return replace(self, temperature=fit_temperature(logits, labels))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(
            self.layers.logits(self._standardised(features)) / self.temperature
        )

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Labels are Laplace-smoothed to avoid overconfidence on a small sample with no errors.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
