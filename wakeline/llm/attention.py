"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A *bag* is a document and its instances are passages; only bags have labels. Each passage is encoded
as h = tanh(Wx + b) and weighted by the softmax of w . (tanh(Vh) * sigmoid(Uh)) over its bag. A
logistic unit scores the weighted sum of the encodings. Bags are stored contiguously in one matrix,
delimited by offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakeline.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from wakeline.llm.descent import Weights, minimize_adam

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_BATCH_SIZE = 128
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
# Lower bound on the scale, so standardisation does not amplify features with near-zero variance.
_MIN_SCALE = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class _ForwardPass:
    """A forward pass over a batch of bags that keeps the activations for backpropagation."""

    def __init__(
        self, weights: Weights, instances: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.weights = weights
        self.instances = instances
        self.bag = offsets_to_segment_ids(offsets)
        self.encoded = np.tanh(instances @ weights["encode"] + weights["encode_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = _sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["attend"]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, offsets[:-1])[self.bag]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, offsets[:-1])[self.bag]
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, offsets[:-1]
        )
        self.scores = _sigmoid(self.pooled @ weights["score"] + weights["score_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss between scores and labels."""
        weights = self.weights
        error = (self.scores - labels) / len(labels)
        weighted_error = error[self.bag] * self.attention
        grad_logits = weighted_error * (
            (self.encoded - self.pooled[self.bag]) @ weights["score"]
        )
        grad_gated = np.outer(grad_logits, weights["attend"]) * self.gate
        grad_content = grad_gated * (1 - self.content**2)
        grad_gate = grad_gated * self.content * (1 - self.gate)
        grad_encoded = np.outer(weighted_error, weights["score"])
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return {
            "encode": self.instances.T @ grad_preactivation,
            "encode_bias": grad_preactivation.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attend": grad_logits @ (self.content * self.gate),
            "score": error @ self.pooled,
            "score_bias": error.sum(keepdims=True),
        }


def _init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return {
        "encode": init_layer(n_features, _ENCODING_SIZE),
        "encode_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attend": init_layer(_ATTENTION_SIZE),
        "score": np.zeros(_ENCODING_SIZE),
        "score_bias": np.zeros(1),
    }


@dataclass(frozen=True)
class AttentionModel:
    """Network weights, with the centre and scale used to standardise the inputs."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> AttentionModel:
        """Train on non-empty bags labelled 0 or 1. With no training data, every score is 0.5."""
        rng = np.random.default_rng(seed)
        n_features = instances.shape[1]
        weights = _init_weights(n_features, rng)
        if not len(labels):
            return cls(weights, np.zeros(n_features), np.ones(n_features))
        centre = instances.mean(axis=0, dtype=float)
        scale = instances.std(axis=0, dtype=float).clip(min=_MIN_SCALE)

        def compute_gradient(current_weights: Weights) -> Weights:
            bag_ids = rng.choice(
                len(labels), min(_BATCH_SIZE, len(labels)), replace=False
            )
            sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            inputs = (
                instances[concat_ranges(offsets[bag_ids], sizes)] - centre
            ) / scale
            grads = _ForwardPass(
                current_weights, inputs, sizes_to_offsets(sizes)
            ).gradient(labels[bag_ids])
            return {
                name: grad + _WEIGHT_DECAY * current_weights[name]
                for name, grad in grads.items()
            }

        return cls(
            minimize_adam(weights, compute_gradient, _TRAINING_STEPS, _LEARNING_RATE),
            centre,
            scale,
        )

    def score(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1, and each instance's attention weight."""
        result = _ForwardPass(
            self.weights, (instances - self.centre) / self.scale, offsets
        )
        return result.scores, result.attention
