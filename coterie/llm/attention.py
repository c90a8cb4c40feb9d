"""A gated-attention network that scores a bag of feature vectors.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018. Each bag is
a contiguous, non-empty block of rows in a feature matrix, with its length given in ``bag_sizes``.
"""

from typing import NamedTuple

import numpy as np

from coterie.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges

_INSTANCES_PER_STEP = 512
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_MOMENTUM, _SMOOTHING = 0.9, 0.999


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward-pass activations. The first four are per instance and the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention(NamedTuple):
    """The network's weights."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "GatedAttention":
        """Initialize random weights with a zero output layer, so that every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        encoder = init_weights(input_dim, hidden_dim), np.zeros(hidden_dim)
        attention = (
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim),
        )
        return cls(*encoder, *attention, np.zeros(hidden_dim), np.zeros(1))

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Encode each instance, apply attention pooling within each bag, and score the bags."""
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_starts), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradient(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean per-bag cross-entropy with respect to every weight."""
        encoded, content, gate, attention, pooled, score = self.forward(
            features, bag_sizes
        )
        d_output = (score - labels) / len(labels)
        d_instance = np.repeat(d_output, bag_sizes) * attention
        d_logit = d_instance * (
            encoded @ self.output - np.repeat(pooled @ self.output, bag_sizes)
        )
        d_product = np.outer(d_logit, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = d_content @ self.content.T + d_gate @ self.gate.T
        d_preactivation = (d_encoded + np.outer(d_instance, self.output)) * (
            1 - encoded**2
        )
        return GatedAttention(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_logit @ (content * gate),
            output=d_output @ pooled,
            output_bias=d_output.sum(keepdims=True),
        )


def train(
    network: GatedAttention,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> GatedAttention:
    """Train the network on one binary label per bag, using Adam with linear learning rate decay."""
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    network = GatedAttention(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_indices = rng.permutation(len(bag_sizes))
        bag_indices = bag_indices[
            next(chunk_slices(bag_sizes[bag_indices], _INSTANCES_PER_STEP))
        ]
        batch = features[
            concat_ranges(bag_starts[bag_indices], bag_sizes[bag_indices])
        ].astype(float)
        gradients = network.gradient(batch, bag_sizes[bag_indices], labels[bag_indices])
        bias_correction = np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * weights
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
