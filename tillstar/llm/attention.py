"""Gated attention over bags of passages (Ilse et al., "Attention-based Deep MIL", 2018).

A passage with features x (`shares`) is encoded as h = tanh(xE + b + l), where l is the sum of its
word embeddings (`lexicon`). Its attention weight is the softmax of (tanh(hV) * sigmoid(hU))w over
the bag, and the bag's score is a logistic function of the weighted sum of h. Bags are stored
contiguously in a `PASSAGE_DTYPE` array; `bag_sizes` gives each bag's instance count (at least one).
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.batches import sizes_to_offsets
from tillstar.llm.passages import NUM_FEATURES, LEXICON_SIZE

HIDDEN_DIM = 32
GATE_DIM = 16
# Word embeddings feed only this many hidden units, which keeps scoring cheap.
LEXICAL_DIM = 4
BAGS_PER_STEP = 64
LEARNING_RATE = 0.004
# Word embeddings use plain SGD. Adam would update a word seen once as much as a predictive one.
LEXICON_LEARNING_RATE = 4.0
WEIGHT_DECAY = 0.01
# Added to each feature's standard deviation so that scaling does not inflate rarely seen features.
MIN_STD_DEV = 0.2


class Weights(NamedTuple):
    """Model parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    lexicon: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "Weights":
        """Initialize the weights randomly, with biases and word embeddings set to zero."""

        def init_weight(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        gates = (
            init_weight(HIDDEN_DIM, GATE_DIM),
            init_weight(HIDDEN_DIM, GATE_DIM),
            init_weight(GATE_DIM),
        )
        biases = np.zeros(HIDDEN_DIM, np.float32), np.zeros(1, np.float32)
        lexicon = np.zeros((LEXICON_SIZE, LEXICAL_DIM), np.float32)
        return cls(
            init_weight(NUM_FEATURES, HIDDEN_DIM),
            biases[0],
            *gates,
            init_weight(HIDDEN_DIM),
            biases[1],
            lexicon
        )

    def encode(self, instances: np.ndarray) -> np.ndarray:
        """Compute the hidden vector of each instance."""
        inputs = (
            instances["shares"].astype(self.encoder.dtype) @ self.encoder
            + self.encoder_bias
        )
        inputs[:, :LEXICAL_DIM] += self.lexicon.take(instances["words"].T, axis=0).sum(
            axis=0
        )
        return np.tanh(inputs)

    def attend(self, hidden: np.ndarray, bag_sizes: np.ndarray) -> "Attended":
        """Apply attention pooling to each bag's hidden vectors and score the result."""
        starts = sizes_to_offsets(bag_sizes)[:-1]
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        logits = (content * gate) @ self.attention
        attn_weights = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
        )
        attn_weights /= np.repeat(np.add.reduceat(attn_weights, starts), bag_sizes)
        pooled = np.add.reduceat(hidden * attn_weights[:, None], starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Attended(content, gate, attn_weights, pooled, scores)

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> "Weights":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        hidden = self.encode(instances)
        content, gate, attn_weights, pooled, scores = self.attend(hidden, bag_sizes)
        errors = (scores - labels) / len(labels)
        weighted_errors = np.repeat(errors, bag_sizes) * attn_weights
        grad_logits = weighted_errors * (
            hidden @ self.output - np.repeat(pooled @ self.output, bag_sizes)
        )
        grad_product = grad_logits[:, None] * self.attention
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = weighted_errors[:, None] * self.output
        grad_hidden += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_hidden *= 1 - hidden**2
        word_ids = instances["words"]
        grad_words = grad_hidden[:, :LEXICAL_DIM].repeat(word_ids.shape[1], axis=0)
        grad_lexicon = [
            np.bincount(word_ids.ravel(), grad_unit, LEXICON_SIZE)
            for grad_unit in grad_words.T
        ]
        return Weights(
            encoder=instances["shares"].astype(grad_hidden.dtype).T @ grad_hidden,
            encoder_bias=grad_hidden.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
            lexicon=np.stack(grad_lexicon, axis=1),
        )


class Attended(NamedTuple):
    """Forward pass outputs. The first three fields are per instance; the last two are per bag."""

    content: np.ndarray
    gate: np.ndarray
    shares: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
) -> Weights:
    """Train with Adam on one binary (0 or 1) label per bag. Training is deterministic.

    Unless both classes are present, every bag gets the same score: the smoothed positive rate.
    """
    rng = np.random.default_rng(0)
    weights = Weights.random(rng)
    weights.output_bias[:] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    if len(set(labels)) < 2:
        return weights._replace(output=np.zeros_like(weights.output))

    bags = np.split(instances, sizes_to_offsets(bag_sizes)[1:-1])
    mean = instances["shares"].mean(0, "f4")
    variance = sum(np.square(bag["shares"] - mean).sum(axis=0) for bag in bags) / len(
        instances
    )
    scale = np.sqrt(variance) + MIN_STD_DEV
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights[:-1]]
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(bags), size=BAGS_PER_STEP)
        batch = np.concatenate([bags[i] for i in bag_indices])
        batch["shares"] = (batch["shares"] - mean) / scale
        grads = weights.gradient(batch, bag_sizes[bag_indices], labels[bag_indices])
        grads.encoder[:] += WEIGHT_DECAY * weights.encoder
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights.lexicon[:] -= LEXICON_LEARNING_RATE * (1 - step / steps) * grads.lexicon
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    encoder = weights.encoder / scale[:, None]
    return weights._replace(
        encoder=encoder, encoder_bias=weights.encoder_bias - mean @ encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
