"""A neural network that predicts a masked token from its left and right context.

The context embeddings feed one ReLU hidden layer. The output is factored into two small softmaxes: the
token's class, ``id // CLASS_SIZE``, and its index within that class.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.llm.kernels.ragged import bounds_to_row_indices, row_sums
from tallytrace.llm.kernels.words import SpanHasher, find_words, mix_hash_bits

CLASS_SIZE = 48
N_WORD_SHAPES = 512
_STEP_TOKENS = 4096

Weights = dict[str, np.ndarray]


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key for each word, and the word offsets of each text.

    A key modulo ``N_WORD_SHAPES`` is the word's shape: a hash of its first and last byte.
    """
    words = find_words(texts)
    shapes = (
        mix_hash_bits(
            words.data[words.starts].astype(np.uint64) << 8 | words.data[words.ends - 1]
        )
        % N_WORD_SHAPES
    )
    return (
        SpanHasher(words.data)(words.starts, words.ends) * N_WORD_SHAPES + shapes
    ).view(np.int64), words.bounds


def token_ids(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map word keys to token ids. Out-of-vocabulary words fall back to shape tokens, which have the lowest ids."""
    vocab_idx = (
        pc.index_in(pa.array(keys), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    return np.where(
        vocab_idx >= 0, vocab_idx + N_WORD_SHAPES, keys & (N_WORD_SHAPES - 1)
    )


def initialize_weights(
    counts: np.ndarray, side: int, dimensions: int, hidden: int, seed: int
) -> Weights:
    """Return small random weights, with biases set to predict the smoothed token frequencies."""
    n_classes = -(-len(counts) // CLASS_SIZE)
    smoothed = np.append(
        counts + 0.01, np.full(n_classes * CLASS_SIZE - len(counts), 1e-6)
    ).reshape(n_classes, -1)
    rng = np.random.default_rng(seed)
    weights = {
        "embeddings": rng.normal(0, 0.3, (len(counts) + 1, dimensions)),
        "window": rng.normal(
            0, (side * dimensions) ** -0.5, (2 * side * dimensions, hidden)
        ),
        "classes": rng.normal(0, 0.01, (hidden, n_classes)),
        "members": rng.normal(0, 0.01, (n_classes, hidden, CLASS_SIZE)),
    }
    # The first hidden unit is always 1, so its outgoing weights are the biases.
    weights["classes"][0] = np.log(smoothed.sum(axis=1) / smoothed.sum())
    weights["members"][:, 0] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return {name: values.astype(np.float32) for name, values in weights.items()}


class WindowNetwork:
    """Scores tokens with the given weights, or trains those weights in place with AdaGrad."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self._side = len(weights["window"]) // weights["embeddings"].shape[1] // 2
        self._squares = {
            name: np.full_like(values, 1.0) for name, values in weights.items()
        }

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's pseudo-log-likelihood: the sum of its tokens' log-probabilities given their context."""
        log_probs = np.empty(len(tokens), np.float32)
        for positions, context in self._steps(tokens, bounds):
            rows, targets = np.arange(len(positions)), np.divmod(
                tokens[positions], CLASS_SIZE
            )
            outputs = self._forward(context, targets[0])[2:]
            log_probs[positions] = sum(
                np.log(odds[rows, labels] / _sum_odds(odds))
                for odds, labels in zip(outputs, targets)
            )
        return row_sums(log_probs, bounds, np.float64)

    def train(
        self, tokens: np.ndarray, bounds: np.ndarray, learning_rate: float
    ) -> None:
        """Train for one epoch, masking and predicting each token once."""
        for positions, context in self._steps(tokens, bounds):
            for name, gradient in self.gradients(context, tokens[positions]).items():
                self._squares[name] += gradient * gradient
                gradient /= np.sqrt(self._squares[name])
                gradient *= learning_rate
                self.weights[name] -= gradient

    def gradients(self, context: np.ndarray, tokens: np.ndarray) -> Weights:
        """Compute gradients of the total negative log-likelihood of ``tokens``, which must be sorted by class."""
        weights, (classes, members) = self.weights, np.divmod(tokens, CLASS_SIZE)
        inputs, hidden, class_errors, member_errors = self._forward(context, classes)
        for errors, labels in ((class_errors, classes), (member_errors, members)):
            errors *= (1 / _sum_odds(errors))[:, None]
            errors[np.arange(len(labels)), labels] -= 1

        member_grad = np.zeros_like(weights["members"])
        hidden_grad = np.empty_like(hidden)
        for class_id, rows in _iter_class_slices(classes):
            np.matmul(hidden[rows].T, member_errors[rows], out=member_grad[class_id])
            np.matmul(
                member_errors[rows],
                weights["members"][class_id].T,
                out=hidden_grad[rows],
            )
        hidden_grad += class_errors @ weights["classes"].T
        hidden_grad *= hidden > 0
        hidden_grad[:, 0] = 0

        embedding_grad = np.zeros_like(weights["embeddings"])
        flat_idx = (
            np.arange(embedding_grad.size)
            .reshape(embedding_grad.shape)
            .take(context, axis=0)
        )
        np.add.at(
            embedding_grad.ravel(),
            flat_idx.ravel(),
            (hidden_grad @ weights["window"].T).ravel(),
        )
        class_grad = hidden.T @ class_errors
        window_grad = inputs.T @ hidden_grad
        return {
            "embeddings": embedding_grad,
            "window": window_grad,
            "classes": class_grad,
            "members": member_grad,
        }

    def _steps(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield strided mini-batches of positions and their contexts, sorted by class and padded at text boundaries."""
        padded_positions = (
            np.arange(len(tokens)) + (bounds_to_row_indices(bounds) + 1) * self._side
        )
        padded = np.full(
            len(tokens) + len(bounds) * self._side,
            len(self.weights["embeddings"]) - 1,
            np.int32,
        )
        padded[padded_positions] = tokens
        context_offsets = np.delete(np.arange(-self._side, self._side + 1), self._side)
        contexts = np.stack(
            [padded[padded_positions + offset] for offset in context_offsets], axis=1
        )
        classes = (tokens // CLASS_SIZE).astype(np.uint16)
        n_steps = -(-len(tokens) // _STEP_TOKENS)
        for step in range(n_steps):
            positions = step + n_steps * np.argsort(
                classes[step::n_steps], kind="stable"
            )
            yield positions, contexts.take(positions, axis=0)

    def _forward(
        self, context: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs, hidden activations, and exponentiated logits for all classes and the true class's members."""
        inputs = (
            self.weights["embeddings"].take(context, axis=0).reshape(len(context), -1)
        )
        hidden = inputs @ self.weights["window"]
        hidden.clip(0, np.inf, out=hidden)
        hidden[:, 0] = 1
        class_logits = hidden @ self.weights["classes"]
        member_logits = np.empty((len(hidden), CLASS_SIZE), hidden.dtype)
        for class_id, rows in _iter_class_slices(classes):
            np.matmul(
                hidden[rows], self.weights["members"][class_id], out=member_logits[rows]
            )
        odds = (
            np.exp(logits.clip(-40, 40, out=logits), out=logits)
            for logits in (class_logits, member_logits)
        )
        return inputs, hidden, *odds


def _sum_odds(odds: np.ndarray) -> np.ndarray:
    return odds @ np.ones(odds.shape[1], odds.dtype)


def _iter_class_slices(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = np.searchsorted(classes, np.arange(classes[-1] + 2)).tolist()
    return (
        (class_id, slice(start, stop))
        for class_id, (start, stop) in enumerate(pairwise(bounds))
        if start < stop
    )
