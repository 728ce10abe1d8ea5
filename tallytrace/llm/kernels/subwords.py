"""A fastText-style classifier over averaged embeddings of hashed words, word bigrams and character n-grams.

See Joulin et al., "Bag of tricks for efficient text classification", 2017.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallytrace.llm.kernels.ragged import bounds_to_row_indices, row_sums
from tallytrace.llm.kernels.words import (
    SPACE,
    SpanHasher,
    Words,
    find_words,
    mix_hash_bits,
    normalize_spacing,
    is_code_point_start,
)


def hash_features(
    texts: pa.Array, n_buckets: int, ngram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each feature type, yield the hash bucket of every occurrence and the per-text bounds.

    N-grams have at least two characters and span at most one word and its two surrounding spaces. Every text
    also gets a bias feature in bucket 0, which is the only feature of an empty text.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * n_buckets) >> 32).view(np.int64)

    yield np.zeros(len(texts), np.int64), np.arange(len(texts) + 1)
    words = normalize_spacing(find_words(texts))
    hash_spans = SpanHasher(words.data)
    word_hashes = mix_hash_bits(hash_spans(words.starts, words.ends))
    yield to_buckets(word_hashes), words.bounds
    # Hash bigrams by the difference of their word hashes, so that all repeated-word bigrams share one embedding.
    bigram_starts = np.flatnonzero(np.diff(bounds_to_row_indices(words.bounds)) == 0)
    yield to_buckets(
        mix_hash_bits(np.diff(word_hashes)[bigram_starts] + 1)
    ), np.searchsorted(bigram_starts, words.bounds)

    char_offsets = np.append(
        np.flatnonzero(is_code_point_start(words.data)), len(words.data)
    )
    cumulative_spaces = np.cumsum(
        words.data[char_offsets[:-1]] == SPACE, dtype=np.int32
    )
    for size in ngram_sizes:
        start_indices = np.flatnonzero(
            cumulative_spaces[: 1 - size] == cumulative_spaces[size - 2 : -1]
        )
        starts = char_offsets[start_indices]
        yield to_buckets(
            hash_spans(starts, char_offsets[size:][start_indices])
        ), np.searchsorted(starts, _text_starts(words))


def _text_starts(words: Words) -> np.ndarray:
    return np.append(words.starts, len(words.data))[words.bounds] - 1


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def apply_sgd_step(
    weights: dict,
    texts: pa.Array,
    labels: np.ndarray,
    ngram_sizes: Sequence[int],
    rate: float,
) -> None:
    """Update ``weights`` in place with one gradient step on each text's cross-entropy loss.

    The embedding update is scaled so that the mean embedding moves by ``rate`` times its gradient, which
    gives long and short texts the same effective learning rate.
    """
    embeddings = weights["vectors"]
    output_weights = weights["output"]
    feature_groups = list(hash_features(texts, len(embeddings), ngram_sizes))
    for i, label in enumerate(labels):
        features = np.concatenate(
            [buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in feature_groups]
        )
        active_buckets, counts = np.unique(
            features.astype(np.int32), return_counts=True
        )
        freqs = (counts / len(features)).astype(np.float32)
        active_embeddings = embeddings.take(active_buckets, axis=0)
        mean_embedding = freqs @ active_embeddings
        error = softmax(mean_embedding @ output_weights)
        error[label] -= 1
        embeddings[active_buckets] = active_embeddings - np.outer(
            freqs * (rate / (freqs @ freqs)), output_weights @ error
        )
        output_weights -= (
            rate
            * np.outer(mean_embedding, error)
            / (1 + mean_embedding @ mean_embedding)
        )


def class_probabilities(
    bucket_logits: np.ndarray, texts: pa.Array, ngram_sizes: Sequence[int]
) -> np.ndarray:
    """Return class probabilities per text. ``bucket_logits`` is ``vectors @ output``, which commutes with averaging."""
    sums, counts = 0, 0
    for buckets, bounds in hash_features(texts, len(bucket_logits), ngram_sizes):
        sums += row_sums(bucket_logits.take(buckets, axis=0), bounds, np.float64)
        counts += np.diff(bounds)
    return softmax(sums / counts[:, None])
