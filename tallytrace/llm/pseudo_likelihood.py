"""Score documents by masked pseudo-likelihood: how well each word is predicted from its left and right context.

See Salazar et al., "Masked language model scoring", 2020.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    try_divide,
)

from tallytrace.distributed.joins import lookup_join
from tallytrace.functions.draws import random_index, random_sort_key
from tallytrace.llm.averaging import Weights, train_and_average
from tallytrace.llm.documents import (
    BLOCK_BYTES,
    SHUFFLE_CLEANUP_CONF,
    Kernel,
    document_key,
    apply_text_kernel,
    store,
    text_bytes,
    unpack_documents,
)
from tallytrace.llm.kernels.ragged import (
    split_into_blocks,
    sizes_to_bounds,
    flatten_binary_array,
    to_list_array,
    row_sums,
)
from tallytrace.llm.kernels.window_network import (
    N_WORD_SHAPES,
    WindowNetwork,
    initialize_weights,
    token_ids,
    word_keys,
)
from tallytrace.session import session_settings

# Each training step samples tokens from a buffer of this size, so that it covers many documents.
_SHUFFLE_BUFFER_BYTES = 1 << 20
_SCORE_SCHEMA = (
    "n_words long, log_likelihood double, rare_keys array<long>, rare_times array<int>"
)
# If every word count partition fits this threshold, Spark uses a shuffled hash join and avoids sorting the words.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class NetworkSettings:
    """Network size and training hyperparameters. The context window spans ``side`` words in each direction.

    Training runs ``averagings`` rounds of parameter averaging. Each round trains one replica per
    ``words_per_shard`` words, up to ``max_shards`` replicas, beyond which the shards grow.
    """

    frequent_words: int = 1792
    side: int = 2
    dimensions: int = 8
    hidden: int = 32
    averagings: int = 3
    words_per_shard: int = 1 << 20
    max_shards: int = 4096
    rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class MaskedModel:
    """A trained window network and its vocabulary.

    Each frequent word has its own token. Any other word is represented and predicted by its shape, a hash of its
    first and last byte. A shape's probability is split among its rare words in proportion to their counts, with
    a pseudocount of one for unseen words. ``word_counts`` is a materialized table of every word in the corpus.
    """

    weights: Weights
    frequent: np.ndarray
    shape_counts: np.ndarray
    word_counts: DataFrame

    @classmethod
    def train(
        cls, documents: DataFrame, settings: NetworkSettings = NetworkSettings()
    ) -> Self:
        """Count all words, then train for one epoch, masking and predicting every word once.

        The texts are split across ``averagings`` rounds. The shards of a round train in parallel, and the next round
        starts from their averaged weights. A document's round, shard and sort order come from a hash of its id and
        text, so the model is independent of input partitioning. A corpus without words leaves the network untrained.
        """
        sort_key = random_sort_key(settings.seed, "turn", document_key()).alias("turn")
        texts = documents.select(text_bytes().alias("text"), sort_key)
        counts = texts.select("text").mapInArrow(_count_keys, "key long, n long")
        counts = store(counts.groupBy("key").agg(F.sum("n").alias("n")))
        frequent, token_counts = _build_vocabulary(counts, settings.frequent_words)
        weights = initialize_weights(
            token_counts,
            settings.side,
            settings.dimensions,
            settings.hidden,
            settings.seed,
        )
        n_shards = min(
            ceil(token_counts.sum() / settings.averagings / settings.words_per_shard),
            settings.max_shards,
        )
        shard_id = random_index(settings.seed, "shard", "turn", n_shards).cast("int")
        for round_index in range(settings.averagings if n_shards else 0):
            round_texts = texts.where(
                random_index(settings.seed, "part", "turn", settings.averagings)
                == round_index
            )
            sharded = (
                round_texts.repartitionById(n_shards, shard_id)
                .sortWithinPartitions("turn")
                .select("text")
            )
            with session_settings(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
                weights = train_and_average(
                    sharded,
                    weights,
                    partial(_fit_shard, frequent, settings.rate / (round_index + 1)),
                )
        return cls(weights, frequent, token_counts[:N_WORD_SHAPES], counts)

    def score(self, documents: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Add ``n_words``, ``log_likelihood`` (summed over all words, in nats) and per-word ``perplexity``.

        Rows are scored independently and without truncation. A null or blank text has log-likelihood 0 and null
        perplexity. Existing columns with these names are overwritten. Of the input columns, only ``columns`` are
        materialized and returned.
        """
        score = apply_text_kernel(
            "text",
            _SCORE_SCHEMA,
            partial(
                _make_scoring_kernel, self.weights, self.frequent, self.shape_counts
            ),
        )
        rows = documents.select(struct(*columns).alias("row"), score.alias("score"))
        # Materialize the rows so that the generated ids match on both sides of the join.
        rows = store(
            rows.select("row", "score.*", monotonically_increasing_id().alias("row_no"))
        )
        rare_words = rows.select(
            "row_no", "rare_times", posexplode("rare_keys").alias("place", "key")
        )
        rare_words = rare_words.select(
            "row_no", "key", col("rare_times")[col("place")].alias("times")
        )
        with_counts = lookup_join(rare_words, self.word_counts, ["key"], counts="n")
        corrections = with_counts.groupBy("row_no").agg(
            F.sum(col("times") * log("n")).alias("gain")
        )
        with session_settings(documents.sparkSession, _HASH_JOIN_CONF):
            rows = rows.join(store(corrections, expands=True), "row_no", "left")
        n_words = col("n_words")
        log_likelihood = col("log_likelihood") + coalesce("gain", lit(0.0))
        return unpack_documents(
            rows,
            n_words=n_words,
            log_likelihood=log_likelihood,
            perplexity=exp(-try_divide(log_likelihood, n_words)),
        )


def _make_scoring_kernel(
    weights: Weights, frequent: np.ndarray, shape_counts: np.ndarray
) -> Kernel:
    """Build a kernel that scores texts assuming a corpus count of one for each rare word.

    The kernel also returns the rare words, so that the scores can be corrected with their actual counts.
    """
    network = WindowNetwork(weights)
    log_normalizers = np.append(np.log1p(shape_counts), np.zeros(len(frequent)))

    def score_texts(texts: pa.Array) -> pa.Array:
        keys, bounds = word_keys(texts)
        tokens = token_ids(keys, frequent)
        log_likelihoods = network.log_likelihoods(tokens, bounds) - row_sums(
            log_normalizers[tokens], bounds, np.float64
        )
        rare_positions = np.flatnonzero(tokens < N_WORD_SHAPES)
        rare_columns = _tallies(
            keys[rare_positions], np.searchsorted(rare_positions, bounds)
        )
        field_names = ["n_words", "log_likelihood", "rare_keys", "rare_times"]
        return pa.StructArray.from_arrays(
            [np.diff(bounds), log_likelihoods, *rare_columns], field_names
        )

    return score_texts


def _tallies(keys: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct keys and their counts. Sorts each text's slice of ``keys`` in place."""
    for text_keys in np.split(keys, bounds[1:-1]):
        text_keys.sort()
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    is_run_start[bounds] = True
    run_bounds = np.flatnonzero(is_run_start)
    distinct_bounds = np.searchsorted(run_bounds, bounds)
    return to_list_array(keys[run_bounds[:-1]], distinct_bounds), to_list_array(
        np.diff(run_bounds).astype(np.int32), distinct_bounds
    )


def _build_vocabulary(counts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the most frequent words and the count of each token (shapes first, then frequent words)."""
    top_words = counts.orderBy(desc("n"), "key").limit(size).toArrow()
    shape_counts = np.zeros(N_WORD_SHAPES, np.int64)
    for shape, total in (
        counts.groupBy(pmod("key", lit(N_WORD_SHAPES))).agg(F.sum("n")).collect()
    ):
        shape_counts[shape] = total
    frequent_keys = top_words["key"].to_numpy()
    frequent_counts = top_words["n"].to_numpy()
    np.subtract.at(shape_counts, frequent_keys % N_WORD_SHAPES, frequent_counts)
    return frequent_keys, np.append(shape_counts, frequent_counts)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys = np.concatenate(
            [
                word_keys(texts)[0]
                for texts in split_into_blocks(batch["text"], BLOCK_BYTES)
            ]
        )
        yield pa.record_batch(list(np.unique(keys, return_counts=True)), ["key", "n"])


def _tokens(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, bounds = zip(*map(word_keys, split_into_blocks(texts, BLOCK_BYTES)))
    return token_ids(np.concatenate(keys), frequent), sizes_to_bounds(
        np.concatenate([np.diff(block_bounds) for block_bounds in bounds])
    )


def _fit_shard(
    frequent: np.ndarray,
    rate: float,
    weights: Weights,
    batches: Iterator[pa.RecordBatch],
) -> int:
    network, n_tokens = WindowNetwork(weights), 0
    for texts in _rebatch_texts(batches):
        tokens, bounds = _tokens(texts, frequent)
        network.train(tokens, bounds, rate)
        n_tokens += len(tokens)
    return n_tokens


def _rebatch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the texts in chunks of just over ``_SHUFFLE_BUFFER_BYTES``, regardless of input batch boundaries."""
    texts = pa.array([], pa.binary())
    for batch in batches:
        texts = pa.concat_arrays([texts, batch["text"].cast(pa.binary())])
        while (
            stop := flatten_binary_array(texts)[1].searchsorted(_SHUFFLE_BUFFER_BYTES)
        ) <= len(texts):
            yield texts[:stop]
            texts = texts[stop:]
    if len(texts):
        yield texts
