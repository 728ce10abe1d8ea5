"""A supervised quality classifier over learned subword embeddings."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from tallytrace.distributed.scratch import release
from tallytrace.functions.draws import random_index, random_sort_key
from tallytrace.llm.averaging import Weights, train_and_average
from tallytrace.llm.documents import BLOCK_BYTES, apply_text_kernel, store, text_bytes
from tallytrace.llm.kernels.ragged import iter_balanced_ranges, flatten_binary_array
from tallytrace.llm.kernels.subwords import class_probabilities, apply_sgd_step


@dataclass(frozen=True)
class TrainingSettings:
    """Classifier hyperparameters. Training uses at most ``max_examples`` labelled ids, sampled by hash."""

    max_examples: int = 8000
    buckets: int = 1 << 17
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (3, 4, 5)
    epochs: int = 5
    rate: float = 0.4
    shards: int = 4
    seed: int = 42


@dataclass(frozen=True)
class QualityClassifier:
    """A softmax classifier over the mean of a text's word, word bigram and character n-gram embeddings."""

    weights: Weights
    gram_sizes: tuple[int, ...]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Train with stochastic gradient descent to predict ``labels.quality`` (0 or 1), joined on ``doc_id``.

        Each epoch trains the shards in parallel and averages their weights. Null ids and other label values are
        ignored. An id with several labels gets the majority label, or 1 on a tie; an id with several texts uses
        the lexicographically smallest. Without training examples, every score is 0.5.
        """
        examples = store(_sample_training_examples(documents, labels, settings))
        output_weights = (
            np.random.default_rng(settings.seed)
            .normal(size=(settings.dimensions, 2))
            .astype(np.float32)
        )
        weights = {
            "vectors": np.zeros((settings.buckets, settings.dimensions), np.float32),
            "output": output_weights,
        }
        for epoch in range(settings.epochs):
            shard_id = random_index(
                settings.seed, f"shard {epoch}", "doc_id", settings.shards
            ).cast("int")
            sort_key = random_sort_key(settings.seed, f"order {epoch}", "doc_id")
            sharded = examples.repartitionById(
                settings.shards, shard_id
            ).sortWithinPartitions(sort_key)
            fit = partial(
                _fit_shard,
                settings.gram_sizes,
                settings.rate * (1 - epoch / (2 * settings.epochs)),
            )
            weights = train_and_average(sharded, weights, fit)
        release(examples)
        return cls(weights, settings.gram_sizes)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given only the text, and ``predicted``, 1 if ``score >= 0.5``.

        Rows are scored independently and without truncation, and a null text is treated as empty. Existing
        columns with these names are overwritten.
        """
        logits = self.weights["vectors"] @ self.weights["output"]
        gram_sizes = self.gram_sizes

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(class_probabilities(logits, texts, gram_sizes)[:, 1])

        scored = documents.withColumn(
            "score",
            apply_text_kernel("text", "double", lambda: score_texts, BLOCK_BYTES // 4),
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).cast("int").alias("label"))
        .orderBy(random_sort_key(settings.seed, "examples", "doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    labelled_texts = documents.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _fit_shard(
    gram_sizes: tuple[int, ...],
    rate: float,
    weights: Weights,
    batches: Iterator[pa.RecordBatch],
) -> int:
    n_examples = 0
    for batch in batches:
        for start, stop in iter_balanced_ranges(
            flatten_binary_array(batch["text"])[1], BLOCK_BYTES
        ):
            apply_sgd_step(
                weights,
                batch["text"][start:stop],
                batch["label"][start:stop].to_numpy(),
                gram_sizes,
                rate,
            )
        n_examples += len(batch)
    return n_examples
