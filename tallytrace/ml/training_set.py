"""Training data preparation: oversampling, scaling and partitioning."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallytrace.config import SEED
from tallytrace.functions.draws import random_sort_key
from tallytrace.ml.matrix import Scaling
from tallytrace.ml.oversampling import class_sizes, oversample, oversampled_size

MAX_ROWS_PER_PARTITION = 500_000

# Minimum partition count for each row-count threshold. Learners run hundreds of jobs, so tiny tasks are expensive.
_PARTITIONS_BY_MIN_ROWS = {0: 2, 32_000: 8, 1_000_000: 64, 16_000_000: 512}


@dataclass(frozen=True)
class TrainingSet:
    """The prepared input to a learner.

    Attributes:
        rows: ``label``, the ``features`` vector and a random ``row_key``. Partitioning and sort order
            depend only on the keys, so seeded learners are reproducible.
        scaling: the scaling applied to ``rows``, which must also be applied at scoring time.
    """

    rows: DataFrame
    scaling: Scaling
    n_clean: int
    n_fraud: int
    seed: int

    @property
    def n_rows(self) -> int:
        """The row count, including synthetic rows."""
        return self.n_clean + self.n_fraud

    @property
    def has_both_classes(self) -> bool:
        """Whether both clean and fraud rows are present."""
        return bool(self.n_clean and self.n_fraud)

    @property
    def n_features(self) -> int:
        """The length of the feature vectors."""
        return len(self.scaling.means)

    def with_balanced_weights(self) -> DataFrame:
        """Return the rows with a ``weight`` column that gives both classes the same total weight."""
        class_size = when(col("label") == 1, self.n_fraud).otherwise(self.n_clean)
        return self.rows.withColumn("weight", self.n_rows / 2 / class_size)


class SharedPassLearner(ABC):
    """A learner that can fit multiple models in shared data passes, with any training sets and hyperparameters."""

    @classmethod
    @abstractmethod
    def fit_together(
        cls, jobs: Sequence[tuple[Self, TrainingSet]]
    ) -> Iterator[tuple[int, Transformer]]:
        """Yield each job's index and classifier as soon as it is fitted."""

    def __call__(self, training: TrainingSet) -> Transformer:
        ((_, classifier),) = self.fit_together([(self, training)])
        return classifier


@contextmanager
def training_set(matrix: DataFrame, seed: int = SEED) -> Iterator[TrainingSet]:
    """Oversample and scale ``matrix``, and keep the result cached while the context is open."""
    row_key = random_sort_key(
        seed, "training row", struct("doc_id", "synthetic_no")
    ).alias("row_key")
    balanced = oversample(matrix, seed=seed).select(row_key, "is_fraud", "features")
    shuffled = repartition_by_key(balanced, oversampled_size(matrix)).cache()
    try:
        n_clean, n_fraud = class_sizes(shuffled)
        scaling = Scaling.fit(shuffled)
        scaled = scaling.apply(shuffled).select(
            "row_key",
            col("is_fraud").cast("double").alias("label"),
            array_to_vector("features").alias("features"),
        )
        yield TrainingSet(scaled, scaling, n_clean, n_fraud, seed)
    finally:
        shuffled.unpersist()


def repartition_by_key(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort within partitions by ``row_key``, independently of cluster size."""
    n_partitions = max(
        ceil(n_rows / MAX_ROWS_PER_PARTITION),
        *(n for min_rows, n in _PARTITIONS_BY_MIN_ROWS.items() if n_rows >= min_rows),
    )
    return df.repartition(n_partitions, "row_key").sortWithinPartitions("row_key")
