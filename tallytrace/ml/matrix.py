"""The feature matrix (``doc_id``, ``is_fraud`` and a ``features`` array), fold assignment and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    expr,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from tallytrace.config import SEED
from tallytrace.distributed.filesystem import get_safe_output_path
from tallytrace.distributed.ordering import with_row_index
from tallytrace.functions.draws import random_sort_key
from tallytrace.operators.features import MODEL_FEATURES

N_FOLDS = 5


def feature_vector(feature_cols: Sequence[str] = MODEL_FEATURES) -> Column:
    """Assemble the columns into an array of doubles, replacing null, NaN and infinite values with 0."""
    exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), 0D)"
        for name in feature_cols
    )
    return expr(f"array({', '.join(exprs)})")


def build_feature_matrix(
    feature_table: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build the feature matrix from a feature table, excluding metadata and text columns."""
    return feature_table.select(
        "doc_id", "is_fraud", feature_vector(feature_cols).alias("features")
    )


def with_folds(
    documents: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified, 1-based ``fold``, assigned round-robin in random order so that sizes differ by at most 1."""
    shuffled = with_row_index(
        documents, ["is_fraud", random_sort_key(seed, "fold", "doc_id"), "doc_id"]
    )
    return shuffled.withColumn(
        "fold", (col("position") % n_folds + 1).cast("int")
    ).drop("position")


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature. Constant features use a standard deviation of 1.

    MLlib's ``StandardScaler`` isn't used because it divides by the sample standard deviation.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, matrix: DataFrame) -> "Scaling":
        """Compute the mean and standard deviation of each feature in ``matrix``."""
        stddev = stddev_pop("value")
        has_variance = (F.min("value") < F.max("value")) & (stddev > 0)
        return cls._from_table(
            matrix.select(posexplode("features").alias("position", "value"))
            .groupBy("position")
            .agg(
                when(has_variance, avg("value"))
                .otherwise(F.min("value"))
                .alias("mean"),
                when(has_variance, stddev).otherwise(1.0).alias("deviation"),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scaling":
        """Load the scaling statistics written by ``save``."""
        return cls._from_table(spark.read.parquet(f"{model_dir}/scaling"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``scaling`` table to ``model_dir``, with one row per feature."""
        stats = arrays_zip(
            lit(list(self.means)).alias("mean"),
            lit(list(self.deviations)).alias("deviation"),
        )
        stats_df = spark.range(1, numPartitions=1).select(
            posexplode(stats).alias("position", "pair")
        )
        stats_df.select("position", "pair.*").write.mode("overwrite").parquet(
            get_safe_output_path(spark, model_dir, "scaling")
        )

    def apply(self, matrix: DataFrame) -> DataFrame:
        """Standardize ``features`` using the fitted statistics."""
        exprs = (
            f"(features[{index}] - ({mean!r}D)) / {stddev!r}D"
            for index, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        )
        return (
            matrix.withColumn("features", expr(f"array({', '.join(exprs)})"))
            if self.means
            else matrix
        )

    @classmethod
    def _from_table(cls, stats_df: DataFrame) -> "Scaling":
        rows = sorted(stats_df.collect())
        return cls(
            tuple(row.mean for row in rows), tuple(row.deviation for row in rows)
        )
