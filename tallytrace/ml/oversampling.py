"""Class balancing with synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, expr, lit

from tallytrace.config import SEED
from tallytrace.distributed.joins import lookup_join
from tallytrace.distributed.ordering import with_row_index
from tallytrace.functions.draws import random_index, random_uniform
from tallytrace.ml.neighbours import nearest_neighbours


def class_sizes(matrix: DataFrame) -> tuple[int, int]:
    """Return the clean and fraud row counts."""
    return tuple(
        matrix.agg(*(count_if(col("is_fraud") == label) for label in (0, 1))).first()
    )


def oversampled_size(matrix: DataFrame) -> int:
    """Return the number of rows that ``oversample`` would produce."""
    class_counts = class_sizes(matrix)
    return sum(class_counts) if min(class_counts) < 2 else 2 * max(class_counts)


def oversample(matrix: DataFrame, n_neighbours: int = 3, seed: int = SEED) -> DataFrame:
    """Oversample the minority class to match the majority, unless the minority has fewer than two documents.

    Each synthetic row has a null ``doc_id`` and is interpolated at ``fraction`` between a random ``base_doc`` and
    ``neighbour_doc``, one of its nearest same-class neighbours. All random values are hashes of the row's
    ``synthetic_no``, so rows are generated in parallel and don't depend on input partitioning.
    """
    class_counts = class_sizes(matrix)
    n_minority = min(class_counts)
    n_synthetic = max(class_counts) - min(class_counts)
    provenance_cols = {
        "base_doc": "string",
        "neighbour_doc": "string",
        "fraction": "double",
        "synthetic_no": "bigint",
    }
    null_provenance = (
        lit(None).cast(dtype).alias(name) for name, dtype in provenance_cols.items()
    )
    original = matrix.select("doc_id", "is_fraud", "features", *null_provenance)
    if n_minority < 2 or not n_synthetic:
        return original

    minority_label = class_counts.index(n_minority)
    k = min(n_neighbours, n_minority - 1)
    minority = with_row_index(
        matrix.where(col("is_fraud") == minority_label).select("doc_id", "features"),
        ["doc_id"],
    )
    segments = (
        nearest_neighbours(minority, k)
        .join(minority, "doc_id")
        .join(
            minority.drop("position").toDF("neighbour_doc", "neighbour"),
            "neighbour_doc",
        )
        .withColumn("segment", col("position") * k + col("rank") - 1)
        .select(
            "segment",
            col("doc_id").alias("base_doc"),
            "neighbour_doc",
            "features",
            "neighbour",
        )
    )
    samples = matrix.sparkSession.range(n_synthetic).select(
        col("id").alias("synthetic_no"),
        random_index(seed, "segment", "id", n_minority * k).alias("segment"),
        random_uniform(seed, "fraction", "id").alias("fraction"),
    )
    # Use one expression per feature to enable codegen; Spark interprets higher-order array functions per element.
    (n_features,) = minority.agg(F.max(array_size("features"))).first()
    exprs = (
        f"features[{i}] + fraction * (neighbour[{i}] - features[{i}])"
        for i in range(n_features)
    )
    interpolated = expr(f"array({', '.join(exprs)})")
    synthetic = lookup_join(samples, segments, ["segment"]).select(
        lit(None), lit(minority_label), interpolated, *provenance_cols
    )
    return original.union(synthetic)
