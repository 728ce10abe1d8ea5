"""Data-parallel training: each partition trains a local copy of the weights, and Spark averages the copies."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallytrace.llm.kernels.ragged import (
    sizes_to_bounds,
    flatten_list_array,
    to_list_array,
)

Weights = dict[str, np.ndarray]

_SLICE_SIZE = 1 << 15


def train_and_average(
    df: DataFrame,
    weights: Weights,
    fit: Callable[[Weights, Iterator[pa.RecordBatch]], int],
) -> Weights:
    """Run ``fit`` on each partition and average the trained weights, weighted by the example count it returns.

    Weight deltas are sliced and averaged on the executors, so only one copy is collected to the driver.
    """
    initial = _flatten_weights(weights)
    bounds = np.append(np.arange(0, len(initial), _SLICE_SIZE), len(initial))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = {name: values.copy() for name, values in weights.items()}
        if n_examples := fit(local_weights, batches):
            delta = to_list_array(_flatten_weights(local_weights) - initial, bounds)
            yield pa.record_batch(
                {
                    "start": bounds[:-1],
                    "change": delta,
                    "examples": [float(n_examples)] * len(delta),
                }
            )

    mean_delta = vector_to_array(
        Summarizer.mean(array_to_vector(col("change")), col("examples")), "float32"
    )
    deltas = df.mapInArrow(
        train_partition, "start long, change array<float>, examples double"
    )
    averaged = (
        deltas.groupBy("start")
        .agg(mean_delta.alias("change"))
        .toArrow()
        .sort_by("start")
    )
    if not len(averaged):
        return weights
    updated = initial + flatten_list_array(averaged["change"].combine_chunks())[0]
    parts = np.split(
        updated, sizes_to_bounds([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])
