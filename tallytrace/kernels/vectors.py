"""Convert feature arrays from Arrow to NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
