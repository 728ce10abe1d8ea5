"""Utilities for ragged arrays: variable-length rows stored as a flat array plus row offsets (``bounds``)."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row bounds."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def flatten_binary_array(
    rows: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ``dtype`` view of a binary array's data, and its bounds. The array must have no nulls."""
    _, offsets, data = rows.buffers()
    offset_dtype = np.dtype(
        np.int64 if pa.types.is_large_binary(rows.type) else np.int32
    )
    bounds = np.frombuffer(
        offsets, offset_dtype, len(rows) + 1, rows.offset * offset_dtype.itemsize
    )
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row bounds, without copying the values."""
    if values.nbytes > np.iinfo(np.int32).max:
        raise OverflowError("A block holds more than 2 GB")
    offsets = bounds.astype(np.int32, copy=False) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def concat_rows(rows: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the rows of a binary array within each range given by ``bounds``."""
    data, byte_offsets = flatten_binary_array(rows)
    return to_binary_array(data, byte_offsets[bounds])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode binary texts as UTF-8, replacing malformed bytes with U+FFFD."""
    return [
        text.decode("utf-8", "replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a list array. The array must have no nulls."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_balanced_ranges(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of roughly equal size. A range may exceed ``limit`` by less than its last row's size."""
    target_offsets = np.linspace(
        0, bounds[-1], -(-int(bounds[-1]) // limit), endpoint=False
    ).astype(bounds.dtype)
    return pairwise(
        sorted({0, *np.searchsorted(bounds, target_offsets).tolist(), len(bounds) - 1})
    )


def split_into_blocks(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split a binary array into slices of roughly equal byte size."""
    return (
        texts[start:stop]
        for start, stop in iter_balanced_ranges(flatten_binary_array(texts)[1], limit)
    )


def map_blocks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int
) -> pa.Array:
    """Apply ``function`` to each block from ``split_into_blocks`` and concatenate the results."""
    results = [function(block) for block in split_into_blocks(texts, limit)] or [
        function(texts)
    ]
    return pa.concat_arrays(results) if results[1:] else results[0]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of at least ``limit`` bytes. The last one may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def overlap_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend the previous batch's last row to each batch, so that every pair of adjacent rows shares a batch."""
    overlap = []
    for batch in batches:
        yield pa.concat_batches([*overlap, batch])
        overlap = [batch[-1:]]
