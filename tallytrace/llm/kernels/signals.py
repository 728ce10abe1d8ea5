"""Compute the per-text counts used by quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    flatten_binary_array,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
)
from tallytrace.llm.kernels.words import (
    Words,
    find_words,
    mix_hash_bits,
    normalize_spacing,
    is_code_point_start,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5


def measure_texts(texts: pa.Array) -> pa.Array:
    """Return one struct of ``SIGNALS`` per text."""
    data, bounds = flatten_binary_array(texts)
    words = find_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    counts = (
        np.diff(words.bounds),
        row_sums(words.ends - words.starts, words.bounds)
        - count_bytes(~is_code_point_start(data)),
        count_bytes(np.logical_or.reduce([data == symbol for symbol in SYMBOLS])),
        *_count_lines(texts),
        row_sums(_in_repeated_window(normalize_spacing(words)), words.bounds),
    )
    return pa.StructArray.from_arrays(counts, SIGNALS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in texts.to_pylist()
    ]
    counts = np.array([len(lines) for lines in lines_per_text], np.int64)
    return counts, counts - np.array(
        [len(set(lines)) for lines in lines_per_text], np.int64
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows that repeat within their text. Candidates are found by hash, then compared exactly."""
    word_bytes = to_binary_array(words.data, np.append(words.starts, len(words.data)))
    ids = pc.dictionary_encode(word_bytes).indices.to_numpy().astype(np.uint64)
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - WINDOW_WORDS + 1, 0)
    )
    key_columns = [
        bounds_to_row_indices(words.bounds)[starts].astype(np.uint64),
        *(ids[starts + k] for k in range(WINDOW_WORDS)),
    ]

    hashes = key_columns[0]
    for column in key_columns[1:]:
        hashes = mix_hash_bits(hashes) + column
    candidates = _find_adjacent_duplicates(np.argsort(hashes), [hashes])
    key_columns = [column[candidates] for column in key_columns]
    repeated_starts = starts[
        candidates[_find_adjacent_duplicates(np.lexsort(key_columns), key_columns)]
    ]

    is_covered = np.zeros(len(ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return is_covered


def _find_adjacent_duplicates(
    order: np.ndarray, columns: list[np.ndarray]
) -> np.ndarray:
    """Return the indices of rows that equal the previous or next row in the given order."""
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.logical_and.reduce(
        [np.diff(column[order]) == 0 for column in columns]
    )
    return order[equals_previous[1:] | equals_previous[:-1]]
