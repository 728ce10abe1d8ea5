"""Tokenize UTF-8 text into words and hash them. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallytrace.llm.kernels.ragged import sizes_to_bounds, flatten_binary_array

SPACE = 0x20

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def find_words(texts: pa.Array) -> Words:
    """Find the byte offsets of the words in each text."""
    data, bounds = flatten_binary_array(texts)
    is_word_byte = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def count_words(texts: pa.Array) -> pa.Array:
    """Return the number of words in each text."""
    return pa.array(np.diff(find_words(texts).bounds))


def normalize_spacing(words: Words) -> Words:
    """Copy the words to a new buffer, with exactly one space before and after each."""
    space_offsets = sizes_to_bounds(words.ends - words.starts + 1)
    data = np.full(space_offsets[-1] + 1, SPACE, np.uint8)
    is_word_byte = np.ones(len(data), bool)
    is_word_byte[space_offsets] = False
    data[is_word_byte] = words.data[~is_space(words.data)]
    return Words(data, space_offsets[:-1] + 1, space_offsets[1:], words.bounds)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_HASH_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_HASH_MULTIPLIERS[1])
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of a byte buffer in constant time, using the prefix sums of a polynomial rolling hash."""

    def __init__(self, data: np.ndarray):
        self._sums = np.full(len(data) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums[1:] *= data + np.uint16(1)
        self._sums.cumsum(out=self._sums)
        self._inverse_powers = np.full(
            len(data) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
