"""SimHash fingerprinting and near-duplicate detection by intersecting Hamming balls."""

from array import array
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tallytrace.llm.kernels.ragged import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
)
from tallytrace.llm.kernels.union_find import find_roots
from tallytrace.llm.kernels.words import find_words, normalize_spacing

_SHINGLES_PER_BATCH = 1 << 13

# Selects the lowest bit of each 16-bit lane in a 64-bit word, so one addition counts four bit positions.
_LANES = 0x0001_0001_0001_0001


def fingerprint_texts(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = normalize_spacing(find_words(texts))
    lowercased = words.data.tobytes().lower()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    row_indices = bounds_to_row_indices(sizes_to_bounds(shingle_counts))
    starts = words.starts[first_words]
    ends = words.ends[
        first_words + np.minimum(word_counts, shingle_words)[row_indices] - 1
    ]

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        chunk = slice(start, start + _SHINGLES_PER_BATCH)
        shingles = [
            lowercased[begin:end]
            for begin, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.frombuffer(
            array("Q", map(xxh64_intdigest, shingles, repeat(seed))), np.uint64
        )
        row_starts = np.flatnonzero(np.diff(row_indices[chunk], prepend=-1))
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> bit) & _LANES, row_starts)
            bit_counts[row_indices[chunk][row_starts], bit::16] += (
                lanes.astype("<u8").view("<u2").reshape(-1, 4)
            )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all 64-bit masks that set at most ``max_flips`` of the bits ``low`` to ``high - 1``."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(low, high), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def collide_variants(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting near-duplicate fingerprints that share a bit-flip variant.

    A row ``(depth, cell, fingerprint, flipped)`` represents all variants of its fingerprint whose lowest
    ``depth`` bits equal ``cell``; ``flipped`` marks the bits flipped to match. Input must be sorted by cell.
    """
    radius = (max_distance + 1) // 2
    masks_by_depth = {}
    for (depth, _), chunks in groupby(_iter_cell_chunks(batches), itemgetter(0)):
        fingerprints, flipped = np.concatenate([rows for _, rows in chunks], axis=1)
        if depth not in masks_by_depth:
            masks_by_depth[depth] = [
                flip_masks(depth, 64, radius - n_flipped)
                for n_flipped in range(radius + 1)
            ]
        left, right = _find_shared_variant_pairs(
            fingerprints, flipped, masks_by_depth[depth]
        )
        is_match = _popcount(fingerprints[left] ^ fingerprints[right]) <= max_distance
        roots = find_roots(left[is_match], right[is_match], len(fingerprints))
        if len(non_roots := np.flatnonzero(roots != np.arange(len(roots)))):
            yield pa.record_batch(
                {
                    "left": fingerprints[non_roots],
                    "right": fingerprints[roots[non_roots]],
                }
            )


def _iter_cell_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    for batch in filter(len, batches):
        depths, cells, *members = (column.to_numpy() for column in batch.columns)
        members = np.stack(members)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(depths) | np.diff(cells)) + 1, len(batch)]
        ):
            yield (int(depths[start]), int(cells[start])), members[:, start:stop]


def _find_shared_variant_pairs(
    fingerprints: np.ndarray, flipped: np.ndarray, masks: list[np.ndarray]
) -> tuple:
    """Pair each row that shares a variant with the row nearest to that variant, and return the distinct pairs.

    These pairs connect all near duplicates. When the maximum distance is odd, two rows can share a variant
    and still exceed it. However, a matching pair then shares a variant less than half the maximum distance
    from one of its rows. The row nearest to that variant is at least as close, so it matches both.
    """
    rows_by_flips = [
        np.flatnonzero(_popcount(flipped) == n_flipped).astype(np.int32)
        for n_flipped in range(len(masks))
    ]
    variants = np.concatenate(
        [
            np.ravel((fingerprints ^ flipped)[rows, None] ^ row_masks)
            for rows, row_masks in zip(rows_by_flips, masks)
        ]
    )
    row_indices = np.concatenate(
        [
            np.repeat(rows, len(row_masks))
            for rows, row_masks in zip(rows_by_flips, masks)
        ]
    )
    order = np.argsort(variants)
    is_duplicate = np.concatenate([[False], np.diff(variants[order]) == 0, [False]])
    shared = order[is_duplicate[1:] | is_duplicate[:-1]]
    variants = variants[shared]
    row_indices = row_indices[shared]
    row_indices = row_indices[
        np.lexsort((_popcount(variants ^ fingerprints[row_indices]), variants))
    ]
    nearest = row_indices[np.searchsorted(variants, variants)]
    pairs = np.unique(
        (nearest.astype(np.int64) << 32 | row_indices)[nearest != row_indices]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
