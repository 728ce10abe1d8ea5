"""MinHash LSH banding for lines, with exact Jaccard verification of lines that share a bucket."""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallytrace.llm.kernels.ragged import (
    to_binary_array,
    split_into_blocks,
    sizes_to_bounds,
    decode_texts,
    flatten_binary_array,
    coalesce_batches,
    bounds_to_row_indices,
)
from tallytrace.llm.kernels.union_find import find_roots
from tallytrace.llm.kernels.words import mix_hash_bits

_EMPTY = np.iinfo(np.uint32).max
_SIGNATURE_BYTES = 1 << 17
_BLOCK_BYTES = 8 << 20
_FEW_LINES = 6
_STRIP_COLUMNS = 2048

# The two multipliers of MurmurHash3's 32-bit finaliser.
_HASH_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)


class MinHashBands:
    """One-permutation MinHash: each shingle is hashed once into a bin, and each bin keeps its minimum hash.

    An empty bin copies the first non-empty bin in its random probe sequence. See Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017.
    """

    def __init__(self, shingle_chars: int, bands: int, band_rows: int, seed: int):
        self._width = shingle_chars
        self._bands = bands
        self._bins = bands * band_rows
        rng = np.random.default_rng(seed)
        self._donors = rng.permuted(
            np.tile(np.arange(self._bins)[:, None], self._bins), axis=0
        )
        self._factors = (
            rng.integers(1 << 63, size=(bands, band_rows), dtype=np.uint64) * 2 + 1
        )

    def keys(self, lines: pa.Array) -> np.ndarray:
        """Return one row of 64-bit band keys per line."""
        signatures = self._signatures(decode_texts(lines)).reshape(
            len(lines), self._bands, -1
        )
        return mix_hash_bits(
            np.einsum("lbr,br->lb", signatures.astype(np.uint64), self._factors)
        ).view(np.int64)

    def _signatures(self, lines: list[str]) -> np.ndarray:
        char_codes, bounds = code_points(lines, self._width)
        hashes = np.zeros(len(char_codes), np.uint32)
        for offset in range(self._width):
            hashes[: len(char_codes) - offset] += char_codes[offset:]
            hashes *= np.uint32(_HASH_MULTIPLIERS[0])
        hashes ^= hashes >> 15
        hashes *= np.uint32(_HASH_MULTIPLIERS[1])
        hashes ^= hashes >> 16
        hashes[bounds[1:, None] - np.arange(1, self._width)] = _EMPTY

        bin_indices = np.repeat(np.arange(len(lines)) * self._bins, np.diff(bounds))
        bin_indices += ((hashes & 0xFFFF) * self._bins) >> 16
        min_hashes = np.full(len(lines) * self._bins, _EMPTY, np.uint32)
        np.minimum.at(min_hashes, bin_indices, hashes)
        return self._densified(min_hashes)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        filled = min_hashes.copy()
        empty = np.flatnonzero(min_hashes == _EMPTY)
        bins = empty % self._bins
        for probe_bins in self._donors:
            filled[empty] = probed_hashes = min_hashes[empty - bins + probe_bins[bins]]
            if not len(still_empty := np.flatnonzero(probed_hashes == _EMPTY)):
                break
            empty = empty[still_empty]
            bins = bins[still_empty]
        return filled


def band_parcels(
    batches: Iterable[pa.RecordBatch], bands: MinHashBands, shards: int
) -> Iterator[pa.RecordBatch]:
    """Convert blocks of ``(line_hash, line)`` into LSH bucket entries, packed by target shard.

    Each block sends one entry per bucket to that bucket's shard. Entries whose bucket is already ``shared``
    within the block are partitioned by line hash instead, which avoids skew from hot buckets.
    """
    for batch in coalesce_batches(batches, _BLOCK_BYTES):
        hashes, first_indices = np.unique(
            batch["line_hash"].to_numpy(), return_index=True
        )
        keys = np.concatenate(
            [
                bands.keys(lines)
                for lines in split_into_blocks(
                    batch["line"].take(first_indices), _SIGNATURE_BYTES
                )
            ]
        )
        order = np.argsort(keys, axis=None)
        buckets, hashes = keys.ravel()[order], hashes[order // keys.shape[1]]
        is_duplicate = np.concatenate([[False], buckets[1:] == buckets[:-1], [False]])
        for is_shared, mask, shard_keys in (
            (False, ~is_duplicate[:-1], buckets),
            (True, is_duplicate[1:] | is_duplicate[:-1], hashes),
        ):
            shard_ids = shard_keys[mask] % shards
            order = np.flatnonzero(mask)[np.argsort(shard_ids)]
            shard_ids, sizes = np.unique(shard_ids, return_counts=True)
            entries = [
                to_binary_array(column[order], sizes_to_bounds(sizes))
                for column in (buckets, hashes)
            ]
            names = ["shard", "shared", "buckets", "line_hashes"]
            yield pa.record_batch(
                [shard_ids, np.full(len(shard_ids), is_shared), *entries], names
            )


def shared_entries(parcels: pa.Table) -> pa.Table:
    """Unpack one shard's ``(bucket, line_hash)`` entries and keep those in buckets with multiple distinct lines."""
    buckets, bounds = flatten_binary_array(
        parcels["buckets"].combine_chunks(), np.int64
    )
    hashes, _ = flatten_binary_array(parcels["line_hashes"].combine_chunks(), np.int64)
    order = np.argsort(buckets)
    buckets, hashes = buckets[order], hashes[order]
    is_collision = np.concatenate(
        [[False], (buckets[1:] == buckets[:-1]) & (hashes[1:] != hashes[:-1]), [False]]
    )
    is_shared = (
        np.repeat(parcels["shared"].to_numpy(), np.diff(bounds))[order]
        | is_collision[1:]
        | is_collision[:-1]
    )
    return pa.table({"bucket": buckets[is_shared], "line_hash": hashes[is_shared]})


def link_tiles(
    batches: Iterable[pa.RecordBatch], shingle_chars: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to connect similar lines within each tile, given ``(tile, line_id, line)`` sorted by tile."""
    for rows, bounds in _rebatch_by_tile(batches):
        shingles = _build_shingle_sets(decode_texts(rows["line"]), shingle_chars)
        edges = [
            (start + left, start + right)
            for start, stop in pairwise(bounds)
            for left, right in _find_tile_links(shingles[start:stop], threshold)
        ]
        if edges:
            yield pa.record_batch(
                [rows["line_id"].take(endpoints) for endpoints in np.transpose(edges)],
                ["left", "right"],
            )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows into small blocks without splitting a tile, and yield each block with its tile bounds."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        starts = np.append(0, np.flatnonzero(tiles[1:] != tiles[:-1]) + 1)
        block_ids = flatten_binary_array(rows["line"])[1][starts] // _SIGNATURE_BYTES
        for first, last in pairwise(
            np.unique([0, *np.flatnonzero(np.diff(block_ids)) + 1, len(starts) - 1])
        ):
            yield rows[starts[first] : starts[last]], (
                starts[first : last + 1] - starts[first]
            ).tolist()
        pending = [rows[starts[-1] :]]
    yield from ((rows, [0, len(rows)]) for rows in pending)


def code_points(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and line bounds, padding short lines with newlines to the shingle width."""
    lines = [line.ljust(width, "\n") for line in lines]
    return np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"), sizes_to_bounds(
        [len(line) for line in lines]
    )


def _build_shingle_sets(lines: list[str], width: int) -> list[np.ndarray]:
    """Return each line's distinct shingles as sorted, collision-free integer ids.

    Each character is one digit of the shingle's id. Ids are replaced by their dense rank before they can overflow.
    """
    char_codes, bounds = code_points(lines, width)
    char_ranks = np.cumsum(np.bincount(char_codes) > 0)
    digits = char_ranks[char_codes] - 1
    base = int(char_ranks[-1])
    shingle_ids, limit = digits, base
    for offset in range(1, width):
        if limit * base >= 1 << 63:
            shingle_ids, limit = np.unique(shingle_ids, return_inverse=True)[1], len(
                shingle_ids
            )
        shingle_ids, limit = shingle_ids[:-1] * base + digits[offset:], limit * base

    spans = [
        slice(start, stop - width + 1) for start, stop in pairwise(bounds.tolist())
    ]
    for span in spans:
        shingle_ids[span].sort()
    is_new = np.append(True, shingle_ids[1:] != shingle_ids[:-1])
    is_new[bounds[:-1]] = True
    return [shingle_ids[span][is_new[span]] for span in spans]


def _find_tile_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Return edges connecting sets with Jaccard similarity >= ``threshold``; for large tiles, a spanning forest."""
    if len(sets) <= _FEW_LINES:
        return [
            (a, b)
            for a, b in combinations(range(len(sets)), 2)
            if _jaccard(sets[a], sets[b]) >= threshold
        ]
    sizes = [len(shingles) for shingles in sets]
    overlaps = _overlaps(sets)
    roots = find_roots(
        *np.nonzero(
            np.triu(overlaps / (np.add.outer(sizes, sizes) - overlaps) >= threshold)
        ),
        len(sets),
    )
    return [(line, root) for line, root in enumerate(roots.tolist()) if line != root]


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return intersection_size / (len(left) + len(right) - intersection_size)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    shingle_ids = pc.dictionary_encode(np.concatenate(sets)).indices.to_numpy()
    frequencies = np.bincount(shingle_ids)
    is_informative = (frequencies > 1) & (frequencies < len(sets))
    selected = np.flatnonzero(is_informative[shingle_ids])
    rows = bounds_to_row_indices(sizes_to_bounds([len(shingles) for shingles in sets]))[
        selected
    ]
    columns = (np.cumsum(is_informative) - 1)[shingle_ids[selected]]
    overlaps = np.full(
        (len(sets), len(sets)), np.count_nonzero(frequencies == len(sets))
    )
    for start in range(0, width := np.count_nonzero(is_informative), _STRIP_COLUMNS):
        in_strip = (columns >= start) & (columns < start + _STRIP_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(width - start, _STRIP_COLUMNS)), np.float32
        )
        incidence[rows[in_strip], columns[in_strip] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
