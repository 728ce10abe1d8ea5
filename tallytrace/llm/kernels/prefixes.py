"""Prefix filtering for similarity joins: any two similar lines must share one of their rarest shingles.

Given a global shingle order, if two sets have Jaccard similarity t, their first common shingle falls within the first
(1 - t) of the larger set and the first (1 - t) / (1 + t) of the smaller (the indexing prefix, flagged by ``leads``).
This holds for any order, but rarest first prunes the most. See Xiao et al., "Efficient similarity joins", 2008.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallytrace.llm.kernels.minhash import code_points
from tallytrace.llm.kernels.ragged import (
    iter_balanced_ranges,
    decode_texts,
    flatten_binary_array,
    concat_ranges,
)
from tallytrace.llm.kernels.words import mix_hash_bits

COUNTERS = 1 << 20

_BLOCK_BYTES = 1 << 17


def count_shingles(
    batches: Iterable[pa.RecordBatch], shingle_chars: int
) -> Iterator[pa.RecordBatch]:
    """Count the lines containing each shingle, summed by hash bucket (``counter``). Collisions only affect ordering."""
    counts = np.zeros(COUNTERS, np.int64)
    for _, shingles, _ in _iter_shingle_hashes(batches, shingle_chars):
        np.add.at(counts, shingles % COUNTERS, 1)
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"counter": used_buckets, "n": counts[used_buckets]})


def prefix_entries(
    batches: Iterable[pa.RecordBatch],
    counts: np.ndarray,
    shingle_chars: int,
    threshold: float,
    least_count: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Explode each ``line`` into one row per prefix ``shingle``, with ``leads`` flagging the indexing prefix.

    Shingles with a count below ``least_count`` still occupy a prefix position, but aren't emitted.
    """
    for rows, shingles, sizes in _iter_shingle_hashes(batches, shingle_chars):
        row_indices = np.arange(len(rows)).repeat(sizes)
        shingles = shingles[np.lexsort([counts[shingles % COUNTERS], row_indices])]
        relative_ranks = (concat_ranges(np.zeros_like(sizes), sizes) - 1e-6) / sizes[
            row_indices
        ]
        selected = np.flatnonzero(
            (relative_ranks <= 1 - threshold)
            & (counts[shingles % COUNTERS] >= least_count)
        )
        entries = (
            rows.drop_columns("line")
            .take(row_indices[selected])
            .append_column("shingle", pa.array(shingles[selected]))
        )
        yield entries.append_column(
            "leads",
            pa.array(relative_ranks[selected] <= (1 - threshold) / (1 + threshold)),
        )


def _iter_shingle_hashes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small blocks of rows, with each line's sorted distinct 64-bit shingle hashes and their count."""
    for batch in batches:
        for row_start, row_stop in iter_balanced_ranges(
            flatten_binary_array(batch["line"])[1], _BLOCK_BYTES
        ):
            points, bounds = code_points(
                decode_texts(batch["line"][row_start:row_stop]), width
            )
            hashes = np.zeros(len(points) - width + 1, np.uint64)
            for offset in range(width):
                hashes = mix_hash_bits(
                    hashes + points[offset : offset + len(hashes)] + 1
                )
            line_hashes = [
                np.sort(hashes[start : stop - width + 1]).view(np.int64)
                for start, stop in zip(bounds, bounds[1:])
            ]
            line_hashes = [
                row[np.append(True, row[1:] != row[:-1])] for row in line_hashes
            ]
            yield batch[row_start:row_stop], np.concatenate(line_hashes), np.array(
                [len(row) for row in line_hashes]
            )
