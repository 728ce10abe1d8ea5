"""Canonical, length-limited Huffman codes for token ids."""

import numpy as np

from tallytrace.llm.kernels.ragged import sizes_to_bounds, concat_ranges

CHECKPOINT_TOKENS = 128
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using the package-merge algorithm.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes", 1990.
    """
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} ids can't be coded in {max_bits} bits; the most allowed is {MAX_CODE_LENGTH}"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        weight_order = np.argsort(weights, kind="stable")
        levels.append(weight_order < len(counts))
        packages = (
            weights[weight_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_selected].sum()
        lengths[order[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


def checkpoint_bounds(token_counts: np.ndarray) -> np.ndarray:
    """Return each document's bounds in the checkpoint array, given its token count."""
    return sizes_to_bounds(-(-token_counts // CHECKPOINT_TOKENS))


def _checkpoint_tokens(bounds: np.ndarray) -> np.ndarray:
    """Return the checkpoint token indices: each document's first token and every ``CHECKPOINT_TOKENS`` after it."""
    counts = np.diff(checkpoint_bounds(np.diff(bounds)))
    return (
        np.repeat(bounds[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * CHECKPOINT_TOKENS
    )


class Codebook:
    """A canonical Huffman codebook, with codes assigned in order of code length, then token id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self._width = int(lengths.max(initial=1))
        spans = 1 << (self._width - lengths)
        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._lengths[ids] = lengths
        self._left_aligned = np.zeros(len(self._lengths), np.uint64)
        self._left_aligned[ids] = sizes_to_bounds(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        self._id_by_prefix = np.repeat(ids.astype(np.int32), spans)

    def encode(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode documents most significant bit first, padding each to a byte boundary.

        Returns the payload, each document's byte bounds, and the bit offset of every checkpoint.
        """
        offsets = sizes_to_bounds(self._lengths[ids])
        byte_bounds = sizes_to_bounds((np.diff(offsets[bounds]) + 7) // 8)
        offsets = offsets[:-1] + np.repeat(
            byte_bounds[:-1] * 8 - offsets[bounds[:-1]], np.diff(bounds)
        )
        # Add each code to the 64-bit window starting at its 32-bit word; the lower half spills into the next word.
        windows = np.zeros(byte_bounds[-1] // 4 + 1, np.uint64)
        np.add.at(
            windows,
            offsets >> 5,
            self._left_aligned[ids] >> (offsets & 31).view(np.uint64),
        )
        words = windows >> 32
        words[1:] |= windows[:-1] & 0xFFFFFFFF
        return (
            words.astype(">u4").view(np.uint8),
            byte_bounds,
            offsets[_checkpoint_tokens(bounds)],
        )

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Decode a block into token ids, vectorized across checkpoints with one table lookup per id."""
        padded = np.concatenate([payload, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        sizes = np.diff(_checkpoint_tokens(bounds), append=bounds[-1])
        ids = np.empty((sizes.max(initial=0), len(checkpoints)), np.int32)
        offsets = checkpoints.astype(np.int64)
        for step_ids in ids:
            lookahead = windows.take(offsets >> 3, mode="clip") << (offsets & 7).astype(
                np.uint32
            )
            step_ids[:] = self._id_by_prefix[lookahead >> (32 - self._width)]
            offsets += self._lengths[step_ids]
        return ids.T[np.arange(len(ids)) < sizes[:, None]]
