"""Test line linking on integer-encoded shingles against Jaccard similarity of plain substring sets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallytrace.llm.kernels import minhash
from tallytrace.llm.kernels.union_find import find_roots

ALPHABETS = {
    "two letters": "ab",
    "latin": "abcdefgh é",
    "beyond 64 bits": [*map(chr, range(0x4E00, 0x5E00)), "😀"],
}


def generate_tiles(alphabet):
    """Yield ``(tile, line)`` pairs: one random line per tile, then lightly edited copies of its earlier lines."""
    rng = np.random.default_rng(7)
    for tile, (size, length) in enumerate(
        [(1, 9), (2, 3), (3, 900), (6, 70), (7, 2), (40, 90), (9, 700), (2, 60)]
    ):
        lines = ["".join(rng.choice(list(alphabet), length))]
        while len(lines) < size:
            characters = list(lines[rng.integers(len(lines))])
            for position in rng.integers(length, size=rng.integers(3 + length // 40)):
                characters[position] = rng.choice(list(alphabet))
            lines.append("".join(characters))
        yield from ((tile, line) for line in lines)


def find_component_roots(edges, size):
    return find_roots(*np.array(edges, np.int64).reshape(-1, 2).T, size).tolist()


@pytest.mark.parametrize("alphabet", ALPHABETS.values(), ids=ALPHABETS)
@pytest.mark.parametrize("width", [1, 7, 30])
@pytest.mark.parametrize(
    ("batch_rows", "block_bytes"), [(1, 1), (11, 500), (1000, 1 << 17)]
)
def test_link_components_match_brute_force(
    monkeypatch, alphabet, width, batch_rows, block_bytes
):
    monkeypatch.setattr(minhash, "_SIGNATURE_BYTES", block_bytes)
    monkeypatch.setattr(minhash, "_STRIP_COLUMNS", 16)
    tiles, lines = zip(*generate_tiles(alphabet))
    shingles = [
        {line[start : start + width] for start in range(max(len(line) - width + 1, 1))}
        for line in lines
    ]
    pairs = [
        (a, b) for a, b in combinations(range(len(lines)), 2) if tiles[a] == tiles[b]
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    ]

    line_ids = [b"%d" % index for index in range(len(lines))]
    table = pa.table(
        {"tile": tiles, "line_id": line_ids, "line": [line.encode() for line in lines]}
    )
    batches = minhash.link_tiles(table.to_batches(batch_rows), width, 0.8)
    actual = [
        (int(edge["left"]), int(edge["right"]))
        for batch in batches
        for edge in batch.to_pylist()
    ]
    assert expected
    assert find_component_roots(actual, len(lines)) == find_component_roots(
        expected, len(lines)
    )


def test_empty_input_returns_no_links():
    assert not list(minhash.link_tiles([], 7, 0.8))
