"""Tests for Hamming ball collisions within one cell against brute force, using densely clustered fingerprints."""

import random

import pyarrow as pa
import pytest

from tallytrace.llm.kernels.balls import collide_variants
from tests.llm.corpus import brute_force_components


def find_collision_components(fingerprints, distance):
    zeros = [0] * len(fingerprints)
    cell = pa.record_batch(
        {"depth": zeros, "cell": zeros, "fingerprint": fingerprints, "flipped": zeros}
    )
    links = {
        frozenset(link.values())
        for batch in collide_variants([cell], distance)
        for link in batch.to_pylist()
    }
    return brute_force_components(fingerprints, lambda *pair: frozenset(pair) in links)


@pytest.mark.parametrize("distance", range(5))
def test_dense_hamming_ball_components_match_brute_force(distance):
    for rng in map(random.Random, range(200)):
        fingerprints = sorted(
            {rng.getrandbits(2 * distance + 2) for _ in range(rng.randrange(1, 14))}
        )
        expected = brute_force_components(
            fingerprints, lambda left, right: (left ^ right).bit_count() <= distance
        )
        assert find_collision_components(fingerprints, distance) == expected
