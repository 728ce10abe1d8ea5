"""Deterministic pseudorandom values derived from a seeded hash of a row's key.

Unlike ``rand``, they don't depend on partitioning or row order, so they are reproducible across task
retries and clusters. Use a different ``salt`` to get independent values for the same key.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_sort_key(seed: int, salt: str, key: Column | str) -> Column:
    """Return a 64-bit hash for sorting keys in pseudorandom order."""
    return xxhash64(lit(seed), lit(salt), key)


def random_index(seed: int, salt: str, key: Column | str, size: int) -> Column:
    """Return a pseudorandom integer in ``[0, size)``."""
    return pmod(random_sort_key(seed, salt, key), lit(size))


def random_uniform(
    seed: int, salt: str, key: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in ``[low, high)``."""
    unit_uniform = shiftrightunsigned(random_sort_key(seed, salt, key), 11) / float(
        1 << 53
    )
    return low + (high - low) * unit_uniform
