"""A Bloom filter built from DataFrame operations, used to avoid shuffling texts that can't match a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallytrace.llm.documents import store

FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose ``key`` may occur in ``build_df`` and rows whose key definitely doesn't.

    The broadcast filter has at most ``FILTER_WORDS`` rows of two longs, regardless of the number of keys. More
    keys only increase the false positive rate.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )

    bloom_filter = store(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = probe_df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).drop("_word", "_bits"), probed.where(
        ~might_match
    ).drop("_word", "_bits")
