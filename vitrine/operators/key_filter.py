"""Filter a large table to a batch's keys without shuffling the table.

The keys may be too many to broadcast, and a shuffle join would then move the whole table for each batch. Instead,
the keys are hashed into a blocked Bloom filter of bounded size, and the table is only scanned. Spark's built-in
runtime filter does not help here: it is built only from a small join side that has a selective predicate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in rows of two longs (32 MiB). The false positive rate is 1% at ten million keys.
MAX_WORDS = 2**21

_BITS_PER_KEY = 4


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Return the bit mask a key sets in its word. The hash's high bits select the mask and its low bits the word."""
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * index).cast("int") % 64
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )


def build_bloom_filter(
    batch: DataFrame, key: str, max_words: int = MAX_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the batch's keys, plus a few false positives.

    Whether a row is kept depends on its key alone, so all filtered tables keep the same keys. The key column must
    have the same type in those tables as in the batch.
    """
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(max_words))
    mask = _bloom_bit_mask(key_hash)
    filter_words = batch.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (col("filter_word") == word_index) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return lambda df: df.join(broadcast(filter_words), might_contain, "semi")
