"""Join a large, potentially skewed table to a lookup table with one row per key.

The lookup is broadcast if its measured size is small enough; otherwise a salted shuffle join is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from vitrine.operators.frames import sum_or_zero

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SLICE = 50_000
MAX_HOT_KEYS = 1_000
MAX_SLICES = 10_000

# Hash table overhead per value, in addition to its size as a string.
_BYTES_PER_VALUE = 24

# Expected number of sampled rows for a key with ROWS_PER_SLICE rows during hot key detection.
_SAMPLED_PER_SLICE = 50


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``rows`` is small enough to broadcast. This triggers an action, so pass materialized data."""
    row_bytes = sum(
        zeroifnull(octet_length(rows[name].cast("string"))) + _BYTES_PER_VALUE
        for name in rows.columns
    )
    return rows.agg(sum_or_zero(row_bytes)).first()[0] <= max_bytes


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized lookup if it fits. The hint propagates to derived DataFrames.

    Larger lookups use a shuffle join, where adaptive query execution splits oversized partitions.
    """
    return broadcast(lookup) if fits_broadcast(lookup, max_bytes) else lookup


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to spread across ``slices`` salt buckets. They affect partitioning only, never the result."""

    keys: Sequence[object] = ()
    slices: int = 1


def find_hot_keys(
    rows: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE
) -> HotKeys:
    """Estimate which keys have more than ``rows_per_slice`` rows by sampling the key column in one scan.

    Only the top ``MAX_HOT_KEYS`` are returned. A key beyond that limit has under 0.1% of the rows and is not salted.
    """
    fraction = min(1.0, _SAMPLED_PER_SLICE / rows_per_slice)
    top_keys = (
        rows.select(key)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count(key) / fraction / rows_per_slice).alias("slices"))
        .where(col("slices") > 1)
        .orderBy(desc("slices"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return HotKeys()
    return HotKeys(
        [row[key] for row in top_keys], min(math.ceil(top_keys[0].slices), MAX_SLICES)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, spread_by: str, hot: HotKeys
) -> DataFrame:
    """Join ``rows`` to ``lookup`` (inner, left, semi or anti), salting hot keys to spread them across tasks.

    Rows with a hot key are assigned to salt buckets by hashing ``spread_by``, and the lookup row is replicated to
    each bucket. Null keys never match and are also salted. The salt is a deterministic hash rather than a random
    number, so a retried task sends every row to the same partition.
    """
    is_hot = col(key).isin(*hot.keys)
    salt = when(is_hot, pmod(F.hash(spread_by), lit(hot.slices))).when(
        isnull(key), F.hash(spread_by)
    )
    salt_values = sequence(lit(0), when(is_hot, hot.slices - 1).otherwise(0))
    return (
        rows.withColumn("salt", salt.otherwise(0))
        .join(lookup.withColumn("salt", explode(salt_values)), [key, "salt"], how)
        .drop("salt")
    )


def join_with_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if the lookup fits, otherwise ``salted_join``. Both inputs should be materialized."""
    if fits_broadcast(lookup, max_bytes):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how, spread_by, find_hot_keys(rows, key))
