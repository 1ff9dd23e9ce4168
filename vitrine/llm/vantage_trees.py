"""Exact similarity join of 64-bit fingerprints by Hamming distance, using a forest of vantage-point trees.

Each node picks one of its fingerprints as the vantage point and splits on a distance threshold. By the triangle
inequality, a matching pair that crosses the split has its outer point just past the threshold. That boundary region
is replicated to the inner child, so the two children can be processed independently. Spark splits the upper nodes
level by level until each is a shard that fits in one task. The task builds the remaining subtrees and compares pairs
within each leaf.

Over all 64 bits, a boundary region as wide as the search radius would hold a third of a node. The bits are therefore
partitioned across a few trees, each of which computes distances on its own bits only. A matching pair differs by at
most one bit in at least one tree, so the boundary region only needs to be one bit wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from vitrine.llm.tables import explode_range
from vitrine.operators.components import find_component_roots
from vitrine.operators.frames import union_by_name
from vitrine.operators.skew import broadcast_if_small
from vitrine.sources.scratch import materialize, materialize_and_count

SHARD_SIZE = 100_000

_LEAF_SIZE = 256
_PAIRS_PER_BATCH = 2**17

# A split must leave its children at most this fraction of the node's pairs. No split achieves this in a dense cluster.
_MAX_REMAINING_PAIR_RATIO = 0.85


def _build_bit_masks(radius: int, interleaved: bool) -> np.ndarray:
    """Return one bit mask per tree. A pair that differs by two bits under every mask is more than ``radius`` apart."""
    bits, n_trees = np.arange(64), radius // 2 + 1
    tree_ids = bits % n_trees if interleaved else bits * n_trees // 64
    return np.array(
        [
            np.bitwise_or.reduce(1 << bits[tree_ids == tree_id])
            for tree_id in range(n_trees)
        ]
    )


def _hamming_distances(xor_values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(xor_values.view(np.uint64))


def _iter_leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the leaves of one tree as sorted indices. Any two points that differ in at most one bit share a leaf."""
    stack = [np.arange(len(points))]
    rng = np.random.default_rng(0)
    while stack:
        node = stack.pop()
        if len(node) > _LEAF_SIZE:
            distances = _hamming_distances(
                points[node] ^ points[node[rng.integers(len(node))]]
            )
            cdf = np.cumsum(np.bincount(distances, minlength=2)) / len(node)
            remaining_pair_ratios = cdf[1:] ** 2 + (1 - cdf[:-1]) ** 2
            threshold = remaining_pair_ratios.argmin()
            if remaining_pair_ratios[threshold] <= _MAX_REMAINING_PAIR_RATIO:
                stack += [node[distances <= threshold + 1], node[distances > threshold]]
                continue
        yield node


def _iter_near_pairs(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield the index pairs of all points within ``radius`` of each other, in bounded batches. Pairs may repeat."""
    # A shard's points are already similar in the bits of its own tree, so partition the bits differently here.
    for mask in _build_bit_masks(radius, interleaved=True):
        for leaf in _iter_leaves(points & mask):
            values = points[leaf]
            batch_size = max(1, _PAIRS_PER_BATCH // len(leaf))
            for start in range(0, len(leaf), batch_size):
                matches = np.flatnonzero(
                    _hamming_distances(
                        values[start : start + batch_size, None] ^ values[start:]
                    )
                    <= radius
                )
                a, b = np.divmod(matches, len(leaf) - start)
                if (a < b).any():
                    yield leaf[start + np.column_stack([a, b])[a < b]]


def _build_spanning_edges(points: np.ndarray, radius: int) -> pa.Table:
    roots = np.arange(len(points))
    for pair_batches in batched(_iter_near_pairs(points, radius), 16):
        roots = find_component_roots(roots[np.concatenate(pair_batches)], len(points))[
            roots
        ]
    is_non_root = roots != np.arange(len(points))
    return pa.table({"a": points[is_non_root], "b": points[roots[is_non_root]]})


def _find_best_splits(distances: DataFrame) -> DataFrame:
    """Return each shard's split threshold (``cut``) that leaves the fewest pairs, or null if too many would remain."""
    distance_window = Window.partitionBy("shard").orderBy("distance")
    cdf, cdf_with_overlap = (
        F.sum("count").over(
            distance_window.rangeBetween(Window.unboundedPreceding, overlap)
        )
        / col("size")
        for overlap in (0, 1)
    )
    splits = (
        distances.groupBy("shard", "size", "distance")
        .count()
        .withColumn("left", cdf_with_overlap**2 + (1 - cdf) ** 2)
    )
    best = F.min(struct("left", "distance"))
    return splits.groupBy("shard").agg(
        when(best["left"] <= _MAX_REMAINING_PAIR_RATIO, best["distance"]).alias("cut")
    )


def _split_shards(distances: DataFrame) -> DataFrame:
    distance = col("distance")
    threshold = col("cut")
    sides = array_compact(
        array(
            when(distance <= threshold + 1, "inner"),
            when(distance > threshold, "outer"),
        )
    )
    exploded = distances.withColumn("side", explode(sides))
    return exploded.select(
        "fingerprint", "mask", xxhash64("shard", "side").alias("shard")
    )


def _tile_shard(cluster: DataFrame, shard_size: int) -> DataFrame:
    """Hash an unsplittable shard into buckets and create a new shard for each pair of buckets."""
    n_buckets = ceil(2 * col("size") / shard_size)
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    replicated = cluster.withColumn("other", explode_range(n_buckets)).where(
        bucket != col("other")
    )
    return replicated.withColumn(
        "shard", xxhash64("shard", least(bucket, "other"), greatest(bucket, "other"))
    )


def _iter_shards(
    fingerprints: DataFrame, radius: int, shard_size: int, scratch_folder: str
) -> Iterator[DataFrame]:
    """Yield the rows of sufficiently small shards, level by level. Every pair within ``radius`` shares a shard."""
    masks = lit(_build_bit_masks(radius, interleaved=False).tolist()).cast(
        "array<long>"
    )
    members = fingerprints.withColumn("mask", explode(masks)).withColumn(
        "shard", col("mask")
    )
    for level in count():
        vantage_point = min_by(
            "fingerprint", xxhash64("fingerprint", lit(level))
        ).alias("vantage")
        nodes = members.groupBy("shard").agg(F.count("*").alias("size"), vantage_point)
        oversized, n_oversized = materialize_and_count(
            nodes.where(col("size") > shard_size), lit(True), scratch_folder
        )
        if not n_oversized:
            yield members
            return
        oversized = broadcast_if_small(oversized)
        yield members.join(oversized, "shard", "anti")
        distance = bit_count(
            col("fingerprint").bitwiseXOR(col("vantage")).bitwiseAND(col("mask"))
        )
        distances = members.join(oversized, "shard").withColumn("distance", distance)
        distances = distances.join(
            broadcast_if_small(
                materialize(_find_best_splits(distances), scratch_folder)
            ),
            "shard",
        )
        yield _tile_shard(distances.where(isnull("cut")), shard_size)
        members = materialize(_split_shards(distances), scratch_folder)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_size: int, scratch_folder: str
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be a materialized column of distinct values. A shard emits at most one edge per fingerprint.
    """

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        return _build_spanning_edges(np.sort(shard["fingerprint"].to_numpy()), radius)

    members = union_by_name(
        *_iter_shards(fingerprints, radius, shard_size, scratch_folder)
    ).select("shard", "fingerprint")
    return members.groupBy("shard").applyInArrow(build_shard_edges, "a long, b long")
