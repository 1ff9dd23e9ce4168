"""Exact top-k search by inner product with vector-approximation files (Weber, Schek and Blott, 1998).

The index is a table of blocks. A block stores its exact vectors and, for each component, the id of a quantization
cell with a known minimum and maximum. A query first scans only the cells to get lower and upper bounds on every score.
It then scores the exact vectors in descending order of upper bound (ascending lower bound on distance), until no
remaining candidate can beat its k-th result.

The index is never shuffled. Queries are broadcast in blocks of bounded size, with one index scan per block. Each task
keeps a running top k per query across files, so later files need progressively fewer exact scores. A final ranking
merges the top k from each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnotnull,
    pmod,
    row_number,
    size,
    transform,
)

from vitrine.llm.batches import compress_array, decompress_array
from vitrine.llm.tables import checkpoint_and_release
from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.sources.scratch import materialize, temp_scratch_folder

# Target total number of vector components per block. A query block is a broadcast of about 16 MiB.
BLOCK_COMPONENTS = 2**20
QUERY_COMPONENTS = 2**21

_N_CELLS = 64
_BOUNDS_PER_BATCH = 2**19
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# A query's running top k, as sorted (negated score, id) pairs.
_TopKHits = list[tuple[int, int]]


@dataclass(frozen=True)
class VectorIndex:
    """Materialized approximation files, with one row per distinct vector length in each of the ``n_blocks`` blocks."""

    files: DataFrame
    n_blocks: int


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``vec_id``'s ``embedding`` to a ``vector`` of floor(scale * x), clamped to the int64 range.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.where(
        isnotnull("vec_id") & forall(values, lambda x: F.abs(x) < math.inf)
    )
    vector = transform(values, lambda x: floor(scale * x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def _assign_blocks(
    vectors: DataFrame, block_components: int, min_blocks: int, scratch_folder: str
) -> tuple[DataFrame, int]:
    deduplicated = materialize(
        vectors.select("vec_id", "vector").distinct(), scratch_folder
    )
    n_components = deduplicated.agg(sum_or_zero(size("vector") + 1)).first()[0]
    n_blocks = max(min_blocks, math.ceil(n_components / block_components))
    return (
        deduplicated.withColumn("block", pmod(F.hash("vec_id", "vector"), n_blocks)),
        n_blocks,
    )


def _build_approximation_files(block: pa.Table) -> pa.Table:
    """Build a block's approximation files, using roughly equal-frequency cells in each dimension."""
    files = []
    lengths = pc.list_value_length(block["vector"])
    for length in pc.unique(lengths):
        rows = block.filter(pc.equal(lengths, length)).sort_by("vec_id")
        vectors = (
            pc.list_flatten(rows["vector"])
            .to_numpy()
            .reshape(len(rows), length.as_py())
        )
        cells, (lows, highs) = np.empty(vectors.shape, np.uint8), np.empty(
            (2, vectors.shape[1], _N_CELLS), np.int64
        )
        for dimension, values in enumerate(vectors.T):
            sorted_values = np.sort(values)
            lows[dimension] = sorted_values[
                np.arange(_N_CELLS) * len(sorted_values) // _N_CELLS
            ]
            highs[dimension] = sorted_values[
                np.append(np.searchsorted(sorted_values, lows[dimension, 1:]), 0) - 1
            ]
            cells[:, dimension] = np.searchsorted(lows[dimension], values, "right") - 1
        arrays = {
            "ids": rows["vec_id"].to_numpy(),
            "cells": cells,
            "lows": lows,
            "highs": highs,
            "vectors": vectors,
        }
        files.append(
            {"block": block["block"][0]}
            | {name: compress_array(array.ravel()) for name, array in arrays.items()}
        )
    return pa.Table.from_pylist(files)


def build_index(
    vectors: DataFrame, block_components: int = BLOCK_COMPONENTS
) -> VectorIndex:
    """Build an index from the output of ``quantize_embeddings``, deduplicating on id and vector."""
    spark = vectors.sparkSession
    with temp_scratch_folder(spark) as scratch_folder:
        blocks, n_blocks = _assign_blocks(
            vectors,
            block_components,
            spark.sparkContext.defaultParallelism,
            scratch_folder,
        )
        schema = "block int, ids binary, cells binary, lows binary, highs binary, vectors binary"
        return VectorIndex(
            materialize(
                blocks.groupBy("block").applyInArrow(_build_approximation_files, schema)
            ),
            n_blocks,
        )


class _ApproximationFile:
    def __init__(self, row: dict) -> None:
        self._ids = decompress_array(row["ids"], np.int64)
        self._vectors = decompress_array(row["vectors"], np.int64).reshape(
            len(self._ids), -1
        )
        self._width = self._vectors.shape[1]
        cells = decompress_array(row["cells"], np.uint8).reshape(
            self._vectors.shape
        ) + _N_CELLS * np.arange(self._width)
        lows, highs = (
            decompress_array(row[name], np.int64).astype(float)
            for name in ("lows", "highs")
        )
        # Widen the cells by more than the worst-case rounding error, so the bounds hold at any magnitude.
        rounding_margin = (
            (self._width + 8) * np.finfo(float).eps * (abs(lows) + abs(highs))
        )
        self._centres = ((lows + highs) / 2)[cells].T
        self._radii = ((highs - lows) / 2 + rounding_margin)[cells].T

    def _exact_scores(self, query: np.ndarray, indices: np.ndarray) -> list[int]:
        vectors = self._vectors[indices]
        if (abs(vectors.astype(float)) @ abs(query.astype(float))).max() < _HIGHEST / 2:
            return (vectors @ query).tolist()
        return [
            min(max(score, _LOWEST), _HIGHEST)
            for score in vectors.astype(object) @ query.astype(object)
        ]

    def _offer(
        self,
        top_hits: _TopKHits,
        k: int,
        query_id: int,
        query: np.ndarray,
        estimates: np.ndarray,
        margins: np.ndarray,
    ) -> None:
        """Merge this file's best matches into ``top_hits``. Exact scores lie within ``margins`` of ``estimates``."""
        upper_bounds = np.floor(estimates + margins).clip(_LOWEST, _HIGHEST)
        candidates = np.flatnonzero(
            upper_bounds
            >= (-float(top_hits[-1][0]) if len(top_hits) == k else -math.inf)
        )
        candidates = candidates[self._ids[candidates] != query_id]
        if len(candidates) > k:
            lower_bounds = np.ceil(estimates[candidates] - margins[candidates]).clip(
                _LOWEST, _HIGHEST
            )
            candidates = candidates[
                upper_bounds[candidates] >= np.partition(lower_bounds, -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        batch_size = k
        while len(candidates) and (
            len(top_hits) < k
            or (-float(upper_bounds[candidates[0]]), self._ids[candidates[0]])
            < top_hits[-1]
        ):
            indices, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                2 * batch_size,
            )
            new_hits = zip(
                (-score for score in self._exact_scores(query, indices)),
                self._ids[indices].tolist(),
            )
            top_hits[:] = sorted([*top_hits, *new_hits])[:k]

    def search(self, queries: pa.Table, hits_by_query: list[_TopKHits], k: int) -> None:
        """Search this file and update each query's top k in ``hits_by_query`` in place."""
        batch_size = max(1, _BOUNDS_PER_BATCH // max(len(self._ids), self._width))
        estimates, margins = np.empty((2, batch_size, len(self._ids)))
        for start in range(0, len(queries), batch_size):
            query_ids, vectors = queries[start : start + batch_size].columns
            query_matrix = np.zeros((len(query_ids), self._width), np.int64)
            for padded, vector in zip(query_matrix, vectors.to_numpy()):
                padded[: len(vector)] = vector[: self._width]
            np.matmul(
                query_matrix.astype(float),
                self._centres,
                out=estimates[: len(query_ids)],
            )
            np.matmul(
                abs(query_matrix.astype(float)),
                self._radii,
                out=margins[: len(query_ids)],
            )
            for top_hits, *query_args in zip(
                hits_by_query[start : start + batch_size],
                query_ids.to_pylist(),
                query_matrix,
                estimates,
                margins,
            ):
                self._offer(top_hits, k, *query_args)


def _scan_files(
    queries: Broadcast[pa.Table], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k across all files in a partition."""
    query_ids = queries.value["vec_id"].to_pylist()
    hits_by_query: list[_TopKHits] = [[] for _ in query_ids]
    for batch in batches:
        for file in batch.to_struct_array():
            _ApproximationFile(file.as_py()).search(queries.value, hits_by_query, k)
    hits = [
        (query_id, vec_id, -neg_score)
        for query_id, top_hits in zip(query_ids, hits_by_query)
        for neg_score, vec_id in top_hits
    ]
    yield pa.record_batch(
        list(np.array(hits, np.int64).reshape(-1, 3).T),
        names=["query_id", "vec_id", "score"],
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_query_block(index: VectorIndex, block: DataFrame, k: int) -> DataFrame:
    """Return checkpointed results for one query block, releasing its broadcast and shuffle before the next starts."""
    queries = block.sparkSession.sparkContext.broadcast(
        block.select("vec_id", "vector").toArrow().combine_chunks()
    )
    hits = index.files.mapInArrow(
        partial(_scan_files, queries, k), "query_id long, vec_id long, score long"
    )
    results = checkpoint_and_release(_rank_hits(hits, k))
    queries.destroy()
    return results


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    block_components: int = QUERY_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors with the same id as the query are excluded. Ties are broken by ascending id, and all candidates are returned
    if there are fewer than ``k``. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Queries
    are deduplicated, and different queries with the same id share one ranking. Other columns are ignored. The result is
    empty if there are no queries or no vectors.
    """
    with temp_scratch_folder(queries.sparkSession) as scratch_folder:
        query_blocks, n_blocks = _assign_blocks(
            queries, block_components, 1, scratch_folder
        )
        results = [
            _search_query_block(index, query_blocks.where(col("block") == block_id), k)
            for block_id in range(n_blocks)
        ]
    return _rank_hits(union_by_name(*results), k)
