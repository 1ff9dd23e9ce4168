"""Connected components by iterative graph contraction.

In each pass, every task runs union-find on its local edges and emits each node's root, the smallest node it is
connected to. A node with several roots links them, and those links form the smaller graph of the next pass.
A hub with millions of edges is split across tasks, each of which reduces it to one row. A chain shrinks by a
constant factor per pass, so the number of passes is logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, xxhash64

from vitrine.operators.skew import join_with_lookup
from vitrine.sources.scratch import (
    materialize,
    materialize_and_count,
    temp_scratch_folder,
)

# At or below this many remaining edges, the graph is moved to a single partition and resolved in one final pass.
LAST_PASS_EDGES = 200_000

# Arrow batches per union-find chunk (a million edges by default). Bounds each task's memory usage.
_BATCHES_PER_CHUNK = 100


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run a local union-find on ``edges`` and return the smallest node in each node's component. Ids start at 0."""
    root = np.arange(n_nodes)
    # Attach the larger endpoint of each unmerged edge to the smaller one, then apply path compression.
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return root


def _union_find_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel(), sort=True)
        yield pd.DataFrame(
            {
                "node": nodes,
                "root": nodes[find_component_roots(codes.reshape(-1, 2), len(nodes))],
            }
        )


def _find_local_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its local ``root`` for every chunk of a partition's edges."""
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b").mapInPandas(
        _union_find_batches, f"node {node_type}, root {node_type}"
    )


def _repartition_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Repartition edges by the lower seeded hash of their endpoints, so each pass co-locates different edges.

    Each partition is totally ordered, so a retried task produces the same chunks and the same roots.
    """
    partition_key = least(xxhash64("a", lit(seed)), xxhash64("b", lit(seed)))
    keyed_edges = edges.withColumn("meeting_point", partition_key)
    return keyed_edges.hint("rebalance", "meeting_point").sortWithinPartitions(
        "meeting_point", "a", "b"
    )


def _contract_graph(
    edges: DataFrame, folder: str, last_pass_edges: int
) -> list[DataFrame]:
    """Return one ``node`` to ``component`` mapping per pass. The components are the nodes of the next pass."""
    is_link = col("root") != col("component")
    # The window holds one row per chunk in which a node occurs, not one per edge.
    smallest_root = F.min("root").over(Window.partitionBy("node"))
    mappings = []
    # The first pass keeps the input partitioning, so a hub's edges are combined before any shuffle.
    partitioned_edges = edges.sortWithinPartitions("b", "a")
    while True:
        contracted = _find_local_roots(partitioned_edges).withColumn(
            "component", smallest_root
        )
        roots, n_links = materialize_and_count(contracted, is_link, folder)
        mappings.append(roots.select("node", "component").distinct())
        if not n_links:
            return mappings
        links = roots.where(is_link).select("root", "component").toDF("a", "b")
        if n_links <= last_pass_edges:
            partitioned_edges = links.repartition(1)
        else:
            partitioned_edges = _repartition_edges(links.distinct(), seed=len(mappings))


def connected_components(
    edges: DataFrame, last_pass_edges: int = LAST_PASS_EDGES
) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``. ``edges`` has two string or integer columns.

    Each pass and the result are materialized to shared storage, so losing an executor recomputes at most part of
    one pass.
    """
    with temp_scratch_folder(edges.sparkSession) as folder:
        *earlier_mappings, resolved = _contract_graph(
            edges.toDF("a", "b"), folder, last_pass_edges
        )
        for mapping in reversed(earlier_mappings):
            next_mapping = materialize(resolved, folder).toDF(
                "component", "merged_into"
            )
            joined = join_with_lookup(
                mapping, next_mapping, "component", "left", spread_by="node"
            )
            resolved = joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        return materialize(resolved)
