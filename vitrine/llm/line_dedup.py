"""Corpus-wide removal of exact and near-duplicate lines.

Lines that share a MinHash band form a candidate bucket. Candidate pairs verified by exact Jaccard similarity become
edges, a distributed union-find groups them into connected components, and the first line of each component is kept.
Lines are identified by a 64-bit hash, so exact duplicates are treated as a single line throughout.

Each bucket is compared in slices of bounded size. Because every band slices it differently, a large bucket almost
always ends up as a single component. A second pass compares only the members outside its main component against all
of its slices, which preserves connectivity while avoiding quadratic cost on very large groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from vitrine.llm.batches import (
    as_strings,
    slice_by_size,
    compress_array,
    rebatch,
    run_offsets,
    decompress_array,
)
from vitrine.llm.minhash import CHARS_PER_BATCH, MinHashSimilarity
from vitrine.llm.tables import (
    DOCUMENT_KEY,
    attach,
    checkpoint_and_release,
    document_key,
    explode_range,
    alias_columns,
    get_shuffle_partitions,
)
from vitrine.operators.components import connected_components, find_component_roots
from vitrine.operators.frames import union_by_name, sum_or_zero
from vitrine.operators.skew import broadcast_if_small, join_with_lookup
from vitrine.sources.scratch import (
    materialize,
    materialize_and_count,
    temp_scratch_folder,
)

# Target number of lines per bucket slice. Long lines are weighted as one line per ``_CHARS_PER_LINE`` characters.
SLICE_LINES = 256
_CHARS_PER_LINE = 2048

_BAND_ENTRY_DTYPE = np.dtype(
    [("band", "i8"), ("line", "i8"), ("weight", "i4"), ("surplus", "?")]
)
_ENTRIES_PER_SHARD = 1_000_000
_CHUNK_BYTES = 2**22


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _band_entries(similarity: MinHashSimilarity, batch: pa.RecordBatch) -> np.ndarray:
    """Build one entry per distinct line and band, flagging entries after a band's first two as ``surplus``."""
    line_hashes, first_indices = np.unique(batch["line"].to_numpy(), return_index=True)
    texts = as_strings(batch["text"].take(first_indices))
    weights = 1 + np.fromiter(map(len, texts), np.int32, len(texts)) // _CHARS_PER_LINE
    bands = similarity.bands(texts).ravel()
    order = np.argsort(bands)
    entries = np.zeros(len(bands), _BAND_ENTRY_DTYPE)
    bands = bands[order]
    row_indices = order // similarity.n_bands
    entries["band"], entries["line"], entries["weight"] = (
        bands,
        line_hashes[row_indices],
        weights[row_indices],
    )
    entries["surplus"][2:] = bands[2:] == bands[:-2]
    return entries


def _shard_bands(
    similarity: MinHashSimilarity, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield compressed band entries by shard. Surplus entries are known collisions, so they are salted to avoid skew."""
    for batch in rebatch(batches, _CHUNK_BYTES):
        entries = _band_entries(similarity, batch)
        shards = (entries["band"] ^ entries["line"] * entries["surplus"]) % n_shards
        order = np.argsort(shards)
        groups = np.split(order, run_offsets(shards[order])[1:-1])
        compressed = [compress_array(entries.take(group)) for group in groups]
        yield pa.record_batch(
            {"shard": [shards[group[0]] for group in groups], "entries": compressed}
        )


def _find_band_collisions(shard: pa.Table) -> pa.Table:
    """Return at least one entry per line for every band shared by multiple lines."""
    entries = np.concatenate(
        [
            decompress_array(compressed, _BAND_ENTRY_DTYPE)
            for compressed in shard["entries"].to_pylist()
        ]
    )
    entries = entries.take(np.argsort(entries["band"]))
    collides = (entries["band"][1:] == entries["band"][:-1]) & (
        entries["line"][1:] != entries["line"][:-1]
    )
    is_candidate = (
        entries["surplus"] | np.append(collides, False) | np.append(False, collides)
    )
    return pa.table(
        {name: entries[name][is_candidate] for name in ("band", "line", "weight")}
    )


def _build_candidate_buckets(
    lines: DataFrame,
    n_lines: int,
    similarity: MinHashSimilarity,
    slice_lines: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the members and ``n_slices`` of each bucket with multiple lines, deduplicating identical buckets."""
    n_shards = max(
        4 * get_shuffle_partitions(lines),
        math.ceil(n_lines * similarity.n_bands / _ENTRIES_PER_SHARD),
    )
    shard_batches = partial(_shard_bands, similarity, n_shards)
    shards = (
        lines.select("line", "text")
        .mapInArrow(shard_batches, "shard long, entries binary")
        .groupBy("shard")
    )
    members = checkpoint_and_release(
        shards.applyInArrow(
            _find_band_collisions, "band long, line long, weight int"
        ).distinct()
    )
    n_slices = ceil(F.sum("weight") / slice_lines).alias("n_slices")
    buckets = members.groupBy("band").agg(bit_xor("line").alias("membership"), n_slices)
    distinct_buckets = (
        buckets.groupBy("membership", "n_slices")
        .agg(F.min("band").alias("band"))
        .drop("membership")
    )
    return join_with_lookup(
        members,
        materialize(distinct_buckets, scratch_dir),
        "band",
        "inner",
        spread_by="line",
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    last_tile = []
    for batch in batches:
        rows = pa.concat_batches([*last_tile, batch])
        boundary = run_offsets(rows["tile"].to_numpy())[-2]
        last_tile = [rows[boundary:]]
        if boundary:
            yield rows[:boundary]
    yield from last_tile


def _verify_candidates(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        texts = as_strings(batch["text"])
        offsets = run_offsets(batch["tile"].to_numpy())
        roots = np.arange(len(texts))
        for tiles in slice_by_size(
            np.add.reduceat(list(map(len, texts)), offsets[:-1]), CHARS_PER_BATCH
        ):
            row_start = offsets[tiles.start]
            row_end = offsets[tiles.stop]
            shingles, bounds = (
                similarity.shingles(texts[row_start:row_end]),
                offsets[tiles.start : tiles.stop + 1] - row_start,
            )
            pairs = [
                start + similarity.similar_pairs(shingles[start:end])
                for start, end in pairwise(bounds)
            ]
            roots[row_start:row_end] = row_start + find_component_roots(
                np.concatenate(pairs), row_end - row_start
            )
        line_hashes = batch["line"].to_numpy()
        yield pa.record_batch({"a": line_hashes, "b": line_hashes[roots]}).filter(
            line_hashes != line_hashes[roots]
        )


def _find_edges_within_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return at most one edge per ``line`` per ``tile``, preserving the connectivity of the tile's similar pairs."""
    partitioned_lines = (
        tiles.select("tile", "line")
        .join(texts, "line")
        .repartition("tile")
        .sortWithinPartitions("tile", "line")
    )
    return checkpoint_and_release(
        partitioned_lines.mapInArrow(
            partial(_verify_candidates, similarity), "a long, b long"
        )
    )


def _slice_id(n_slices_col: str) -> Column:
    return pmod(xxhash64("band", "line"), n_slices_col)


def _build_residual_tiles(
    sliced_members: DataFrame, components: DataFrame, slice_lines: int, scratch_dir: str
) -> DataFrame:
    """Build tiles that pair each line outside its bucket's highest-weight component with every line in the bucket."""
    labeled = sliced_members.join(components.toDF("line", "component"), "line", "left")
    labeled = materialize(
        labeled.withColumn("component", coalesce("component", "line")), scratch_dir
    )
    component_weights = labeled.groupBy("band", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("band").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / slice_lines).alias("n_stray_slices"),
    )
    multi_component_buckets = materialize(
        buckets.where("n_stray_slices > 0"), scratch_dir
    )
    members = join_with_lookup(
        labeled, multi_component_buckets, "band", "inner", spread_by="line"
    )
    residual_lines = members.where("component != main").withColumn(
        "stray_slice", _slice_id("n_stray_slices")
    )
    bucket_lines = members.withColumn("slice", _slice_id("n_slices"))
    tile_members = union_by_name(
        residual_lines.withColumn("slice", explode_range(col("n_slices"))),
        bucket_lines.withColumn("stray_slice", explode_range(col("n_stray_slices"))),
    )
    return tile_members.withColumn("tile", xxhash64("band", "slice", "stray_slice"))


def _cluster_similar_lines(
    lines: DataFrame,
    n_lines: int,
    similarity: MinHashSimilarity,
    slice_lines: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the connected ``component`` of each ``line`` that has a near duplicate."""
    buckets = _build_candidate_buckets(
        lines, n_lines, similarity, slice_lines, scratch_dir
    )
    is_sliced = col("n_slices") > 1
    members, n_sliced = materialize_and_count(buckets, is_sliced, scratch_dir)
    candidate_lines = broadcast_if_small(
        materialize(members.select("line").distinct(), scratch_dir)
    )
    texts = checkpoint_and_release(
        lines.select("line", "text")
        .join(candidate_lines, "line", "semi")
        .dropDuplicates(["line"])
    )
    edges = _find_edges_within_tiles(
        members.withColumn("tile", xxhash64("band", _slice_id("n_slices"))),
        texts,
        similarity,
    )
    if n_sliced:
        tiles = _build_residual_tiles(
            members.where(is_sliced),
            connected_components(edges),
            slice_lines,
            scratch_dir,
        )
        edges = edges.union(_find_edges_within_tiles(tiles, texts, similarity))
    return connected_components(edges).toDF("line", "component")


def _find_first_occurrences(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return, per document, the indices of the lines that are the first occurrence in their component."""
    return (
        lines.groupBy("line")
        .agg(F.min(struct(*DOCUMENT_KEY, "line_no")).alias("place"))
        .join(components, "line", "left")
        .groupBy(coalesce("component", "line"))
        .agg(F.min("place").alias("place"))
        .select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("line_no")).alias("kept_lines"))
    )


def _rebuild_text(all_lines: Column, kept_lines: Column) -> Column:
    """Rebuild the text from the retained lines and blank lines, in their original order."""

    def join_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, index: when(~_is_non_blank(line), index))
        )
        return array_join(
            transform(
                sort_array(concat(kept_lines, blank_indices)),
                lambda index: lines[index],
            ),
            "\n",
        )

    # Use transform to bind the array to a lambda variable, which avoids re-splitting the text for every line.
    return transform(array(all_lines), join_lines)[0]


def remove_repeated_lines(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    slice_lines: int = SLICE_LINES,
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``, keeping the first occurrence in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Similarity is applied transitively.
    Blank lines are always kept. Adds ``n_lines`` (the original non-blank line count) and ``kept_lines`` (the zero-based
    indices of the retained non-blank lines), overwriting any existing columns with those names. No rows are dropped.

    Null text stays null and has no lines. Null IDs sort last, and different texts with the same ID are ordered by
    hash. Rows with the same ID and text count as one document: they get the same result and are not deduplicated
    against each other.
    """
    key = document_key()
    all_lines = split("text", "\n")
    exploded = docs.select(*alias_columns(**key), "text").select(
        *key, posexplode(all_lines).alias("line_no", "text")
    )
    lines = exploded.where(_is_non_blank(col("text"))).withColumn(
        "line", xxhash64("text")
    )
    n_lines = docs.agg(sum_or_zero(array_size(all_lines))).first()[0]
    with temp_scratch_folder(docs.sparkSession) as scratch_dir:
        components = _cluster_similar_lines(
            lines, n_lines, similarity, slice_lines, scratch_dir
        )
    return (
        attach(docs, key, _find_first_occurrences(lines, components))
        .withColumn("kept_lines", coalesce("kept_lines", array()))
        .withColumn(
            "n_lines", zeroifnull(array_size(F.filter(all_lines, _is_non_blank)))
        )
        .withColumn("text", _rebuild_text(all_lines, col("kept_lines")))
    )
