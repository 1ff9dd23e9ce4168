"""Exact substring deduplication with a distributed suffix array.

Suffixes are range-partitioned by minimizer (see ``suffix_sort``) using sampled splitters. Each range is a bucket of
bounded size, which one task sorts with multikey quicksort to group equal windows. A hot minimizer that appears as
several splitters is salted across their buckets. Each bucket emits the first occurrence of each such window, and
these are then compared across buckets. Matching compares bytes, never hashes, so the result is exact and sampling
affects only load balancing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    sort_array,
    struct,
)

from vitrine.llm.batches import (
    RaggedArray,
    as_bytes,
    compress_array,
    rebatch,
    run_offsets,
    sliced_udf,
    decompress_array,
)
from vitrine.llm.hashing import hash_spans
from vitrine.llm.suffix_sort import (
    RUN_DTYPE,
    split_into_runs,
    find_repeats,
    minimizer_length,
    gather_byte_spans,
)
from vitrine.llm.tables import (
    DOCUMENT_KEY,
    attach,
    checkpoint_and_release,
    document_key,
    alias_columns,
    get_shuffle_partitions,
)
from vitrine.operators.frames import union_by_name
from vitrine.sources.scratch import materialize_and_count, temp_scratch_folder

WINDOW_BYTES = 100

# Maximum number of splitters sent to each task. A corpus that needs more is sorted in multiple passes.
MAX_SPLITTERS = 2**20

# One run in 512 is sampled, so a bucket holds about 130,000 runs, or 18 MB. Sampling pieces of text rather than whole
# documents ensures that very large documents are not missed.
_PIECES_PER_SAMPLE = 8
_RUNS_PER_SAMPLE = 64
_SAMPLES_PER_BUCKET = 256
_MIN_SAMPLES_PER_BUCKET = 8

_CHUNK_BYTES = 14 * 2**20
_PIECES_PER_CHUNK = 256


@dataclass(frozen=True)
class _HashPass:
    """One pass over the minimizers with ``hash % of == number``, and the splitters that partition them."""

    number: int
    of: int
    splitters: np.ndarray


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers).cast(
        pa.binary()
    )


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    n, width = matrix.shape
    return hash_spans(matrix.ravel(), width * np.arange(n), np.full(n, width)).view(
        np.int64
    )


def _iter_run_chunks(
    batches: Iterator[pa.RecordBatch], window: int, stride: int = 1
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded chunks of runs as (text buffer, runs, start offsets in the buffer, minimizers)."""
    for batch in rebatch(batches, _CHUNK_BYTES):
        texts = RaggedArray.of_texts(batch["text"])
        padded = np.concatenate([texts.values, np.zeros(window, np.uint8)])
        pieces = split_into_runs(
            texts, batch["doc"].to_numpy(), batch["variant"].to_numpy(), window, stride
        )
        for chunk in batched(pieces, _PIECES_PER_CHUNK):
            runs, starts = map(np.concatenate, zip(*chunk))
            yield padded, runs, starts, gather_byte_spans(
                padded, starts + runs["lead"], minimizer_length(window)
            )


def _sample_minimizers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for *_, minimizers in _iter_run_chunks(batches, window, _PIECES_PER_SAMPLE):
        sampled = minimizers[::_RUNS_PER_SAMPLE]
        yield pa.record_batch(
            {"lead": _to_binary_array(sampled), "hash": _hash_rows(sampled)}
        )


def _plan_passes(
    texts: DataFrame, window: int, max_splitters: int, scratch_dir: str
) -> Iterator[_HashPass]:
    minimizers = texts.mapInArrow(
        partial(_sample_minimizers, window), "lead binary, hash long"
    )
    # Unique row ids let range partitioning spread a hot minimizer across tasks.
    numbered = minimizers.withColumn("number", monotonically_increasing_id())
    sample, n_sampled = materialize_and_count(numbered, lit(True), scratch_dir)
    step = min(
        _SAMPLES_PER_BUCKET,
        max(_MIN_SAMPLES_PER_BUCKET, n_sampled // get_shuffle_partitions(texts)),
    )
    n_passes = max(1, math.ceil(n_sampled / step / max_splitters))
    for pass_index in range(n_passes):
        pass_sample = sample.where(pmod("hash", n_passes) == pass_index)
        ordered = pass_sample.repartitionByRange("lead", "number").sortWithinPartitions(
            "lead"
        )
        splitters = ordered.where(
            monotonically_increasing_id() % step == step - 1
        ).toArrow()["lead"]
        yield _HashPass(
            pass_index,
            n_passes,
            np.sort(np.array(splitters.to_pylist(), f"S{minimizer_length(window)}")),
        )


def _partition_runs(
    window: int, sweep: _HashPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign one pass's runs to buckets and yield them with their text, compressed per chunk and bucket."""
    splitters = sweep.splitters
    n_equal = np.append(
        np.searchsorted(splitters, splitters, "right") - np.arange(len(splitters)), 1
    )
    prefix_masks = np.tri(2 * window + 1, 2 * window, -1, bool)
    for data, runs, starts, minimizers in _iter_run_chunks(batches, window):
        if sweep.of > 1:
            in_pass = _hash_rows(minimizers) % sweep.of == sweep.number
            runs = runs[in_pass]
            starts = starts[in_pass]
            minimizers = minimizers[in_pass]
        minimizers = minimizers.view(splitters.dtype).ravel()
        buckets = np.searchsorted(splitters, minimizers)
        hot_indices = np.flatnonzero(n_equal[buckets] > 1)
        hot_indices = hot_indices[
            splitters[buckets[hot_indices]] == minimizers[hot_indices]
        ]
        runs["shared"][hot_indices] = True
        salts = _hash_rows(
            runs[hot_indices].view(np.uint8).reshape(-1, RUN_DTYPE.itemsize)
        )
        buckets[hot_indices] += salts % n_equal[buckets[hot_indices]]
        order = np.argsort(buckets, kind="stable")
        for start, end in pairwise(run_offsets(buckets[order])):
            for indices in np.array_split(
                order[start:end], 1 + (end - start) * window // _CHUNK_BYTES
            ):
                text = gather_byte_spans(data, starts[indices], 2 * window)[
                    prefix_masks[runs["length"][indices]]
                ]
                yield pa.record_batch(
                    {
                        "bucket": buckets[indices[:1]],
                        "runs": [compress_array(runs.take(indices))],
                        "text": [compress_array(text)],
                    }
                )


def _merged(spans: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Merge each span into its predecessor if they overlap or are adjacent. Spans must be in document order."""
    doc, variant, start, end = spans.values()
    is_boundary = np.ones(len(doc) + 1, bool)
    is_boundary[1:-1] = (
        (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1]) | (start[1:] > end[:-1])
    )
    return {
        name: column[is_boundary[1:] if name == "end" else is_boundary[:-1]]
        for name, column in spans.items()
    }


def _sort_bucket(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, plus windows that need a cross-bucket check, with their bytes in ``undecided``."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    runs = np.concatenate([decompress_array(row["runs"], RUN_DTYPE) for row in rows])
    texts = RaggedArray.of_lengths(
        np.concatenate([decompress_array(row["text"], np.uint8) for row in rows]),
        runs["length"],
    )
    for repeats in find_repeats(runs, texts, window):
        start = runs["start"][repeats.runs] + repeats.offsets
        spans = {name: runs[name][repeats.runs] for name in DOCUMENT_KEY} | {
            "start": start,
            "end": start + repeats.lengths,
        }
        if repeats.undecided:
            windows = _to_binary_array(
                gather_byte_spans(
                    texts.values, texts.offsets[repeats.runs] + repeats.offsets, window
                )
            )
        else:
            spans = _merged(spans)
            windows = pa.nulls(len(spans["doc"]), pa.binary())
        yield pa.record_batch(spans | {"undecided": windows})


def _find_repeats_in_pass(sweep: _HashPass, texts: DataFrame, window: int) -> DataFrame:
    bucketed_runs = texts.mapInArrow(
        partial(_partition_runs, window, sweep), "bucket long, runs binary, text binary"
    )
    buckets = bucketed_runs.repartitionById(
        len(sweep.splitters) + 1, col("bucket").cast("int")
    )
    schema = "doc long, variant long, start long, end long, undecided binary"
    spans = checkpoint_and_release(
        buckets.mapInArrow(partial(_sort_bucket, window), schema)
    )
    # Each bucket emits a given window at most once.
    occurrence_rank = rank().over(
        Window.partitionBy("undecided").orderBy(*DOCUMENT_KEY, "start")
    )
    cross_bucket_repeats = (
        spans.where(isnotnull("undecided"))
        .withColumn("arrival", occurrence_rank)
        .where("arrival > 1")
    )
    return union_by_name(spans.where(isnull("undecided")), cross_bucket_repeats)


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``removed`` array for each document with repeats."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    deduplicated = []
    for text, spans in zip(as_bytes(texts), removed.to_pylist()):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        deduplicated.append(
            b"".join(text[start:end] for start, end in batched(boundaries, 2))
        )
    return pa.array(deduplicated, pa.binary())


def _compact_document_key(docs: DataFrame) -> dict[str, Column]:
    """Return the document key. Every run carries it, so ``variant`` is set to 0 to save space when ids are unique."""
    key = document_key()
    ids_are_unique = docs.groupBy(key["doc"]).count().where("count > 1").isEmpty()
    return key | {"variant": lit(0).cast("long")} if ids_are_unique else key


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, max_splitters: int = MAX_SPLITTERS
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then byte offset. Substrings never cross documents, may overlap, and are
    matched against the original input. Adds ``removed``, the sorted list of maximal removed byte ranges (``start``
    inclusive, ``end`` exclusive), and ``kept``, the remaining bytes. ``kept`` is binary because a range may split a
    multi-byte character. Both columns replace any with the same name.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text are one document: they get the same result and are not deduplicated against each other.
    """
    key = _compact_document_key(docs)
    texts = docs.select(*alias_columns(**key), "text")
    with temp_scratch_folder(docs.sparkSession) as scratch_dir:
        repeats = [
            _find_repeats_in_pass(hash_pass, texts, window)
            for hash_pass in _plan_passes(texts, window, max_splitters, scratch_dir)
        ]
    return (
        attach(docs, key, _merge_spans(union_by_name(*repeats)))
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept", sliced_udf(_remove_spans, pa.binary())("text", "removed"))
    )
