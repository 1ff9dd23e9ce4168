"""Score documents with a Stupid Backoff language model (Brants et al., 2007) by joining n-gram tables.

    ngrams  = documents exploded into n-grams and counted per block
    counts  = ngrams grouped by hash and summed (the model)
    matches = ngrams joined to counts on the hash
    scores  = blocks joined to their matches, scored per word with backoff, summed per document

No table is pruned, broadcast or collected. Documents are shuffled in blocks of a few megabytes, and each row of the
n-gram tables stores all n-grams of one order and hash range as compressed columns, which costs about four shuffle bytes
per n-gram. Counts are pre-aggregated per block, so frequent n-grams do not skew any hash range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, try_divide

from vitrine.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    slice_by_size,
    compress_array,
    rebatch,
    run_offsets,
    decompress_array,
)
from vitrine.llm.hashing import (
    WORD_BYTE_CLASSES,
    hash_ngrams,
    count_occurrences,
    token_spans,
    hash_tokens,
    salt_hashes_by_row,
)
from vitrine.llm.tables import get_shuffle_partitions
from vitrine.operators.frames import sum_or_zero
from vitrine.sources.scratch import materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 2**23

_WORDS_PER_SHARD = 1_500_000

# Extra key bits beyond those needed to index every word in the corpus; the total is clamped to 48-63 bits. For up to
# 2**43 words, at most one n-gram in a million shares its count with another due to a hash collision.
_SPARE_BITS = 20

_PARTITION_COLUMNS = ("n", "shard")
_COUNTS_SCHEMA = "n long, shard long, keys binary, counts binary"
_MATCHES_SCHEMA = "block long, n long, shard long, counts binary"


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning for a corpus of ``n_words``: keys of ``key_bits`` bits, in ``n_shards`` ranges per order."""

    order: int
    n_words: int
    n_shards: int

    @property
    def key_bits(self) -> int:
        return min(63, max(48, self.n_words.bit_length() + _SPARE_BITS))

    def keys(self, words: RaggedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each order ``n`` with the last-word indices and the keys of its n-grams."""
        for n, (ends, hashes) in enumerate(hash_ngrams(words, self.order), 1):
            yield n, ends, hashes >> (64 - self.key_bits)

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return (keys // (2**self.key_bits // self.n_shards + 1)).astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """N-gram count tables, with one row per order ``n`` and ``shard`` holding sorted ``keys`` and their ``counts``."""

    counts: DataFrame
    layout: ShardLayout


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, block_bytes):
        texts = RaggedArray.of_texts(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [compress_array(texts.lengths())],
                "text": [compress_array(texts.values)],
                "n_words": [len(token_spans(texts, WORD_BYTE_CLASSES)[0])],
            }
        )


def _build_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack documents into blocks with unique ids, materialized so that they stay the same across task retries."""
    schema = "doc_ids array<long>, lengths binary, text binary, n_words long"
    packed = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pack_blocks, block_bytes), schema
    )
    return materialize(packed.withColumn("block", monotonically_increasing_id()))


def _tokenize_block(block: dict) -> RaggedArray:
    texts = RaggedArray.of_lengths(
        decompress_array(block["text"], np.uint8),
        decompress_array(block["lengths"], np.int64),
    )
    parts = [
        hash_tokens(texts[rows]) for rows in slice_by_size(texts.lengths(), SLICE_BYTES)
    ]
    return RaggedArray.of_lengths(
        np.concatenate([p.values for p in parts]),
        np.concatenate([p.lengths() for p in parts]),
    )


def _pack_keys(sorted_keys: np.ndarray) -> bytes:
    return compress_array(np.diff(sorted_keys, prepend=np.uint64(0)))


def _unpack_keys(table: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(decompress_array(keys, np.uint64))
        for keys in table["keys"].to_pylist()
    ]


def _unpack_counts(table: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *(
                decompress_array(counts, np.int64)
                for counts in table["counts"].to_pylist()
            ),
        ]
    )


def _explode_ngrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        for n, _, all_keys in layout.keys(_tokenize_block(block)):
            keys, counts = np.unique(all_keys, return_counts=True)
            shards = layout.shards(keys)
            rows = [
                (
                    block["block"],
                    n,
                    shards[start],
                    _pack_keys(keys[start:stop]),
                    compress_array(counts[start:stop]),
                )
                for start, stop in pairwise(run_offsets(shards))
            ]
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))),
                    ["block", "n", "shard", "keys", "counts"],
                )


def _group_ngrams_by_shard(blocks: DataFrame, layout: ShardLayout) -> GroupedData:
    """Explode blocks into n-grams and group them by the partition columns of the count tables."""
    return blocks.mapInArrow(
        partial(_explode_ngrams, layout), f"block long, {_COUNTS_SCHEMA}"
    ).groupBy(*_PARTITION_COLUMNS)


def _sum_counts(shard: pa.Table) -> pa.Table:
    keys = np.concatenate(_unpack_keys(shard))
    sort_indices = np.argsort(keys, kind="stable")
    group_starts = run_offsets(keys[sort_indices])[:-1]
    totals = np.add.reduceat(_unpack_counts(shard)[sort_indices], group_starts)
    columns = {
        "keys": [_pack_keys(keys[sort_indices[group_starts]])],
        "counts": [compress_array(totals)],
    }
    return pa.table({name: shard[name][:1] for name in _PARTITION_COLUMNS} | columns)


def _look_up_counts(wanted: pa.Table, known: pa.Table) -> pa.Table:
    """Left merge join the keys in ``wanted`` to the counts in ``known`` within one shard. Unmatched keys get 0."""
    keys = np.concatenate([*_unpack_keys(known), [np.uint64(2**64 - 1)]])
    counts = np.append(_unpack_counts(known), 0)
    matched_counts = []
    for lookup_keys in _unpack_keys(wanted):
        indices = np.searchsorted(keys, lookup_keys)
        matched_counts.append(
            compress_array(counts[indices] * (keys[indices] == lookup_keys))
        )
    return wanted.select(["block", *_PARTITION_COLUMNS]).append_column(
        "counts", pa.array(matched_counts, pa.binary())
    )


def _count_and_look_up(shard: pa.Table) -> pa.Table:
    """Join a shard to its own summed counts. The grouping key is also the join key, so one shuffle is enough."""
    return _look_up_counts(shard, _sum_counts(shard))


def _log_scores(
    words: RaggedArray, matches: pa.Table, layout: ShardLayout, leave_out: bool
) -> np.ndarray:
    """Return the sum of the log10 word scores for each document."""
    doc_indices = words.rows()
    for n, ends, keys in layout.keys(words):
        key_counts = _unpack_counts(
            matches.filter(pc.equal(matches["n"], n)).sort_by("shard")
        )
        ngram_counts = key_counts[np.unique(keys, return_inverse=True)[1]]
        if leave_out:
            ngram_counts -= count_occurrences(
                salt_hashes_by_row(keys, doc_indices[ends])
            )
        if n == 1:
            scores = (ngram_counts + 1) / (
                layout.n_words - leave_out * words.lengths()[doc_indices] + 1
            )
            lower_order_counts = ngram_counts
        else:
            context_counts = np.maximum(
                lower_order_counts[ends - 1], np.maximum(ngram_counts, 1)
            )
            scores[ends] = np.where(
                ngram_counts > 0, ngram_counts / context_counts, BACKOFF * scores[ends]
            )
            lower_order_counts[ends] = ngram_counts
    return np.bincount(doc_indices, np.log10(scores), len(words)).astype(float)


def _score_blocks(
    blocks: DataFrame, matches: DataFrame, layout: ShardLayout, leave_out: bool
) -> DataFrame:
    def score_block(block: pa.Table, matches: pa.Table) -> pa.Table:
        words = _tokenize_block(block.to_pylist()[0])
        totals = {
            "n_words": words.lengths(),
            "log10_score": _log_scores(words, matches, layout, leave_out),
        }
        return pa.table({"doc_id": block["doc_ids"][0].values} | totals)

    by_block = blocks.groupBy("block").cogroup(matches.groupBy("block"))
    scored = by_block.applyInArrow(
        score_block, "doc_id long, n_words long, log10_score double"
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _choose_layout(blocks: DataFrame, order: int) -> ShardLayout:
    n_words = blocks.agg(sum_or_zero("n_words")).first()[0]
    return ShardLayout(
        order,
        n_words,
        max(get_shuffle_partitions(blocks), math.ceil(n_words / _WORDS_PER_SHARD)),
    )


def train(
    docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> NgramModel:
    """Count all n-grams of up to ``order`` words in the ``text`` column and materialize the count tables."""
    blocks = _build_blocks(docs, block_bytes)
    layout = _choose_layout(blocks, order)
    return NgramModel(
        materialize(
            _group_ngrams_by_shard(blocks, layout).applyInArrow(
                _sum_counts, _COUNTS_SCHEMA
            )
        ),
        layout,
    )


def score(
    docs: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` (summed over words) and ``perplexity`` for each input row.

    Words are split on ASCII whitespace and are case-sensitive. A word's score is the count of the longest known n-gram
    ending in it divided by the count of that n-gram's context, times 0.4 for each backoff from a longer, unseen n-gram.
    The unigram score is (count + 1) / (words in the corpus + 1). N-grams never cross document boundaries.

    Null or blank text has no words, a ``log10_score`` of 0 and a null perplexity. Ids may be null or duplicated, and
    other columns are ignored.
    """
    blocks = _build_blocks(docs, block_bytes)
    by_shard = _group_ngrams_by_shard(blocks, model.layout).cogroup(
        model.counts.groupBy(*_PARTITION_COLUMNS)
    )
    return _score_blocks(
        blocks,
        by_shard.applyInArrow(_look_up_counts, _MATCHES_SCHEMA),
        model.layout,
        leave_out=False,
    )


def score_leave_one_out(
    docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like ``score``, but score each row against all other rows to avoid leakage. Duplicates of the row still count."""
    blocks = _build_blocks(docs, block_bytes)
    layout = _choose_layout(blocks, order)
    return _score_blocks(
        blocks,
        _group_ngrams_by_shard(blocks, layout).applyInArrow(
            _count_and_look_up, _MATCHES_SCHEMA
        ),
        layout,
        leave_out=True,
    )
