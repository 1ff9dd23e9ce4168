"""Document quality filtering by similarity to a trusted reference set.

Token unigrams and bigrams are hashed into a fixed number of buckets and counted map-side to fit two multinomial
distributions, one over the trusted documents and one over the full corpus. A final pass scores each document by the
mean log-likelihood ratio of its features and compares the score with a fixed threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitrine.llm.batches import SLICE_BYTES, RaggedArray, rebatch, with_text_columns
from vitrine.llm.hashing import (
    WHITE_SPACE,
    WORD_BYTE_CLASSES,
    byte_classes,
    hash_spans,
    hash_ngrams,
    count_occurrences,
    token_spans,
    hash_tokens,
    translate,
    salt_hashes_by_row,
)
from vitrine.operators.key_filter import build_bloom_filter
from vitrine.operators.skew import broadcast_if_small
from vitrine.sources.scratch import materialize, temp_scratch_folder

# Number of model parameters, independent of corpus size.
N_BUCKETS = 2**16

# In nats per feature. Text similar to the trusted set scores about 0 or above; this allows a likelihood a third lower.
THRESHOLD = -0.4

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Punctuation runs are separate tokens, so they share a count regardless of the adjacent word.
_TOKEN_BYTE_CLASSES = byte_classes(WHITE_SPACE, string.punctuation.encode())
_LINE_BYTE_CLASSES = byte_classes(b"\n")
_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_SPACES_AND_CONTINUATIONS = bytes(
    byte in WHITE_SPACE or 0x80 <= byte < 0xC0 for byte in range(256)
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {"log_ratio": pa.float64()}
)


def _extract_hashed_features(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = hash_tokens(texts, _TOKEN_BYTE_CLASSES)
    ends, hashes = map(np.concatenate, zip(*hash_ngrams(tokens, 2)))
    return tokens.rows()[ends], (hashes % N_BUCKETS).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_BUCKETS, np.int64)
    for batch in rebatch(batches, SLICE_BYTES):
        _, buckets = _extract_hashed_features(RaggedArray.of_texts(batch["text"]))
        counts += np.bincount(buckets, minlength=N_BUCKETS)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _compute_bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count the features in each hash bucket across all documents."""
    partial_counts = docs.select("text").mapInArrow(
        _count_features, "bucket long, n long"
    )
    buckets, counts = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), N_BUCKETS)


def _filter_trusted_documents(
    docs: DataFrame, trusted: DataFrame, scratch_dir: str
) -> DataFrame:
    """Semi-join on the trusted ids. If they are too large to broadcast, a Bloom filter prunes rows before the shuffle."""
    trusted_ids = materialize(
        trusted.select(col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct(),
        scratch_dir,
    )
    candidates = build_bloom_filter(trusted_ids, "doc_id")(
        docs.select("doc_id", "text")
    )
    return candidates.join(broadcast_if_small(trusted_ids), "doc_id", "semi")


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Return each bucket's log ratio of relative frequencies: documents with a ``doc_id`` in ``trusted`` versus all.

    Both multinomials are smoothed towards uniform with the same weight, equal to one trusted feature per bucket, so
    rare features have little influence. Without any trusted text, all log ratios are 0. Null ids are never trusted.
    """
    with temp_scratch_folder(docs.sparkSession) as scratch_dir:
        corpus_counts = _compute_bucket_counts(docs)
        trusted_counts = _compute_bucket_counts(
            _filter_trusted_documents(docs, trusted, scratch_dir)
        )
    return np.log1p(trusted_counts) - np.log1p(
        corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )


def _count_duplicate_lines(texts: RaggedArray, word_starts: np.ndarray) -> np.ndarray:
    starts, lengths = token_spans(texts, _LINE_BYTE_CLASSES)
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, starts + lengths
    )
    starts = starts[has_word]
    lengths = lengths[has_word]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    _, first_indices = np.unique(
        salt_hashes_by_row(hash_spans(texts.values, starts, lengths), rows),
        return_index=True,
    )
    return np.bincount(np.delete(rows, first_indices), minlength=len(texts))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    *_, (ends, trigram_hashes) = hash_ngrams(words, 3)
    repeated_ends = ends[
        count_occurrences(salt_hashes_by_row(trigram_hashes, words.rows()[ends])) > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    is_repeated[repeated_ends[:, None] - np.arange(3)] = True
    return words.count(is_repeated)


def _compute_metrics(log_ratios: np.ndarray, column: pa.Array) -> pa.Array:
    texts = RaggedArray.of_texts(column)
    starts, lengths = token_spans(texts, WORD_BYTE_CLASSES)
    words = RaggedArray(
        hash_spans(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )
    rows, buckets = _extract_hashed_features(texts)
    metrics = [
        words.lengths(),
        texts.lengths()
        - texts.count(translate(texts.values, _SPACES_AND_CONTINUATIONS).view(bool)),
        texts.count(translate(texts.values, _SYMBOLS).view(bool)),
        _count_duplicate_lines(texts, starts),
        _count_repeated_words(words),
        np.bincount(rows, log_ratios[buckets], len(texts))
        / np.maximum(np.bincount(rows, minlength=len(texts)), 1),
    ]
    return pa.StructArray.from_arrays(metrics, type=_METRICS_TYPE)


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality metrics and filter flags for each full ``text``, using a model from ``fit_log_ratios``.

    Words are split on ASCII whitespace. These columns are added, replacing any with the same name:

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and characters in ``#*$%&|<>``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    * ``log_ratio``: the mean log-likelihood ratio of the text's features;
    * ``base_failed``: true if the text has fewer than 50 words or more than half of them are repeated;
    * ``kept``: true if ``base_failed`` is false and ``log_ratio`` is at least ``threshold``.

    Null or blank text scores 0 on every metric and fails. Given the model, each row is scored independently.
    """
    metrics_df = with_text_columns(
        docs, partial(_compute_metrics, log_ratios), _METRICS_TYPE
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )
