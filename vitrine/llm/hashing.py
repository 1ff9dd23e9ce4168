"""Vectorized 64-bit hashing of words, n-grams and other text spans, one batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from vitrine.llm.batches import RaggedArray, positions_within_rows

WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end offset, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def keep_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each 64-bit value to its lowest ``n_bytes`` bytes."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    n_chunks = lengths // 8 + 1
    chunk_offsets = 8 * positions_within_rows(n_chunks)
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = keep_low_bytes(
        sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets],
        remaining_bytes,
    )
    return np.add.reduceat(
        mix64(chunks + remaining_bytes.astype(np.uint64) * STEP),
        np.cumsum(n_chunks) - n_chunks,
    )


def byte_classes(separators: bytes, second_class: bytes = b"") -> bytes:
    """Build a lookup table for ``hash_tokens``: 0 for ``separators``, 2 for ``second_class`` and 1 for other bytes."""
    return bytes(
        0 if byte in separators else 2 if byte in second_class else 1
        for byte in range(256)
    )


WORD_BYTE_CLASSES = byte_classes(WHITE_SPACE)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def token_spans(
    texts: RaggedArray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start offsets and lengths. A token is a maximal run of bytes of one nonzero class within a text."""
    classes = translate(texts.values, class_table)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]] > 0)
    return boundaries[token_runs], boundaries[token_runs + 1] - boundaries[token_runs]


def hash_tokens(
    texts: RaggedArray, class_table: bytes = WORD_BYTE_CLASSES
) -> RaggedArray:
    """Tokenize each text and return its token hashes."""
    starts, lengths = token_spans(texts, class_table)
    return RaggedArray(
        hash_spans(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )


def hash_ngrams(
    words: RaggedArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-word indices and hashes of the n-grams within each text, for n from 1 to ``order``."""
    positions = positions_within_rows(words.lengths())
    hashes = words.values
    for n in range(1, order + 1):
        if n > 1:
            hashes = mix64(np.roll(hashes, 1) * STEP + words.values)
        ends = np.flatnonzero(positions >= n - 1)
        yield ends, hashes[ends]


def salt_hashes_by_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index, so that equal hashes match only within the same row."""
    return hashes + row_indices.astype(np.uint64) * STEP


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
