"""Executor-side MinHash LSH banding and exact Jaccard similarity for ``line_dedup``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from vitrine.llm.batches import RaggedArray, slice_by_size
from vitrine.llm.hashing import STEP, mix64

CHARS_PER_BATCH = 2**16

_CELLS_PER_BATCH = 2**22


def _permutation_factors(n_permutations: int) -> np.ndarray:
    """Return the modular ratios between successive odd multipliers, so each permutation can be applied in place."""
    multipliers = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * STEP) | 1
    ).tolist()
    return np.array(
        [b * pow(a, -1, 2**32) % 2**32 for a, b in pairwise([1, *multipliers])],
        np.uint32,
    )


@dataclass(frozen=True)
class MinHashSimilarity:
    """Near-duplicate line detection using MinHash LSH and exact Jaccard similarity.

    Two lines are similar if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``threshold``. They become a candidate pair if they match in any of ``n_bands`` bands of ``band_size`` MinHash
    values. With the defaults, that probability is 99.8% at the threshold and 99.9999% at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 16
    band_size: int = 5

    def shingles(self, lines: Sequence[str]) -> RaggedArray:
        """Return each line's 64-bit shingle hashes, including duplicates. Short lines are padded to one shingle."""
        width = self.shingle_chars
        padded = [line.ljust(width, "\n") for line in lines]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        hashes = chars[: len(chars) - width + 1].copy()
        for offset in range(1, width):
            hashes *= STEP
            hashes += chars[offset : offset + len(hashes)]
        within_line = np.ones(len(hashes), bool)
        within_line[np.cumsum(lengths)[:-1, None] - np.arange(1, width)] = False
        return RaggedArray.of_lengths(mix64(hashes[within_line]), lengths - width + 1)

    def bands(self, lines: Sequence[str]) -> np.ndarray:
        """Hash each band of each line's MinHash signature, seeding with the band index to keep bands distinct."""
        n_permutations = self.n_bands * self.band_size
        factors = _permutation_factors(n_permutations)
        signatures = np.empty((n_permutations, len(lines)), np.uint32)
        for rows in slice_by_size(
            np.fromiter(map(len, lines), np.int64, len(lines)), CHARS_PER_BATCH
        ):
            shingles = self.shingles(lines[rows])
            values = shingles.values.astype(np.uint32)
            starts = shingles.offsets[:-1]
            for min_hashes, factor in zip(signatures[:, rows], factors):
                values *= factor
                np.minimum.reduceat(values, starts, out=min_hashes)
        band_hashes = np.arange(self.n_bands, dtype=np.uint64)[:, None]
        for min_hashes in signatures.reshape(self.band_size, self.n_bands, -1):
            band_hashes = mix64(band_hashes * STEP + min_hashes)
        return band_hashes.T.view(np.int64)

    def similar_pairs(self, shingles: RaggedArray) -> np.ndarray:
        """Return row index pairs whose exact Jaccard similarity meets the threshold. The row count must be bounded."""
        intersection_sizes = _count_shared_shingles(shingles)
        set_sizes = intersection_sizes.diagonal()
        return np.argwhere(
            intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)
            >= self.threshold
        )


def _count_shared_shingles(shingles: RaggedArray) -> np.ndarray:
    """Count the distinct shingles shared by each pair of rows by multiplying the incidence matrix by its transpose."""
    n_rows = len(shingles)
    row_bits = n_rows.bit_length()
    # Replace the hash's low bits with the row index so that a single sort groups the rows by shingle.
    cells = np.sort(
        shingles.values.view(np.int64) >> row_bits << row_bits | shingles.rows()
    )
    rows = cells & (2**row_bits - 1)
    hashes = cells >> row_bits
    columns = np.zeros(len(cells), np.int64)
    np.cumsum(hashes[1:] != hashes[:-1], out=columns[1:])
    n_columns = columns[-1] + 1
    block_width = min(n_columns, _CELLS_PER_BATCH // n_rows)
    intersection_sizes = np.zeros((n_rows, n_rows))
    for start, end in pairwise(
        columns.searchsorted(np.arange(0, n_columns + block_width, block_width))
    ):
        incidence = np.zeros((n_rows, block_width), np.float32)
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
