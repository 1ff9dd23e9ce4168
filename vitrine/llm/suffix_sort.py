"""Task-level routines for ``suffix_dedup``: splitting texts into runs of suffixes and sorting a bucket of runs.

Suffixes are compared to a fixed depth, so each is represented by a window of its leading bytes. A window's *minimizer*
is the substring, one fifth of its length, that starts at the position with the lowest hash. Equal windows have equal
minimizers at equal offsets, and adjacent windows usually share one. Consecutive windows that share a minimizer form a
*run*, which is shuffled as a single span of text: about 3.4 bytes per suffix instead of a full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vitrine.llm.batches import RaggedArray, positions_within_rows
from vitrine.llm.hashing import STEP, keep_low_bytes, sliding_uint64

# ``start``: offset in the document. ``lead``: minimizer offset in the run. ``shared``: minimizer spans several buckets.
RUN_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("lead", "i4"),
        ("shared", "?"),
    ]
)

_PIECE_BYTES = 2**16
_WINDOWS_PER_BATCH = 2**18
_DIGIT_BYTES = 7


def minimizer_length(window: int) -> int:
    return max(1, window // 5)


def gather_byte_spans(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row of ``width`` bytes for each start offset."""
    return (
        sliding_window_view(data, width)[starts]
        if len(starts)
        else np.empty((0, width), np.uint8)
    )


def _find_minimizer_positions(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's minimizer, choosing the leftmost on a hash tie."""
    width = minimizer_length(window)
    hashes = (
        keep_low_bytes(sliding_uint64(data)[: len(data) - width + 1], width) + 1
    ) * STEP
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_candidates = 1, window - width + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return minima.astype(np.uint32)


def split_into_runs(
    texts: RaggedArray,
    doc_ids: np.ndarray,
    variants: np.ndarray,
    window: int,
    stride: int = 1,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield runs covering each window once, with their offsets in ``texts.values``, one piece of text at a time.

    Set ``stride`` above 1 to sample one in every ``stride`` pieces.
    """
    text_boundaries = np.unique([texts.offsets, texts.offsets - window + 1])
    for base in range(0, len(texts.values) - window + 1, stride * _PIECE_BYTES):
        minimizer_positions = _find_minimizer_positions(
            texts.values[base : base + _PIECE_BYTES + window - 1], window
        )
        is_run_start = np.ones(len(minimizer_positions) + 1, bool)
        is_run_start[1:-1] = minimizer_positions[1:] != minimizer_positions[:-1]
        is_run_start[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, [base, base + len(minimizer_positions)]
                    )
                )
            ]
            - base
        ] = True
        offsets = np.flatnonzero(is_run_start)
        starts = base + offsets[:-1]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        runs = np.zeros(len(starts), RUN_DTYPE)
        runs["doc"], runs["variant"], runs["start"] = (
            doc_ids[rows],
            variants[rows],
            starts - texts.offsets[rows],
        )
        runs["length"], runs["lead"] = (
            np.diff(offsets) + window - 1,
            minimizer_positions[offsets[:-1]] - offsets[:-1],
        )
        in_bounds = starts + window <= texts.offsets[rows + 1]
        yield runs.compress(in_bounds), starts[in_bounds]


def _pack_sort_keys(
    text: np.ndarray, starts: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Pack each string's next bytes into an order-preserving integer whose low byte encodes where the string ends."""
    return keep_low_bytes(
        text[starts], np.minimum(remaining, _DIGIT_BYTES)
    ).byteswap() | np.minimum(remaining, 8).astype(np.uint64)


def multikey_quicksort(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return each string's rank, ordered by group and then bytes. Equal strings in a group share their lowest rank.

    ``text`` comes from ``sliding_uint64``. Each unsorted partition is split three ways on a pivot's current digit, and
    only the equal partition advances to the next digit. Partitions run in lockstep, identified by their lowest rank.
    """
    group_sizes = np.bincount(groups)
    ranks = (np.cumsum(group_sizes) - group_sizes)[groups]
    # Randomize the order because each partition uses its last string as the pivot.
    indices = np.random.default_rng(0).permutation(
        np.flatnonzero(group_sizes[groups] > 1)
    )
    partition, cursor, end = (
        ranks[indices],
        starts[indices],
        starts[indices] + lengths[indices],
    )
    digit, pivots = _pack_sort_keys(text, cursor, end - cursor), np.empty(
        len(ranks), np.uint64
    )
    sizes = np.empty(len(ranks), np.int64)

    def count_per_partition(mask: np.ndarray) -> np.ndarray:
        sizes[partition] = 0
        np.add.at(sizes, partition, mask.astype(np.int64))
        return sizes[partition]

    while len(indices):
        pivots[partition] = digit
        pivot = pivots[partition]
        smaller, equal = digit < pivot, digit == pivot
        n_smaller = count_per_partition(smaller)
        n_equal = count_per_partition(equal)
        partition = partition + ~smaller * (n_smaller + ~equal * n_equal)
        is_sorted = equal & ((n_equal == 1) | (end - cursor <= _DIGIT_BYTES))
        to_advance = np.flatnonzero(equal & ~is_sorted)
        cursor[to_advance] += _DIGIT_BYTES
        digit[to_advance] = _pack_sort_keys(
            text, cursor[to_advance], end[to_advance] - cursor[to_advance]
        )
        ranks[indices[is_sorted]] = partition[is_sorted]
        unsorted = np.flatnonzero(~is_sorted)
        indices, partition, cursor, end, digit = (
            array[unsorted] for array in (indices, partition, cursor, end, digit)
        )
    return ranks


def _classify_occurrences(
    ranks: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given strings in corpus order, return masks of first occurrences and of their duplicates from other origins."""
    indices = np.arange(len(ranks))
    first_indices = np.full(len(ranks), len(ranks))
    np.minimum.at(first_indices, ranks, indices)
    return first_indices[ranks] == indices, origins[first_indices[ranks]] != origins


@dataclass(frozen=True)
class RepeatSpans:
    """Byte spans within runs, given by run index, offset and length.

    Spans are confirmed duplicates unless ``undecided`` is set. In that case each is the first occurrence in this bucket
    of a single window whose minimizer also spans other buckets.
    """

    runs: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    undecided: bool = False


def find_repeats(
    runs: np.ndarray, texts: RaggedArray, window: int
) -> Iterator[RepeatSpans]:
    """Sort a bucket and yield the windows that duplicate an earlier one. ``texts`` has one row per run.

    Sorts by minimizer, then by whole run, and finally by window. Each stage refines only the remaining ties.
    """
    text = sliding_uint64(texts.values)
    starts = texts.offsets[:-1]
    lengths = runs["length"]
    minimizer_offsets = runs["lead"]
    minimizer_ranks = multikey_quicksort(
        text,
        starts + minimizer_offsets,
        np.full(len(runs), minimizer_length(window)),
        np.zeros(len(runs), int),
    )

    def filter_candidates(indices: np.ndarray) -> np.ndarray:
        return indices[
            (np.bincount(minimizer_ranks[indices])[minimizer_ranks[indices]] > 1)
            | runs["shared"][indices]
        ]

    candidates = filter_candidates(np.arange(len(runs)))
    candidates = candidates[
        np.lexsort([runs[field][candidates] for field in ("start", "variant", "doc")])
    ]
    # Runs from duplicate rows have their minimizers at the same position in the same document, so they share an origin.
    locations = np.stack(
        [runs["doc"], runs["variant"], runs["start"] + minimizer_offsets]
    )[:, candidates]
    origins = np.zeros(len(runs), int)
    origins[candidates[1:]] = np.cumsum(
        (locations[:, 1:] != locations[:, :-1]).any(axis=0)
    )
    ranks = multikey_quicksort(
        text, starts[candidates], lengths[candidates], minimizer_ranks[candidates]
    )
    is_first, is_repeat = _classify_occurrences(ranks, origins[candidates])
    yield RepeatSpans(
        candidates[is_repeat],
        np.zeros(is_repeat.sum(), int),
        lengths[candidates[is_repeat]],
    )

    candidates = filter_candidates(candidates[is_first])
    groups = np.unique(minimizer_ranks[candidates], return_inverse=True)[1]
    n_windows = lengths[candidates] - window + 1
    # Equal windows have the same minimizer offset, so they fall in the same batch.
    n_batches = min(window, -(-int(n_windows.sum()) // _WINDOWS_PER_BATCH))
    for batch_index in range(n_batches):
        first_offsets = (minimizer_offsets[candidates] - batch_index) % n_batches
        counts = (n_windows - first_offsets + n_batches - 1) // n_batches
        run_ids = np.repeat(candidates, counts)
        offsets = np.repeat(first_offsets, counts) + n_batches * positions_within_rows(
            counts
        )
        widths = np.full(len(run_ids), window)
        window_groups = (
            np.repeat(groups, counts) * window + minimizer_offsets[run_ids] - offsets
        )
        ranks = multikey_quicksort(
            text, starts[run_ids] + offsets, widths, window_groups
        )
        is_first, is_repeat = _classify_occurrences(ranks, origins[run_ids])
        yield RepeatSpans(run_ids[is_repeat], offsets[is_repeat], widths[is_repeat])
        undecided = is_first & runs["shared"][run_ids]
        yield RepeatSpans(
            run_ids[undecided], offsets[undecided], widths[undecided], undecided=True
        )
