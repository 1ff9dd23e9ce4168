"""Utilities for processing a task's Arrow batches in size-bounded slices, as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Maximum bytes of text passed to a function per call, unless a single text is larger.
SLICE_BYTES = 2**20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    """Return each text or list length plus a fixed overhead, so that empty rows also count toward the slice limit."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy().astype(np.int64) + 32


def rebatch(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``limit`` bytes of ``text`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = _estimate_row_sizes(batch["text"])
        for rows in slice_by_size(sizes, limit // 8):
            buffer.append(batch[rows])
            buffered_bytes += sizes[rows].sum()
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices bounded by the size of the first argument."""

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in slice_by_size(_estimate_row_sizes(columns[0]), SLICE_BYTES):
                yield func(*(column[rows] for column in columns))

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: pa.StructType
) -> DataFrame:
    """Add the struct fields that ``func`` computes from ``text`` as columns, replacing any with the same name."""
    fields = sliced_udf(func, return_type)("text")
    return docs.withColumns({name: fields[name] for name in return_type.names})


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged array from the UTF-8 bytes of each text, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self)).repeat(self.lengths())

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row, given the row lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array for a shuffle, splitting it into byte planes so that small values compress well."""
    return zstandard.compress(
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def decompress_array(compressed: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
