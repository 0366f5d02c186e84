"""NumPy helpers for processing rows within a task: ragged arrays, hash mixing and varints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio; an odd hash multiplier that disperses consecutive integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([array.values for array in arrays])
        return cls.of(values, np.concatenate([array.sizes for array in arrays]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one element per value, by row. Empty rows sum to 0."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), weights.dtype)
        sums[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return sums


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.unique(values, return_inverse=True)` using about half the memory."""
    sort_indices = np.argsort(values)
    sorted_values = values.take(sort_indices)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    inverse = np.empty(len(values), np.int32)
    inverse[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_values.compress(is_first), inverse


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def to_binary(rows: RaggedArray) -> pa.Array:
    """Serialize each row's raw bytes as one Arrow binary value."""
    offsets = pa.py_buffer(rows.offsets.astype(np.int64) * rows.values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(rows.values))]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(
        RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> RaggedArray:
    """Deserialize a binary or string column into rows of `dtype`. Nulls are not supported."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def to_varints(rows: RaggedArray) -> pa.Array:
    """Encode each row of non-negative integers as one binary value of varints (7 bits per byte)."""
    values = rows.values.astype(np.min_scalar_type(rows.values.max(initial=0)))
    byte_widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << bits
    byte_offsets = sizes_to_offsets(byte_widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_continuation = values > 0x7F
        encoded[positions] = values.astype(np.uint8) | (
            has_continuation.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_continuation)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return to_binary(RaggedArray(encoded, byte_offsets[rows.offsets]))


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column written by `to_varints` into a flat array, preserving order."""
    encoded = from_binary(column).values
    positions = np.flatnonzero(encoded < 0x80)
    values = encoded[positions].astype(np.int64)
    # Decode each varint backwards from its terminal byte. For the first varint, index -1 wraps to
    # the end of the buffer, which is also a terminal byte, so no bounds check is needed.
    pending = np.flatnonzero(encoded[positions - 1] >= 0x80)
    while len(pending):
        positions[pending] -= 1
        values[pending] = (values[pending] << 7) | (encoded[positions[pending]] & 0x7F)
        pending = pending[encoded[positions[pending] - 1] >= 0x80]
    return values
