"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus an offsets array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit integers."""
    bits = values.astype(np.uint64)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine the inputs element-wise into an order-sensitive hash."""
    for other in others:
        first = mix64(first) + other
    return mix64(first)


class KarpRabin:
    """Karp-Rabin rolling hash that hashes any slice of the most recently read sequence in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def read(self, symbols: np.ndarray) -> KarpRabin:
        size = len(symbols) + 1
        if size > len(self._powers):
            self._powers = np.cumprod(np.full(size + size // 8, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size + size // 8, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        self._sums = np.zeros(size, np.uint64)
        np.multiply(
            symbols,
            self._powers[: size - 1],
            out=self._sums[1:],
            dtype=np.uint64,
            casting="unsafe",
        )
        np.cumsum(self._sums, out=self._sums)
        return self

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` symbols, indexed by start position."""
        count = max(len(self._sums) - width, 0)
        return self.between(slice(0, count), slice(width, width + count))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split into consecutive slices whose total size, excluding each slice's last item, is below `target_size`."""
    boundaries = [
        *find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow list array, which must not contain nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    ), list_array.flatten().to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_list_array(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    offsets, values = from_list_array(list_array)
    return [
        values[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    ]
