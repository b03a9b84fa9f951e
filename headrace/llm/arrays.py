"""NumPy helpers for hashing, run detection and ragged arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def hash64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Compute a 64-bit hash of each integer. Different seeds produce uncorrelated hashes."""
    hashes = values.astype(np.uint64)
    hashes += (np.array(seed, ndmin=1).astype(np.uint64) + 1) * np.uint64(GOLDEN)
    hashes ^= hashes >> 30
    hashes *= np.uint64(FIRST_MULTIPLIER)
    hashes ^= hashes >> 27
    hashes *= np.uint64(SECOND_MULTIPLIER)
    hashes ^= hashes >> 31
    return hashes


class RangeHasher:
    """Constant-time polynomial hash of any range in a sequence of hashes, independent of the range's position."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = sizes_to_offsets(
            hashes * np.full(len(hashes), GOLDEN, np.uint64).cumprod(), np.uint64
        )
        self._inverses = np.full(
            len(hashes) + 1, pow(GOLDEN, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class RaggedArray(NamedTuple):
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list array. Null lists become empty rows."""
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(list_sizes(list_array)),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Return each row's raw bytes as one binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(self.values.view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def sort_rows(self) -> None:
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            self.values[start:end].sort()


def list_sizes(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow list array, or 0 for null lists."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for millions of values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of values that appear more than once."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any ``[start, end)`` range."""
    return (
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    ).cumsum()[:-1] > 0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
