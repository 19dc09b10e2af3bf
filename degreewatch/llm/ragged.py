"""Ragged arrays: variable-length rows in one flat array, for vectorized NumPy batch operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, array: pa.Array) -> Self:
        """Build a zero-copy view of an Arrow binary array, with one row of bytes per value."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array) -> Self:
        """Build a ragged array from numeric Arrow lists. Null lists become empty rows."""
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().fill_null(0)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(per_row, self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by ``mask``, preserving the number of rows."""
        return self.of_lengths(self.values[mask], self.count(mask))

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return self.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def window_starts(self, width: int) -> Self:
        """Return the start positions in ``values`` of each row's sliding windows of ``width``."""
        counts = np.maximum(self.lengths - width + 1, 0)
        return self.of_lengths(ranges(self.offsets[:-1], counts), counts)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def split_into_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into blocks by size. A block may exceed ``limit`` by less than its last row."""
    block_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
