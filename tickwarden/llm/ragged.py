"""Ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the first offset is zero."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        return cls(values, offsets)

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype) -> Self:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls.of_lengths(np.fromiter(chain.from_iterable(lists), dtype), lengths)

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Return a zero-copy byte view of an Arrow string or binary array that has no nulls."""
        large_binary = strings.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def concat(cls, arrays: Sequence[Self]) -> Self:
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets.take(row_indices)
        value_indices = ragged_ranges(
            starts, self.offsets[1:].take(row_indices) - starts
        )
        return type(self)(self.values.take(value_indices.values), value_indices.offsets)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_binary.cast(pa.binary())


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    offsets = RaggedArray.of_lengths(starts, lengths).offsets
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return RaggedArray(values, offsets)
