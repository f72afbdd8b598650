"""Ragged arrays: variable-length sequences in one flat NumPy array, used by tasks for texts, words and token ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build a ragged array by splitting ``values`` into consecutive sequences of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged byte array from an Arrow string or binary array; nulls become empty sequences."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow list array; nulls become empty sequences."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at the given indices, in that order."""
        sizes = self.sizes[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each sequence; empty sequences sum to zero."""
        non_empty = np.flatnonzero(self.sizes)
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=dtype
        )
        return totals

    def chunks(self, limit: int) -> Iterator[RaggedArray]:
        """Yield chunks of whole sequences with at most ``limit`` values; an oversized sequence gets its own chunk."""
        for rows in bounded_slices(self.sizes, limit):
            bounds = self.offsets[rows.start : rows.stop + 1]
            yield RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each sequence."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``; an oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
