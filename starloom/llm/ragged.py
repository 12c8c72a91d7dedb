"""Ragged numeric arrays backed by a flat buffer, with conversion to and from Spark binary values."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Split items into consecutive slices, each totalling less than ``target_size`` excluding its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lengths)])
    ]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences covering all of ``values``. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_blobs(
        cls, blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
    ) -> RaggedArray:
        """Deserialize the binary values produced by ``to_blobs``."""
        blobs = blobs.cast(pa.large_binary())
        blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            blobs.offset : blobs.offset + len(blobs) + 1
        ]
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_blobs(self) -> pa.Array:
        """Serialize each sequence as one binary value, which is much cheaper for Spark to transfer than an array."""
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the parent sequence index for the given ``positions`` in ``values`` (all positions by default)."""
        if positions is None:
            return np.repeat(np.arange(len(self)), self.lengths)
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given ``values``."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def ended_by(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to every sequence."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def expanded(self, lookup: RaggedArray) -> RaggedArray:
        """Return a copy with each value ``v`` replaced by the sequence ``lookup[v]``."""
        gathered = RaggedArray.from_lists(lookup.to_lists().take(self.values))
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Sum each sequence in 64-bit precision, independently of the other sequences."""
        totals = np.zeros(len(self), np.result_type(self.values.dtype, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals
