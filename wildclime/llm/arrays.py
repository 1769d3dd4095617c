"""Ragged NumPy arrays and hashing utilities for executor-side code."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View an Arrow string or binary array as rows of ``dtype``. Nulls are not supported."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, dtype), lengths_to_offsets([]))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.ListArray) -> "Ragged":
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(array.value_lengths().to_numpy()),
        )

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy slices of ``values``, which may overlap, into rows."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.cut(self.values, self.offsets[rows], self.lengths[rows])

    def joined(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``offsets`` into a single row."""
        return Ragged(self.values, self.offsets[offsets])

    def sums(self) -> np.ndarray:
        return np.bincount(self.rows, self.values, len(self))

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int = 1 << 18) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` to bound memory regardless of Spark's batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64s with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class SpanHasher:
    """Compute 64-bit polynomial hashes of arbitrary array spans, using two prefix sums per span."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) <= len(values):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(values) * 5 // 4 + 1, base, np.uint64))
                for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64))
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
