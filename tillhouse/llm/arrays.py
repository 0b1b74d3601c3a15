"""NumPy utilities for vectorized processing of text batches within a Spark task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# 2^64 divided by the golden ratio. Multiplying by it mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat array: sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array) -> Self:
        """Build byte sequences from an Arrow binary column, treating nulls as empty."""
        column = column.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def totals(self, weights: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each sequence."""
        is_nonempty = self.lengths > 0
        totals = np.zeros(len(self), dtype)
        totals[is_nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Self:
        return self.of_lengths(self.values[mask], self.totals(mask))

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at the given indices."""
        return self.of_binary(self.to_binary().take(indices)).view(self.values.dtype)

    def view(self, dtype: np.dtype) -> Self:
        """Reinterpret byte sequences as sequences of ``dtype``."""
        return type(self)(self.values.view(dtype), self.offsets // dtype.itemsize)

    def part(self, start: int, end: int) -> Self:
        offsets = self.offsets[start : end + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def batches(self, max_values: int, max_sequences: int) -> Iterator[Self]:
        """Yield consecutive batches within both limits. An oversized sequence gets its own batch."""
        start = 0
        while start < len(self):
            max_end = int(self.owner_of(self.offsets[start] + max_values))
            end = min(max(max_end, start + 1), start + max_sequences)
            yield self.part(start, end)
            start = end

    def runs(self, mask: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the starts, grouped by sequence, and exclusive ends of the True runs in ``mask``."""
        is_boundary = np.zeros(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(mask & is_boundary[:-1])
        ends = np.flatnonzero(mask & is_boundary[1:]) + 1
        return type(self)(starts, np.searchsorted(starts, self.offsets)), ends

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each sequence's raw bytes."""
        buffers = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concat_ranges(starts, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def combined_hash(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of the integer columns. The high bits are the best mixed."""
    columns = iter(columns)
    hashes = (next(columns).astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER
    for column in columns:
        hashes ^= hashes >> np.uint64(32)
        hashes += column.astype(np.uint64, copy=False)
        hashes *= HASH_MULTIPLIER
    return hashes


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte slice with XXH64, using seed 42 to match Spark's ``xxhash64``."""
    slices = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh64_intdigest, slices, repeat(42)), np.uint64, len(starts))


def sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all sliding windows of size ``width`` as columns, one per position in the window."""
    num_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(width)]


def dense_ranks(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return the zero-based dense rank of each row of the non-negative integer columns.

    As many columns as fit are packed into a 64-bit key, so a single sort ranks them together.
    """
    keys, key_bits = np.uint64(0), 0
    for column in columns:
        column_bits = _max_bit_length(column)
        if key_bits + column_bits > 64:
            key_bits = _max_bit_length(keys := _ranks(keys).view(np.uint64))
        if key_bits + column_bits > 64:
            column_bits = _max_bit_length(column := _ranks(column))
        keys = keys << np.uint64(column_bits) | column.astype(np.uint64)
        key_bits = key_bits + column_bits
    return _ranks(keys)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks
