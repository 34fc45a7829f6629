"""Ragged arrays, which let a task process a batch of texts in a few vectorised NumPy calls."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Sequences stored in one flat array: sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Read the bytes of a string or binary array as ``dtype``, treating nulls as empty."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum an integer or boolean array aligned with ``self.values`` within each sequence."""
        totals = np.zeros(
            len(self), np.uint64 if values.dtype == np.uint64 else np.int64
        )
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each sequence by a boolean mask."""
        return RaggedArray(self.values[mask], prefix_sums(self.sums(mask)))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select sequences by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], prefix_sums(lengths)
        )

    def cut(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split before each flagged value. Return the parts and the offsets for ``regroup``."""
        is_start = np.append(split_mask, True)
        is_start[self.offsets] = True
        parts = RaggedArray(self.values, np.flatnonzero(is_start))
        return parts, np.searchsorted(parts.offsets, self.offsets)

    def regroup(self, offsets: np.ndarray) -> RaggedArray:
        """Concatenate each range of sequences ``offsets[i]:offsets[i + 1]`` into one sequence."""
        return RaggedArray(self.values, self.offsets[offsets])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the sequences, returning the binary dictionary and the indices."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def split(self) -> list[np.ndarray]:
        """Return a view of each sequence."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array without copying the values."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_list(self, null: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, using ``null`` as the null mask."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values, mask=null
        )
