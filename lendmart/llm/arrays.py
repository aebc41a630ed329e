"""NumPy utilities for ragged arrays: byte strings, runs, distinct values and hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 finaliser multipliers and increment.
_MIX_FIRST, _MIX_SECOND, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integers and their original indices.

    Packs each index into the low bits of the sort key, which is much faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    keys = values.astype(np.uint64) - values.min(initial=0).astype(np.uint64)
    keys >>= max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys <<= index_bits
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = keys.view(np.int64) & (1 << index_bits) - 1
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        fixup_order = np.argsort(sorted_values, kind="stable")
        return sorted_values[fixup_order], order[fixup_order]
    return sorted_values, order


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in ascending order and the zero-based dense rank of each input value."""
    sorted_values, order = _sort_with_indices(values)
    is_start = is_run_start(sorted_values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = is_start.cumsum(dtype=np.int32)
    return sorted_values.compress(is_start), ranks - np.int64(1)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the sum of the integer values for each group ID from 0 to ``num_groups - 1``."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum integer value for each group ID from 0 to ``num_groups - 1``."""
    min_values = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_FIRST
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_SECOND
    hashes ^= hashes >> np.uint64(31)
    return hashes


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash columns into one 64-bit hash per row. Column order matters."""
    combined = hashes[0].copy()
    for column in hashes[1:]:
        combined *= _GOLDEN
        combined += column
    return hash_integers(combined)


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash's high 32 bits to a bucket in ``[0, num_buckets)``. Preserves order and avoids division."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte slice."""
    windows = uint64_windows(data)
    hashes = hash_integers(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_slices = np.flatnonzero(lengths > 8)
    if len(long_slices):
        chunk_counts = (lengths[long_slices] - 1) // 8
        slice_ids = np.repeat(long_slices, chunk_counts)
        offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = (
            windows[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        hashes[long_slices] += np.add.reduceat(
            hash_integers(chunks ^ hash_integers(offsets)),
            lengths_to_offsets(chunk_counts)[:-1],
        )
    return hash_integers(hashes)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> "Ragged":
        """Build from a string or binary column without nulls, interpreting its bytes as ``dtype``."""
        column = column.cast(pa.large_binary())
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(column).to_numpy(),
            lengths_to_offsets(pc.list_value_length(column).to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        return gather_slices(
            self.values, starts, self.offsets[row_indices + 1] - starts
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], indices.searchsorted(self.offsets))


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    return Ragged(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def hash_words(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace, lowercase A-Z, and return a 64-bit hash of each word."""
    data = texts.values
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    return Ragged(
        hash_slices(lowercased, starts, inclusive_ends - starts + 1),
        starts.searchsorted(texts.offsets),
    )
