"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor search."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """Stores n values below u in about n * (2 + log2(u / n)) bits.

    ``words`` holds n, the number of low bits, the packed low bits, and then the high parts in unary: the i-th
    value sets bit ``i + high part``. The array may be backed by a memory-mapped file.
    """

    words: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        size = len(values)
        values = values.astype(np.uint64)
        max_value = int(values[-1]) if size else 0
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)

        lows = values & np.uint64((1 << low_bits) - 1)
        bit_offsets = np.arange(size) * low_bits
        low_words = np.zeros(size * low_bits // 64 + 2, np.uint64)
        shifts = (bit_offsets & 63).astype(np.uint64)
        np.add.at(low_words, bit_offsets >> 6, lows << shifts)
        np.add.at(
            low_words,
            (bit_offsets >> 6) + 1,
            lows >> np.uint64(1) >> np.uint64(63) - shifts,
        )

        unary = np.zeros(64 * ((size + (max_value >> low_bits)) // 64 + 1), bool)
        unary[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = True
        high_words = np.packbits(unary, bitorder="little").view("<u8")
        return cls(
            np.concatenate(
                [np.array([size, low_bits], np.uint64), low_words, high_words]
            )
        )

    def __len__(self) -> int:
        return int(self.words[0])

    @property
    def _low_bits(self) -> int:
        return int(self.words[1])

    @cached_property
    def _unary(self) -> np.ndarray:
        high_words = self.words[4 + len(self) * self._low_bits // 64 :]
        return np.unpackbits(high_words.view(np.uint8), bitorder="little").view(bool)

    @cached_property
    def _ones(self) -> np.ndarray:
        """Positions of the set bits. The select indexes are built lazily and never persisted."""
        return np.flatnonzero(self._unary).astype(np.int32)

    @cached_property
    def _zeros(self) -> np.ndarray:
        """Positions of the zero bits that terminate each high-part bucket, preceded by a -1 sentinel."""
        return np.append(-1, np.flatnonzero(~self._unary)).astype(np.int32)

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._low_bits
        word_offsets = (bit_offsets >> 6) + 2
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = (
            self.words.take(word_offsets) >> shifts
            | self.words.take(word_offsets + 1) << 1 << 63 - shifts
        )
        return bits.view(np.int64) & (1 << self._low_bits) - 1

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._ones[indexes] - indexes << self._low_bits | self._lows(indexes)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        highs = targets >> self._low_bits
        bounds = (np.minimum(part, len(self._zeros) - 1) for part in (highs, highs + 1))
        starts, stops = (self._zeros[part] + 1 - part for part in bounds)
        target_lows = targets & (1 << self._low_bits) - 1
        active = np.flatnonzero(starts < stops)
        left, right = starts[active], stops[active]
        while len(active):
            mid = left + right >> 1
            is_below = self._lows(mid) < target_lows[active]
            left = left + is_below * (mid + 1 - left)
            right = mid + is_below * (right - mid)
            starts[active] = left
            unresolved = np.flatnonzero(left < right)
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return starts
