"""Group the merges of a BPE vocabulary into waves: batches of independent merges that can be applied together.

A merge depends on a lower-ranked merge only if it consumes that merge's output, or if the two can compete for the
same token, one as its left operand and the other as its right. All other merges commute. Applying a few hundred waves
therefore produces exactly the same ids as applying tens of thousands of merges in rank order.
"""

import numpy as np

from lendmart.llm.arrays import lengths_to_offsets

# Fibonacci hashing: this odd multiplier distributes consecutive keys evenly over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The hash table has about 2**_SPARE_BITS slots per merge, which keeps collisions rare.
_SPARE_BITS = 4

_FREE, _SHARED = -1, -2


def _earliest_waves(merges: np.ndarray, vocab_size: int) -> np.ndarray:
    after_left = [0] * vocab_size
    after_right = [0] * vocab_size
    waves = []
    for left, right, merged in merges.tolist():
        waves.append(wave := max(after_right[left], after_left[right]))
        after_left[left], after_right[right] = max(after_left[left], wave + 1), max(
            after_right[right], wave + 1
        )
        after_left[merged] = after_right[merged] = wave + 1
    return np.array(waves, np.int64)


class MergeWaves:
    """BPE merges ordered by wave: wave ``w`` covers the merge indices ``bounds[w]:bounds[w + 1]``.

    ``lengths`` is the byte length of each token id. ``gap`` is a sentinel id, one past the last, that never merges.
    """

    def __init__(self, merges: np.ndarray, lengths: np.ndarray):
        self.gap = len(lengths)
        waves = _earliest_waves(merges, self.gap)
        self.bounds = lengths_to_offsets(np.bincount(waves))
        sorted_merges = merges[np.argsort(waves, kind="stable")]
        left, right, self.merged = np.ascontiguousarray(
            sorted_merges.T, np.min_scalar_type(self.gap)
        )
        self.left_bytes = lengths[left]
        self.right_bytes = lengths[right]
        self.doubles = left == right

        # Append two sentinel keys that match no pair, so _FREE and _SHARED can be used as indices.
        self.keys = np.append(keys := self.key(left, right), [-1, -1])
        self._by_key = np.append(np.argsort(keys), _FREE)
        self._sorted_keys = np.sort(keys)
        self._bits = len(keys).bit_length() + _SPARE_BITS
        slots = self._slots(keys)
        self._table = np.full(1 << self._bits, _FREE, np.int32)
        self._table[slots] = np.where(
            np.bincount(slots)[slots] > 1, _SHARED, np.arange(len(keys))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.multiply(left, self.gap + 1, dtype=np.int64)
        keys += right
        return keys

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * _HASH_MULTIPLIER
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the pair keys that match a merge, and the indices of those merges."""
        merge_indices = self._table.take(self._slots(keys)).astype(np.int64)
        collisions = (merge_indices == _SHARED).nonzero()[0]
        merge_indices[collisions] = self._by_key.take(
            self._sorted_keys.searchsorted(keys.take(collisions))
        )
        positions = (self.keys.take(merge_indices) == keys).nonzero()[0]
        return positions, merge_indices.take(positions)
