"""A run-length Burrows-Wheeler index with suffix array samples at run boundaries (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) of a repetitive text has few runs, and the index size is proportional to their
number. The samples are enough to stream each suffix's lexicographic predecessor and their longest common prefix
(LCP) length: between two sampled positions, each step increments the predecessor and decrements the LCP length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendmart.llm.arrays import uint64_windows, is_run_start, run_bounds

# The BWT symbol that precedes the first byte of the text.
SENTINEL = -1

_CHUNK_SIZE = 1 << 18


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The empty suffix comes first."""
    size = len(text) + 1
    codes = (np.bincount(text, minlength=256) > 0).cumsum()
    bits = max(int(codes[-1]).bit_length(), 1)
    depth = 63 // bits
    symbols = np.append(codes[text], np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= symbols[offset : offset + size]
    positions = np.argsort(keys).astype(np.int32)
    is_start = is_run_start(keys[positions])
    slots = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    while len(slots):
        group_ranks = np.maximum.accumulate(slots * is_start)
        ranks[positions] = group_ranks
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots, positions = slots[tied], positions[tied]
        keys = group_ranks[tied].astype(np.int64) << 32 | ranks[positions + depth]
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        is_start = is_run_start(keys[order])
        depth = 2 * depth
    suffixes = np.empty(size, np.int32)
    suffixes[ranks] = np.arange(size, dtype=np.int32)
    return suffixes


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions. The comparison window grows as fewer pairs remain."""
    windows = uint64_windows(text)
    limits = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 1
    while len(active):
        offsets = np.minimum(
            lengths[active, None] + 8 * np.arange(width), limits[active, None]
        )
        differences = (
            windows[left[active, None] + offsets]
            ^ windows[right[active, None] + offsets]
        )
        mismatches = differences.view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, 8 * width)
        active = active[~has_mismatch & (lengths[active] < limits[active])]
        width = max(1, min(2 * width, _CHUNK_SIZE // max(len(active), 1)))
    return np.minimum(lengths, limits)


@dataclass(frozen=True)
class RunIndex:
    """The symbol, length, and first and last suffix array samples of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunIndex":
        suffixes = suffix_array(text)
        bwt = np.append(np.int16(SENTINEL), text)[suffixes]
        bounds = run_bounds(bwt)
        return cls(
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffixes[bounds[:-1]],
            suffixes[bounds[1:] - 1],
        )

    def matching_statistics(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(positions, predecessors, lcp_lengths)``, ordered by position in the indexed text.

        The text is only compared at the sampled positions, once per run.
        """
        order = np.argsort(self.first_samples[1:])
        samples = self.first_samples[1:][order]
        predecessors = self.last_samples[:-1][order]
        gaps = np.diff(samples, append=self.lengths.sum() - 1)
        for start in range(0, len(samples), _CHUNK_SIZE):
            sample, predecessor, gap = (
                values[start : start + _CHUNK_SIZE]
                for values in (samples, predecessors, gaps)
            )
            match_ends = sample + common_prefix_lengths(text, sample, predecessor)
            positions = np.arange(sample[0], sample[-1] + gap[-1])
            yield positions, positions + np.repeat(
                predecessor - sample, gap
            ), np.repeat(match_ends, gap) - positions


def has_earlier_occurrence(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of eligible positions whose ``length``-byte substring also starts at an earlier eligible one."""
    roots = np.arange(len(text), dtype=np.int32)
    has_parent = np.zeros(len(text), bool)
    for positions, predecessors, lcp_lengths in RunIndex.build(
        text
    ).matching_statistics(text):
        is_match = lcp_lengths >= length
        roots[positions[is_match]], has_parent[positions] = (
            predecessors[is_match],
            is_match,
        )

    # Matches link all occurrences of a substring. Use pointer jumping to find the root, whose suffix sorts first.
    unresolved = np.flatnonzero(has_parent)
    while len(unresolved := unresolved[has_parent[roots[unresolved]]]):
        roots[unresolved] = roots[roots[unresolved]]
    starts = np.flatnonzero(eligible).astype(np.int32)
    earliest = np.full(len(text), len(text), np.int32)
    np.minimum.at(earliest, roots[starts], starts)
    return eligible & (earliest[roots] < np.arange(len(text)))
