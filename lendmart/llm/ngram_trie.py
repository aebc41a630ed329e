"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

A level stores the last word id of each n-gram, grouped by context and sorted within each group. Each group is offset
by the last value of the previous group, which makes the whole level monotone. The pointers from contexts to their
groups are also monotone. A word lookup is then a single successor search, relative to the value preceding its group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np

from lendmart.llm.arrays import lengths_to_offsets
from lendmart.llm.elias_fano import EliasFano
from lendmart.llm.mapped import map_arrays, write_arrays

# Non-zero probabilities are clipped to a minimum of 10**-_DECADES.
_DECADES = 14

# Lookup batch size, small enough for the working arrays to fit in the CPU cache.
_SEARCHES_PER_STEP = 12_000


@dataclass(frozen=True)
class Quantiser:
    """Quantise probabilities to codes of up to 16 bits, on a logarithmic grid that is finest near 1.

    Code 0 represents 1 and the highest code represents 0. The grid is fixed, so scores do not depend on the sharding.
    """

    bits: int = 8

    @property
    def zero(self) -> int:
        return (1 << self.bits) - 1

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(self.zero)

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        neg_log_probs = -np.log10(np.clip(probabilities, 10.0**-_DECADES, 1.0))
        codes = np.rint(np.sqrt(neg_log_probs / _DECADES) * (self.zero - 1))
        return np.where(probabilities > 0, codes, self.zero).astype(self.code_type)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.append(10.0 ** (-_DECADES * np.linspace(0, 1, self.zero) ** 2), 0.0)[
            codes
        ]


@dataclass(frozen=True)
class Level:
    """One trie level: the n-grams of one length, with their quantised discounted probabilities and back-off weights."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def build(
        cls,
        group_sizes: np.ndarray,
        words: np.ndarray,
        probabilities: np.ndarray,
        backoffs: np.ndarray,
    ):
        """Encode a level. ``group_sizes`` is the number of children of each node in the parent level."""
        pointers = lengths_to_offsets(group_sizes)
        non_empty = group_sizes > 0
        group_bases = lengths_to_offsets(words[pointers[1:][non_empty] - 1])[:-1]
        monotone_words = np.append(
            0, words + np.repeat(group_bases, group_sizes[non_empty])
        )
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(monotone_words),
            probabilities,
            backoffs,
        )

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (context node, word) pair, or -1 if not found. Word ids start at 1."""
        nodes = np.empty(len(words), np.int64)
        for start in range(0, len(words), _SEARCHES_PER_STEP):
            batch = slice(start, start + _SEARCHES_PER_STEP)
            nodes[batch] = self._find(contexts[batch], words[batch])
        return nodes

    def _find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        targets = self.words[self.pointers[contexts]] + words
        positions = self.words.successor(targets)
        in_range = np.flatnonzero(
            (positions <= self.pointers[contexts + 1]) & (words > 0)
        )
        found = in_range[self.words[positions[in_range]] == targets[in_range]]
        nodes = np.full(len(words), -1)
        nodes[found] = positions[found] - 1
        return nodes


def write_trie(path: str, levels: Sequence[Level]) -> int:
    arrays = {}
    for depth, level in enumerate(levels):
        level_arrays = (
            level.pointers.words,
            level.words.words,
            level.probabilities,
            level.backoffs,
        )
        arrays |= {
            f"{field.name}{depth}": array
            for field, array in zip(fields(Level), level_arrays)
        }
    return write_arrays(path, arrays)


def mmap_trie(path: str) -> list[Level]:
    arrays, levels = map_arrays(path), []
    for depth in range(len(arrays) // len(fields(Level))):
        pointers, words, probabilities, backoffs = (
            arrays[f"{field.name}{depth}"] for field in fields(Level)
        )
        levels.append(
            Level(EliasFano(pointers), EliasFano(words), probabilities, backoffs)
        )
    return levels
