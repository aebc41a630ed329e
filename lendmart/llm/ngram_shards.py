"""Partition the n-grams of a language model into shards, and build and query each shard's trie.

N-grams are partitioned by context, so most trie paths belong to a single shard and are shuffled as one item.
To prevent skew, the successors of a context made of frequent words are salted across several buckets (lanes). Such
a split context is replicated in each of its salt buckets, and its totals are summed across them.

Each item is a trie path: the ids ``word0, word1, ...`` up to ``depth``. The shard owns the n-grams of length
``first`` to ``depth`` along the path, and the first ``split`` nodes are split contexts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendmart.llm.arrays import (
    combine_hashes,
    hash_integers,
    ranked,
    hash_to_bucket,
    sum_by_group,
)
from lendmart.llm.ngram_trie import Level, Quantiser
from lendmart.llm.parcels import Columns

SPLIT_TOTALS_SCHEMA = "address long, context long, total long, successors long"


@dataclass(frozen=True)
class NgramPaths:
    """A block's distinct trie paths, their shards, and the path index for each n-gram length and start position."""

    items: Columns
    shards: np.ndarray
    path_at: list[np.ndarray]


def paths_of(
    ids: np.ndarray,
    salt_counts: np.ndarray,
    tokens: np.ndarray,
    order: int,
    n_shards: int,
) -> NgramPaths:
    """Extract a block's distinct trie paths and assign each to a shard.

    ``tokens`` indexes the block's distinct words, for which ``ids`` gives the id and ``salt_counts`` the number of salt
    buckets. A word with zero buckets is never used as context. The path index is -1 at positions where no n-gram of
    the given length starts.
    """
    n_tokens = len(tokens)
    padded = np.append(tokens, np.full(order, len(ids)))

    def lead_columns(values: np.ndarray) -> list[np.ndarray]:
        column = np.append(values, values.dtype.type(0))[padded]
        return [column[offset : offset + n_tokens] for offset in range(order)]

    words = lead_columns(ids.astype(np.min_scalar_type(ids.max())))
    hashes = lead_columns(hash_integers(ids))
    context_salt_counts = np.minimum.accumulate(
        lead_columns(salt_counts.astype(np.int32))
    )
    has_ngram = [context_salt_counts[max(depth - 1, 0)] > 0 for depth in range(order)]
    shard_ids = [hash_to_bucket(hashes[0], n_shards)]
    first_owned = [np.ones(n_tokens, np.uint8)]
    for depth in range(1, order):
        skewed = np.flatnonzero(context_salt_counts[depth - 1] > 1)
        salt = hash_to_bucket(
            hashes[depth][skewed] << np.uint64(32),
            context_salt_counts[depth - 1][skewed],
        )
        shard_ids.append(shard_ids[-1].copy())
        shard_ids[-1][skewed] = (shard_ids[-1][skewed] + salt) % n_shards
        first_owned.append(
            np.where(
                shard_ids[-1] == shard_ids[-2], first_owned[-1], np.uint8(depth + 1)
            )
        )

    parts = []
    part_shards = []
    path_at = []
    n_paths = 0
    for depth in reversed(range(order)):
        paths = (
            np.where(first_owned[depth + 1] <= depth + 1, path_at[0], -1)
            if path_at
            else np.full(n_tokens, -1, np.int32)
        )
        unassigned = np.flatnonzero(has_ngram[depth] & (paths < 0))
        distinct, ranks = ranked(
            combine_hashes(*(column[unassigned] for column in hashes[: depth + 1]))
        )
        paths[unassigned] = n_paths + ranks
        representatives = np.empty(len(distinct), np.int64)
        representatives[ranks] = unassigned
        parts.append(
            {
                f"word{offset}": words[offset][representatives] * (offset <= depth)
                for offset in range(order)
            }
            | {
                "first": first_owned[depth][representatives],
                "depth": np.full(len(representatives), depth + 1, np.uint8),
                "split": sum(
                    (column[representatives] > 1).view(np.uint8)
                    for column in context_salt_counts[: depth + 1]
                ),
            }
        )
        part_shards.append(shard_ids[depth][representatives])
        path_at.insert(0, paths)
        n_paths += len(representatives)
    items = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    return NgramPaths(items, np.concatenate(part_shards), path_at)


def count_path_occurrences(paths: NgramPaths) -> np.ndarray:
    """Count the occurrences of each path in its block."""
    counts = np.zeros(len(paths.shards) + 1, np.int64)
    for shorter, longer in zip(paths.path_at, [*paths.path_at[1:], -1]):
        counts += np.bincount(shorter[shorter != longer] + 1, minlength=len(counts))
    return counts[1:].astype(np.int32)


@dataclass(frozen=True)
class _LevelNodes:
    """One level of a shard's trie before encoding. Nodes owned by another shard have a count of 0."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    split: np.ndarray
    hashes: np.ndarray

    def context_totals(self, n_contexts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the total successor count and the number of distinct successors for each parent node."""
        return sum_by_group(self.parents, self.counts, n_contexts), sum_by_group(
            self.parents, self.counts > 0, n_contexts
        )


def _distinct_edges(
    nodes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (node, word) pairs. Return their nodes and words in trie order, and the inverse indices."""
    word_bits = int(words.max(initial=0)).bit_length()
    keys, inverse = ranked(nodes << word_bits | words.astype(np.int64))
    return keys >> word_bits, keys & (1 << word_bits) - 1, inverse


def _build_level_nodes(
    items: Columns, order: int, rows: np.ndarray
) -> list[_LevelNodes]:
    levels = []
    nodes = np.zeros(len(rows), np.int64)
    hashes = np.zeros(1, np.uint64)
    for depth in range(order):
        reaches_level = items["depth"][rows] > depth
        rows = rows[reaches_level]
        nodes = nodes[reaches_level]
        parents, words, nodes = _distinct_edges(nodes, items[f"word{depth}"][rows])
        counts = sum_by_group(
            nodes,
            items["count"][rows] * (items["first"][rows] <= depth + 1),
            len(words),
        )
        is_split = np.zeros(len(words), bool)
        is_split[nodes[items["split"][rows] > depth]] = True
        hashes = combine_hashes(hashes[parents], words.view(np.uint64))
        levels.append(
            _LevelNodes(
                parents,
                words,
                counts,
                np.flatnonzero(is_split),
                hashes[is_split].view(np.int64),
            )
        )
    return levels


def split_totals(shard: int, items: Columns, order: int):
    """Yield this shard's partial totals for its split contexts, as rows of ``SPLIT_TOTALS_SCHEMA``."""
    levels = _build_level_nodes(items, order, np.flatnonzero(items["split"]))
    for contexts, children in zip(levels, levels[1:]):
        total, successors = (
            values[contexts.split]
            for values in children.context_totals(len(contexts.words))
        )
        shard_ids = np.full(len(total), shard)
        yield {
            "address": shard_ids,
            "context": contexts.hashes,
            "total": total,
            "successors": successors,
        }


def build_levels(
    items: Columns, totals: pa.Table, order: int, discount: float, quantiser: Quantiser
) -> list[Level]:
    """Build a shard's trie with absolute discounting. ``totals`` holds the global totals of its split contexts."""
    totals = totals.sort_by("context")
    nodes = _build_level_nodes(items, order, np.arange(len(items["depth"])))
    levels = []
    n_contexts = 1
    probabilities = np.zeros(len(nodes[0].words))
    for level, children in zip(nodes, [*nodes[1:], None]):
        group_sizes = np.bincount(level.parents, minlength=n_contexts)
        n_contexts = len(level.words)
        codes = quantiser.encode(probabilities)
        backoffs = np.empty(0)
        if children:
            total, successors = children.context_totals(n_contexts)
            rows = totals["context"].to_numpy().searchsorted(level.hashes)
            total[level.split] = totals["total"].to_numpy()[rows]
            successors[level.split] = totals["successors"].to_numpy()[rows]
            backoffs = np.where(
                total > 0, discount * successors / np.maximum(total, 1), 1.0
            )
            probabilities = (
                np.maximum(children.counts - discount, 0)
                / np.maximum(total, 1)[children.parents]
            )
        levels.append(
            Level.build(group_sizes, level.words, codes, quantiser.encode(backoffs))
        )
    return levels


def look_up_ngrams(
    levels: list[Level], items: Columns, quantiser: Quantiser
) -> Columns:
    """Look up the quantised ``probability<n>`` and ``backoff<n>`` of the n-grams along each path.

    Unseen n-grams get the codes for probability 0 and back-off weight 1.
    """
    n_paths = len(items["word0"])
    codes = {}
    rows = np.arange(n_paths)
    nodes = np.zeros(n_paths, np.int64)
    for depth, level in enumerate(levels):
        contexts, words, inverse = _distinct_edges(nodes, items[f"word{depth}"][rows])
        nodes = level.find(contexts, words)[inverse]
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        if depth > 0:
            codes[f"probability{depth + 1}"] = np.full(
                n_paths, quantiser.zero, quantiser.code_type
            )
            codes[f"probability{depth + 1}"][rows] = level.probabilities[nodes]
        if depth + 1 < len(levels):
            codes[f"backoff{depth + 1}"] = np.zeros(n_paths, quantiser.code_type)
            codes[f"backoff{depth + 1}"][rows] = level.backoffs[nodes]
    return codes
