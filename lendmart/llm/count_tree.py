"""Set similarity search using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The overlap of two
sets is at most the sum of the element-wise minima of their vectors. The same sum against the upper corner of a
bounding box bounds the overlap with every set inside it, so whole subtrees can be pruned.
"""

from collections.abc import Iterator

import numpy as np

from lendmart.llm.arrays import Ragged, concat_ranges, ranked, hash_to_bucket

NODE_SIZE = 16

# With this many tokens per bucket, the overlap bound for unrelated sets is no more than about 80% of their tokens.
TOKENS_PER_GROUP = 8
MIN_GROUPS, MAX_GROUPS = 16, 1024

# Maximum number of array cells processed per batch.
_CELLS_PER_BATCH = 1 << 22


def is_similar(
    overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``percent``, using exact integer arithmetic."""
    return 100 * overlaps >= percent * (sizes + other_sizes - overlaps)


def count_vectors(tokens: Ragged) -> np.ndarray:
    """Return one row of bucket counts per set of 64-bit hashes. The number of buckets grows with the mean set size."""
    num_buckets = int(
        np.clip(
            len(tokens.values) // (TOKENS_PER_GROUP * len(tokens)),
            MIN_GROUPS,
            MAX_GROUPS,
        )
    )
    flat_indices = tokens.owners.astype(np.int64) * num_buckets + hash_to_bucket(
        tokens.values, num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(tokens) * num_buckets).reshape(
        -1, num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Order rows for bulk loading by recursively splitting along the widest axis. Set size counts as an axis."""
    if len(rows) <= NODE_SIZE:
        return rows
    coords = np.column_stack([sizes[rows], points[rows]])
    rows = rows[np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")]
    split = NODE_SIZE << ((len(rows) - 1) // NODE_SIZE).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, sizes, part) for part in (rows[:split], rows[split:])]
    )


class CountTree:
    """A packed R-tree. Each node stores only what the bound needs: its upper corner and its minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._rows = _packing_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._rows], sizes[self._rows])]
        while len(self._levels[0][0]) > 1:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), NODE_SIZE)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(
        self, points: np.ndarray, sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the (query, indexed point) pairs that the overlap bound cannot prune, in batches of bounded size."""
        batch_size = max(1, _CELLS_PER_BATCH // self._levels[-1][0].size)
        for start in range(0, len(points), batch_size):
            queries = np.arange(start, min(start + batch_size, len(points)))
            nodes = np.zeros(len(queries), np.int64)
            for corners, min_sizes in self._levels:
                child_counts = np.minimum(NODE_SIZE, len(corners) - nodes * NODE_SIZE)
                queries = np.repeat(queries, child_counts)
                nodes = concat_ranges(nodes * NODE_SIZE, child_counts)
                bounds = np.minimum(points[queries], corners[nodes]).sum(
                    axis=1, dtype=np.int64
                )
                is_candidate = is_similar(
                    bounds, sizes[queries], min_sizes[nodes], percent
                )
                queries = queries[is_candidate]
                nodes = nodes[is_candidate]
            yield queries, self._rows[nodes]


class BitSets:
    """Sets encoded as bitsets for computing exact overlaps. Tokens that occur in only one set are omitted."""

    def __init__(self, tokens: Ragged):
        _, ranks = ranked(tokens.values)
        is_shared = np.bincount(ranks) > 1
        bits = (is_shared.cumsum() - 1)[ranks[is_shared[ranks]]]
        set_ids = tokens.owners[is_shared[ranks]]
        width = int(is_shared.sum()) // 64 + 1
        words = np.zeros(len(tokens) * width, np.uint64)
        np.add.at(
            words,
            set_ids.astype(np.int64) * width + (bits >> 6),
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )
        self._rows = words.reshape(-1, width)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets. Not valid for a set paired with itself."""
        overlaps = np.empty(len(left), np.int64)
        batch_size = max(1, _CELLS_PER_BATCH // 8 // self._rows.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlaps[batch] = np.bitwise_count(
                self._rows[left[batch]] & self._rows[right[batch]]
            ).sum(axis=1)
        return overlaps
