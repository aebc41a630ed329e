"""Deterministic, hash-based assignment of rows to splits and folds.

``DataFrame.randomSplit`` depends on partitioning and row order. These assignments depend only on the seed
and the row's key, so they are stable across runs, file layouts and task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uniform_hash(key: Sequence[str], seed: int) -> Column:
    """Return a value uniformly distributed over [0, 1), taken from the top 53 bits of the key's hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def random_split(key: Sequence[str], weights: Mapping[str, float], seed: int) -> Column:
    """Return each row's split name. Rows with the same key are assigned to the same split."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    hash_value = _uniform_hash(key, seed)
    bounds = list(accumulate(weights.values()))
    return F.coalesce(
        *(
            F.when(hash_value < bound / bounds[-1], name)
            for name, bound in zip(weights, bounds)
        )
    )


def random_fold(key: Sequence[str], num_folds: int, seed: int) -> Column:
    """Return each row's zero-based fold index. Rows with the same key are assigned to the same fold."""
    return F.floor(_uniform_hash(key, seed) * num_folds).cast("int")
