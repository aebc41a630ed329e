"""Bloom filters for pre-filtering rows against a large key set without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.runtime import MAX_BROADCAST_BYTES, materialize

# A broadcast row holding a slot index and two numbers takes about 40 bytes.
SLOTS = MAX_BROADCAST_BYTES // 40


def hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, key))


def hash_to_slot(digest: Column) -> Column:
    """Map a 64-bit hash to a slot index. A table with one row per slot is always small enough to broadcast."""
    return F.pmod(digest, F.lit(SLOTS))


def _bloom_bitmask(digest: Column) -> Column:
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, (F.shiftrightunsigned(digest, shift) % 64).cast("int")
        )
        for shift in (46, 52, 58)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)


class KeyBloomFilter:
    """A bounded-size Bloom filter over 64-bit key hashes (``digest``).

    It has no false negatives and a false positive rate of about 1% at four million keys, so use it only to
    pre-filter the input of an exact step. More keys cost time but never drop a matching row. If ``stored`` is
    true, the filter is materialized once, eagerly; otherwise it becomes part of each query plan that uses it.
    """

    def __init__(self, keys: DataFrame, digest: Column, stored: bool = True):
        self._digest = digest
        slots = keys.groupBy(hash_to_slot(digest).alias("_slot")).agg(
            F.bit_or(_bloom_bitmask(digest)).alias("_bits")
        )
        self._slots = F.broadcast(materialize(slots) if stored else slots)

    def split(
        self, rows: DataFrame, digest: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. ``digest`` defaults to the filter's own."""
        digest = self._digest if digest is None else digest
        bitmask = _bloom_bitmask(digest)
        might_contain = (hash_to_slot(digest) == F.col("_slot")) & (
            F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
        )
        return rows.join(self._slots, might_contain, "semi"), rows.join(
            self._slots, might_contain, "anti"
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        return self.split(rows)[0]


def split_duplicate_candidates(
    rows: DataFrame, digest: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with unique keys. Only ``digest`` is shuffled, eagerly."""
    duplicate_hashes = rows.groupBy(digest.alias("_digest")).count().filter("count > 1")
    return KeyBloomFilter(duplicate_hashes, F.col("_digest")).split(rows, digest)
