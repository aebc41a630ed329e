"""Parquet tables that are overwritten in full, and logs that are appended to in numbered batches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendmart.operators.dedup import keep_lowest
from lendmart.operators.rows import union_all
from lendmart.operators.sieve import KeyBloomFilter, hash_key
from lendmart.runtime import TABLE_CODEC
from lendmart.sources import files

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class ParquetTable:
    """A table that is always overwritten in full.

    A ``foreign`` table is written externally and may have no success marker.
    """

    spark: SparkSession
    path: str
    foreign: bool = False

    def exists(self) -> bool:
        """Return whether a committed table exists. Partial output from our own interrupted writes does not count."""
        if self.foreign:
            return files.has_data(self.spark, self.path)
        markers = (
            files.join(self.path, name) for name in ("_SUCCESS", "_spark_metadata")
        )
        return any(
            files.exists(self.spark, marker) for marker in markers
        ) or files.is_file(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self.spark.read.parquet(self.path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Overwrite the table with ``df`` and return the row count observed during the write."""
        metrics = Observation()
        observed_df = df.observe(metrics, F.count("*").alias("rows"))
        writer = (
            observed_df.write.mode("overwrite")
            .option(_SUCCESS_MARKER_OPTION, True)
            .partitionBy(*partition_by)
        )
        writer.parquet(self.path, compression=TABLE_CODEC)
        return metrics.get["rows"]


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID. Rewriting a batch overwrites it, so retries are idempotent."""

    spark: SparkSession
    path: str

    # The commit marker, which is the last file written for a batch.
    mark: ClassVar[str] = "_SUCCESS"

    def batch(self, batch_id: int) -> ParquetTable:
        return ParquetTable(self.spark, files.join(self.path, f"batch_id={batch_id:d}"))

    def write(self, rows: DataFrame, batch_id: int) -> int:
        """Write a batch and return its row count."""
        return self.batch(batch_id).replace(rows)

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = files.glob(self.spark, files.join(self.path, "batch_id=*", self.mark))
        return sorted(
            int(re.search(r"=(-?\d+)/[^/]+$", marker)[1]) for marker in markers
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.numbered(self.batch_ids()).drop("batch_id")

    def numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        if not batch_ids:
            raise FileNotFoundError(f"no finished batch at {self.path}")
        return self._load([self.batch(batch_id).path for batch_id in batch_ids])

    def _load(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.options(basePath=self.path, mergeSchema=True).parquet(
            *paths
        )


def last_published(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    return keep_lowest(versions, key, first_by=-F.col("batch_id"))


@dataclass(frozen=True)
class ChangeLog:
    """A table with one current row per key, stored as a log of the rows changed by each batch.

    Publishing writes only the batch. The log is periodically compacted into a full state snapshot, so readers
    never merge more than ``batches_per_state`` batches. When a key appears in several batches, ``choose``
    deduplicates its rows at read time; those rows include their ``batch_id``.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    batches_per_state: int = 100
    choose: Callable[[DataFrame, Sequence[str]], DataFrame] = last_published

    log_type: ClassVar[type[BatchLog]] = BatchLog

    @property
    def changes(self) -> BatchLog:
        return self.log_type(self.spark, files.join(self.path, "changes"))

    @property
    def _states(self) -> BatchLog:
        return self.log_type(self.spark, files.join(self.path, "states"))

    def publish(self, rows: DataFrame, batch_id: int) -> int:
        """Write a batch with one row per changed key and return its row count. Can be passed to ``foreachBatch``."""
        row_count = self.changes.write(rows, batch_id)
        if (
            batch_id - max(self._states.batch_ids(), default=-1)
            >= self.batches_per_state
        ):
            self._states.write(self.read(), batch_id)
        return row_count

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        many: bool = False,
    ) -> DataFrame:
        """Return the current row for each key.

        ``key_filter`` is applied before any shuffle and must keep all or none of a key's rows. Set ``many`` if it
        selects many keys. In that case, and on a full read, a Bloom filter of the changed keys lets unchanged
        rows skip the shuffle.
        """
        state_ids, change_ids = self._in_use()
        dfs = [
            log.numbered(ids)
            for log, ids in ((self._states, state_ids), (self.changes, change_ids))
            if ids
        ]
        if not dfs:
            raise FileNotFoundError(f"no finished batch at {self.path}")
        dfs = list(map(key_filter, dfs)) if key_filter else dfs
        if not change_ids:
            return dfs[0].drop("batch_id")
        if not state_ids or (key_filter and not many):
            return self.choose(union_all(dfs), self.key).drop("batch_id")
        state, changes = dfs
        maybe_changed, unchanged = KeyBloomFilter(
            changes, hash_key(self.key), stored=many
        ).split(state)
        return union_all(
            [self.choose(union_all([maybe_changed, changes]), self.key), unchanged]
        ).drop("batch_id")

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by the latest state snapshot. A retention job may delete them."""
        state_ids, change_ids = self._in_use()
        logs = ((self._states, state_ids), (self.changes, change_ids))
        return [
            log.batch(batch_id).path
            for log, active in logs
            for batch_id in log.batch_ids()
            if batch_id not in active
        ]

    def _in_use(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest state snapshot, if any, and of the change batches after it."""
        state_ids = self._states.batch_ids()[-1:]
        return state_ids, [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > max(state_ids, default=-1)
        ]
