"""Merge-on-read tables of customer snapshots, upserted in batches and filterable by month and customer."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.operators.dedup import filter_by_keys
from lendmart.sources import files
from lendmart.sources.tables import BatchLog, ChangeLog

# Partition column holding the first day of the row's month. Filter on it to prune partitions.
MONTH_COLUMN = "_snapshot_month"


def snapshot_month() -> Column:
    return F.trunc("snapshot_date", "month")


def get_distinct_months(rows: DataFrame) -> list[date]:
    """Return the first day of each month in ``rows``, sorted. Months are low-cardinality, so collecting is safe."""
    return sorted(rows.agg(F.collect_set(snapshot_month())).first()[0])


def min_month_filter(start_date: date) -> Column:
    return F.col(MONTH_COLUMN) >= start_date.replace(day=1)


def make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters stored rows to the given distinct keys, reading only their month partitions."""
    month_filter = F.col(MONTH_COLUMN).isin(get_distinct_months(keys))
    return lambda df: filter_by_keys(df.filter(month_filter), keys)


@dataclass(frozen=True)
class MonthPartitionedLog(BatchLog):
    """A log whose batches are partitioned by month and sorted by customer. Reads include ``MONTH_COLUMN``.

    Each batch's commit marker stores its schema, so readers never open files outside the requested months.
    With ``gather=False`` the write skips the shuffle, and each task writes a file for every month it holds.
    """

    gather: bool = True

    mark = "_schema.json"

    def write(self, rows: DataFrame, batch_id: int) -> int:
        table = self.batch(batch_id)
        by_month = rows.withColumn(MONTH_COLUMN, snapshot_month())
        if self.gather:
            # Rebalancing coalesces a small month into one task and splits a large one across several.
            by_month = by_month.hint("rebalance", MONTH_COLUMN)
        row_count = table.replace(
            by_month.sortWithinPartitions(MONTH_COLUMN, "customer_id"),
            partition_by=[MONTH_COLUMN],
        )
        temp_path, marker_path = (
            files.join(table.path, name) for name in ("_draft", self.mark)
        )
        files.write_text_atomic(
            self.spark, rows.schema.toNullable().json(), temp_path, marker_path
        )
        return row_count

    def _load(self, paths: Sequence[str]) -> DataFrame:
        json_schemas = (
            files.read_text(self.spark, files.join(path, self.mark)) for path in paths
        )
        fields = {
            field.name: field
            for text in json_schemas
            for field in StructType.fromJson(json.loads(text))
        }
        schema = StructType(
            [
                *fields.values(),
                *StructType.fromDDL(f"batch_id bigint, {MONTH_COLUMN} date"),
            ]
        )
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class MergedTable(ChangeLog):
    """A merge-on-read table with one row per key. The key must include ``customer_id`` and ``snapshot_date``.

    A merge writes the deduplicated batch without reading existing data, so its cost scales with the batch size.
    Merges are atomic, and readers resolve them against older rows with the same deduplication rule. Concurrent
    writers are not supported.
    """

    gather_states: bool = True

    log_type = MonthPartitionedLog

    @property
    def _states(self) -> MonthPartitionedLog:
        return replace(super()._states, gather=self.gather_states)

    def merge(self, batch: DataFrame) -> int:
        """Deduplicate ``batch`` by key, upsert it, and return the number of distinct keys."""
        return self.append(
            self.choose(batch.withColumn("batch_id", F.lit(0)), self.key).drop(
                "batch_id"
            )
        )

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        many: bool = False,
    ) -> DataFrame:
        """Return the current row for each key.

        ``key_filter`` receives the stored rows, including ``MONTH_COLUMN``, and must keep all or none of a key's rows.
        """
        return super().read(key_filter, many).drop(MONTH_COLUMN)

    def append(self, rows: DataFrame) -> int:
        """Upsert rows that are already unique by key."""
        state_ids, change_ids = self._in_use()
        return (
            self.publish(rows, max(state_ids + change_ids) + 1)
            if state_ids
            else self._states.write(rows, 0)
        )
