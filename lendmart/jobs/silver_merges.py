"""Merge bronze batches into silver tables.

Each merge deduplicates by key using a deterministic ordering over all versions of a row. Merges are therefore
idempotent and independent of batch order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.operators.dedup import keep_latest, keep_lowest
from lendmart.plans import silver
from lendmart.sources.feeds import DELIVERED_AT, Feed
from lendmart.sources.merged import MergedTable


def silver_table(spark: SparkSession, path: str, feed: Feed) -> MergedTable:
    """Return a table that keeps the same row per key as a full refresh would."""
    return _table(spark, path, feed, keep_lowest)


def silver_upsert_table(spark: SparkSession, path: str, feed: Feed) -> MergedTable:
    """Return a table where the latest delivery for a key overwrites the entire row, including with nulls."""
    return _table(spark, path, feed, partial(keep_latest, on=DELIVERED_AT))


def merge_clicks(table: MergedTable, bronze: DataFrame) -> int:
    """Merge string-typed clickstream rows into a :func:`silver_table`."""
    return table.merge(silver.drop_invalid_keys(silver.typed_clicks(bronze)))


def merge_loans(table: MergedTable, bronze: DataFrame) -> int:
    """Merge string-typed ledger rows into a :func:`silver_table`."""
    return table.merge(silver.drop_invalid_keys(silver.typed_loans(bronze)))


def upsert_loans(table: MergedTable, bronze: DataFrame) -> int:
    """Upsert string-typed ledger rows with their delivery timestamps into a :func:`silver_upsert_table`."""
    return table.merge(
        silver.drop_invalid_keys(silver.typed_loans(bronze, keep=[DELIVERED_AT]))
    )


def _table(
    spark: SparkSession, path: str, feed: Feed, dedup_fn: Callable[..., DataFrame]
) -> MergedTable:
    def deduplicate(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
        return dedup_fn(
            silver.reorder_feed_columns(versions_df.drop("batch_id"), feed), key
        )

    return MergedTable(spark, path, feed.key, choose=deduplicate)
