"""Customer history tables that let a batch read only the rows valid on its snapshot dates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.dedup import collect_isin_values
from lendmart.operators.sieve import hash_key, hash_to_slot
from lendmart.sources.tables import ParquetTable

_BUCKET, _VALID_UNTIL = "_bucket", "_valid_until"


@dataclass(frozen=True)
class HistoryTable:
    """A table with one row per customer and date, partitioned by customer hash bucket.

    Each row is valid until the customer's next snapshot date. The bucket count is stored in the schema
    metadata, so ``buckets`` only applies when the table is overwritten.
    """

    table: ParquetTable
    buckets: int = 16

    def replace(self, history: DataFrame) -> int:
        """Overwrite the table and return the row count. ``history`` must already be forward-filled."""
        next_date = F.lead("snapshot_date").over(
            Window.partitionBy("customer_id").orderBy("snapshot_date")
        )
        valid_until = F.coalesce(next_date, F.lit(date.max)).alias(
            _VALID_UNTIL, metadata={"buckets": self.buckets}
        )
        df = history.select("*", valid_until, _bucket(self.buckets).alias(_BUCKET))
        row_count = self.table.replace(
            df.sortWithinPartitions(_BUCKET, "customer_id"), partition_by=[_BUCKET]
        )
        # An empty partitioned write creates no data files, so write unpartitioned to preserve the schema.
        return row_count or self.table.replace(df.limit(0))

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return the candidate rows for an as-of join with ``batch``, pushing the filters down to the scan.

        The history is never shuffled, so for a batch with many customers the result may include unmatched rows.
        """
        history = self.table.read()
        bucket_set = F.collect_set(
            _bucket(history.schema[_VALID_UNTIL].metadata["buckets"])
        )
        buckets, start, end = batch.agg(
            bucket_set, F.min("snapshot_date"), F.max("snapshot_date")
        ).first()
        scan_filter = (
            F.col(_BUCKET).isin(buckets)
            & (F.col("snapshot_date") <= end)
            & (F.col(_VALID_UNTIL) > start)
        )
        df = history.filter(scan_filter)
        customer_ids = collect_isin_values(batch, "customer_id")
        df = (
            _filter_to_batch_date_range(df, batch)
            if customer_ids is None
            else df.filter(F.col("customer_id").isin(customer_ids))
        )
        return df.drop(_BUCKET, _VALID_UNTIL)


def _filter_to_batch_date_range(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep rows valid during their customer's date range in ``batch``. Customers in one hash slot share a range."""
    slot = hash_to_slot(hash_key(["customer_id"]))
    snapshot_date = F.col("snapshot_date")
    date_bounds = F.min(snapshot_date).alias("_first"), F.max(snapshot_date).alias(
        "_last"
    )
    overlaps = (
        (slot == F.col("_slot"))
        & (snapshot_date <= F.col("_last"))
        & (F.col(_VALID_UNTIL) > F.col("_first"))
    )
    return history.join(
        F.broadcast(batch.groupBy(slot.alias("_slot")).agg(*date_bounds)),
        overlaps,
        "semi",
    )


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(num_buckets)).cast("int")
