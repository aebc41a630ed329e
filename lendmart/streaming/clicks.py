"""Streaming jobs over raw, string-typed click rows.

Corrections can arrive at any time, so a watermark could never safely evict a key. The stored table therefore
serves as the state, which avoids duplicating it in a state store.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendmart.jobs.silver_merges import merge_clicks
from lendmart.operators.dedup import build_key_filter
from lendmart.plans import silver
from lendmart.plans.features import get_latest_click_window
from lendmart.policy import CLICK_WINDOW_DAYS
from lendmart.runtime import materialize
from lendmart.sources.merged import MONTH_COLUMN, MergedTable, get_distinct_months
from lendmart.sources.tables import ChangeLog


def keep_silver_clicks(clicks: DataFrame, table: MergedTable) -> DataStreamWriter:
    """Upsert each micro-batch into the silver click ``table``, so it reflects all rows received so far."""
    return clicks.writeStream.foreachBatch(lambda batch, _: merge_clicks(table, batch))


def keep_click_features(
    clicks: DataFrame, table: MergedTable, features: ChangeLog
) -> DataStreamWriter:
    """Upsert each micro-batch into the silver ``table`` and publish its customers' features, keyed by customer."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        typed_df = materialize(silver.drop_invalid_keys(silver.typed_clicks(batch)))
        table.merge(typed_df)
        # These customers' windows cannot end before the batch's first month, which bounds the partitions to read.
        first_month = F.lit(min(get_distinct_months(typed_df), default=date.max))
        month_filter = F.col(MONTH_COLUMN) >= F.trunc(
            F.date_sub(first_month, CLICK_WINDOW_DAYS), "month"
        )
        filter_customers = build_key_filter(typed_df, "customer_id")
        recent_clicks = table.read(lambda df: filter_customers(df.filter(month_filter)))
        features.publish(get_latest_click_window(recent_clicks), batch_id)

    return clicks.writeStream.foreachBatch(process_batch)
