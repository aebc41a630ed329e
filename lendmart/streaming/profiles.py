"""Streaming jobs over raw, string-typed attribute and financial rows with delivery timestamps."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendmart.jobs.silver_merges import silver_upsert_table
from lendmart.operators.rows import union_all
from lendmart.plans import anomalies, silver
from lendmart.runtime import run_concurrently, materialize
from lendmart.sources import files
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CUSTOMER_SNAPSHOT_KEY,
    DELIVERED_AT,
    FINANCIALS,
    Feed,
)
from lendmart.sources.merged import MergedTable, make_key_filter
from lendmart.sources.tables import ChangeLog

ANOMALY_RATE_KEY = ("rule_name", "delivery_day")

_PROFILE_FEEDS = (ATTRIBUTES, FINANCIALS)


@dataclass(frozen=True)
class ProfileTables:
    """The joined profile table, plus a table of each feed's latest rows that serves as the join state."""

    spark: SparkSession
    root: str

    def side(self, feed: Feed) -> MergedTable:
        return silver_upsert_table(self.spark, files.join(self.root, feed.name), feed)

    @property
    def profiles(self) -> MergedTable:
        return MergedTable(
            self.spark, files.join(self.root, "profiles"), CUSTOMER_SNAPSHOT_KEY
        )


def join_profiles(
    attributes: DataFrame, financials: DataFrame, tables: ProfileTables
) -> DataStreamWriter:
    """Maintain one unrepaired profile per customer and date, built from each feed's latest delivery.

    A stream-stream join can neither wait indefinitely for a match nor retract a joined row when one side is
    corrected. Instead, each side is upserted into a table, and the tables are joined for the micro-batch's keys.
    """

    def upsert_feed(batch: DataFrame, feed: Feed) -> DataFrame:
        feed_df = materialize(silver.drop_invalid_keys(batch.select(f"{feed.name}.*")))
        tables.side(feed).merge(feed_df)
        return feed_df.select(*CUSTOMER_SNAPSHOT_KEY)

    def process_batch(batch: DataFrame, _: int) -> None:
        keys = union_all(
            run_concurrently(
                tables.spark,
                [partial(upsert_feed, batch, feed) for feed in _PROFILE_FEEDS],
            )
        )
        key_filter = make_key_filter(keys.distinct())
        join_inputs = (
            tables.side(feed).read(key_filter).drop(DELIVERED_AT)
            for feed in _PROFILE_FEEDS
        )
        tables.profiles.append(silver.join_profile(*join_inputs))

    typed_streams = (
        silver.typed_attributes(attributes, keep=[DELIVERED_AT]).withColumn(
            "age", F.col("age").cast("double")
        ),
        silver.typed_financials(financials, keep=[DELIVERED_AT]),
    )
    combined = union_all(
        df.select(F.struct("*").alias(feed.name))
        for feed, df in zip(_PROFILE_FEEDS, typed_streams)
    )
    return combined.writeStream.foreachBatch(process_batch)


def monitor_anomalies(
    attributes: DataFrame, financials: DataFrame, rates: ChangeLog
) -> DataStreamWriter:
    """Publish cumulative anomaly rates for the delivery days in each micro-batch.

    The log is keyed by ``ANOMALY_RATE_KEY``. The state is two counts per rule and day.
    """
    daily_rates = anomalies.compute_rates_by_group(
        silver.typed_attributes(attributes, keep=[DELIVERED_AT]),
        silver.typed_financials(financials, keep=[DELIVERED_AT]),
        F.to_date(DELIVERED_AT).alias("delivery_day"),
    )
    return daily_rates.writeStream.outputMode("update").foreachBatch(rates.publish)
