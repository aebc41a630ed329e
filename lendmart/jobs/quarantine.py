"""Quarantine rows dropped between bronze and silver, and reconcile row counts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.operators.rows import union_with_source
from lendmart.plans import silver
from lendmart.plans.audits import find_dropped_rows, reconcile_row_counts
from lendmart.runtime import run_concurrently
from lendmart.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, Feed
from lendmart.sources.tables import ParquetTable


def quarantine_dropped_rows(
    spark: SparkSession, bronze: Mapping[Feed, DataFrame], quarantine_dir: str
) -> DataFrame:
    """Write each feed's dropped rows under ``quarantine_dir`` and return a row count reconciliation.

    Identical rows dropped for the same ``reason`` are stored once, with their count in ``copies``.
    """
    attributes_df = bronze[ATTRIBUTES]
    financials_df = bronze[FINANCIALS]
    imputation_stats = silver.fit_imputation_stats(
        silver.typed_attributes(attributes_df), silver.typed_financials(financials_df)
    )
    silver_transforms = {
        LEDGER: silver.silver_loans,
        ATTRIBUTES: lambda df: silver.clean_attributes(
            silver.typed_attributes(df), imputation_stats
        ),
        FINANCIALS: lambda df: silver.clean_financials(
            silver.typed_financials(df), imputation_stats
        ),
        CLICKSTREAM: silver.silver_clicks,
    }
    join_counterparts = {ATTRIBUTES: financials_df, FINANCIALS: attributes_df}

    def quarantine_feed(feed: Feed) -> tuple[str, DataFrame]:
        table = ParquetTable(spark, feed.path(quarantine_dir))
        table.replace(
            find_dropped_rows(
                bronze[feed], feed, silver_transforms[feed], join_counterparts.get(feed)
            )
        )
        return feed.name, reconcile_row_counts(bronze[feed], table.read())

    reconciliations = run_concurrently(
        spark, [partial(quarantine_feed, feed) for feed in silver_transforms]
    )
    return union_with_source(dict(reconciliations), "source_table")
