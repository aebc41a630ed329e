"""Queries for the feature store, its layers, and other point-in-time customer views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.jobs import feature_refresh
from lendmart.jobs.feature_refresh import (
    FEATURE_STORE,
    SILVER_CLICKSTREAM,
    SILVER_LOANS,
    SILVER_PROFILE,
    FeatureMart,
)
from lendmart.jobs.incremental_refresh import IncrementalMart, apply_batch
from lendmart.jobs.silver_merges import silver_upsert_table, upsert_loans
from lendmart.operators import temporal
from lendmart.operators.profiling import compute_control_totals
from lendmart.operators.rows import split_by_date, union_with_source
from lendmart.plans import features, silver
from lendmart.policy import OUT_OF_TIME_START
from lendmart.queries.inputs import FeedFolder
from lendmart.runtime import create_small_df
from lendmart.sources.feeds import (
    CUSTOMER_SNAPSHOT_KEY,
    DELIVERED_AT,
    FEEDS,
    INGESTED_AT,
    LEDGER,
    LOAN_SNAPSHOT_KEY,
)

# Rows delivered before this date form the initial load. Later deliveries are merged incrementally.
FIRST_LOAD_END = date(2025, 10, 1)


def feature_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four feeds from CSV into bronze and return control totals for every stored column."""
    folder = FeedFolder(spark, data_dir)
    mart = FeatureMart(spark, folder.scratch("mart"))
    feature_refresh.run_bronze(mart, folder.csv_sources(), multiline=True)
    totals = {
        feed.name: compute_control_totals(mart.table(feed.name).read(), INGESTED_AT)
        for feed in FEEDS
    }
    return union_with_source(totals, "source_table")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver clickstream table, typed and deduplicated by customer and date."""
    mart = FeedFolder(spark, data_dir).feature_mart
    feature_refresh.build_silver_clickstream(mart)
    return mart.table(SILVER_CLICKSTREAM).read()


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver profile table: cleaned attributes and financials, joined on customer and date."""
    mart = FeedFolder(spark, data_dir).feature_mart
    feature_refresh.build_silver_profile(mart)
    return mart.table(SILVER_PROFILE).read()


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver ledger table, cleaned and deduplicated by loan and date."""
    mart = FeedFolder(spark, data_dir).feature_mart
    feature_refresh.build_silver_loans(mart)
    return mart.table(SILVER_LOANS).read()


def train_only_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver profiles imputed with stored statistics fitted on the training period only."""
    folder = FeedFolder(spark, data_dir)
    stats_table = folder.scratch_table("repairs")
    stats = silver.fit_imputation_stats(
        *folder.typed_profiles, before=OUT_OF_TIME_START
    )
    stats_table.replace(create_small_df(spark, [stats], silver.IMPUTATION_STATS_SCHEMA))
    return silver.silver_profile(
        *folder.typed_profiles, silver.ImputationStats(*stats_table.read().first())
    )


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the feature store table: every loan snapshot with point-in-time profile and click features."""
    mart = FeedFolder(spark, data_dir).feature_mart
    feature_refresh.refresh(mart, start_at="silver")
    return features.pack_clicks(mart.table(FEATURE_STORE).read())


def feature_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bronze, silver and gold layers from CSV and return the feature store table."""
    folder = FeedFolder(spark, data_dir)
    mart = FeatureMart(spark, folder.scratch("mart"))
    feature_refresh.refresh(mart, folder.csv_sources(), multiline=True)
    return features.pack_clicks(mart.table(FEATURE_STORE).read())


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_END
) -> DataFrame:
    """Apply deliveries on or after ``since`` incrementally and return the feature store with each row's change type."""
    folder = FeedFolder(spark, data_dir)
    mart = IncrementalMart(spark, folder.scratch("mart"))
    batches = zip(
        *(split_by_date(folder.raw(feed), DELIVERED_AT, since) for feed in FEEDS)
    )
    for batch_id, feed_dfs in enumerate(batches):
        apply_batch(mart, batch_id, dict(zip(FEEDS, feed_dfs)))
    return features.pack_clicks(mart.feature_store())


def silver_loans_upsert(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD_END
) -> DataFrame:
    """Return the silver ledger after monthly upserts from ``since`` onward, keeping the latest delivery per key."""
    folder = FeedFolder(spark, data_dir)
    table = silver_upsert_table(spark, folder.scratch(SILVER_LOANS), LEDGER)
    initial_df, incremental_df = split_by_date(folder.raw(LEDGER), DELIVERED_AT, since)
    upsert_loans(table, initial_df)
    delivery_month = F.trunc(DELIVERED_AT, "month")
    for month in sorted(incremental_df.agg(F.collect_set(delivery_month)).first()[0]):
        upsert_loans(table, incremental_df.filter(delivery_month == month))
    return table.read()


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill profile values across each customer's loan and profile dates."""
    folder = FeedFolder(spark, data_dir)
    aligned_df = temporal.align_to_timeline(
        temporal.build_timeline([folder.loan_rows], CUSTOMER_SNAPSHOT_KEY),
        folder.profile,
        CUSTOMER_SNAPSHOT_KEY,
    )
    return temporal.forward_fill(aligned_df, *CUSTOMER_SNAPSHOT_KEY)


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each loan snapshot to its customer's profile, including the date of that profile."""
    folder = FeedFolder(spark, data_dir)
    return features.attach_profile(
        folder.loans.select(*LOAN_SNAPSHOT_KEY), folder.profile
    )


def rolling_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day sum and mean of every click measure for each customer and click date."""
    return features.build_click_features(FeedFolder(spark, data_dir).clicks)


def asof_join_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each loan snapshot to the rolling click features, considering all click dates."""
    folder = FeedFolder(spark, data_dir)
    return features.attach_clicks(
        folder.loans.select(*LOAN_SNAPSHOT_KEY),
        features.build_click_features(folder.clicks),
    )


def click_window_at_loan_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan snapshot with click features for the 90-day window ending on its snapshot date."""
    folder = FeedFolder(spark, data_dir)
    return features.attach_click_window(
        folder.loans.select(*LOAN_SNAPSHOT_KEY), folder.clicks
    )


def latest_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of the latest features for each customer."""
    folder = FeedFolder(spark, data_dir)
    output_table = folder.scratch_table("latest_customer_features")
    output_table.replace(
        features.latest_customer_features(folder.profile, folder.clicks)
    )
    return features.pack_clicks(output_table.read())
