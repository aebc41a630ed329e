"""Data profiling queries for the raw feeds and the feature store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.dates import TRAIN
from lendmart.operators import profiling
from lendmart.operators.columns import empty_to_null, numeric_columns
from lendmart.operators.drift import compute_psi
from lendmart.operators.quantiles import approx_percentiles
from lendmart.operators.rows import first_rows, union_all, union_with_source
from lendmart.plans import silver
from lendmart.plans.anomalies import CAP_RANK_ERROR
from lendmart.queries.inputs import FeedFolder
from lendmart.runtime import run_concurrently
from lendmart.sources.csv import read_typed_csv
from lendmart.sources.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS

PREVIEW_ROWS = 10_000
PERCENTILES = (25, 50, 75, 99)


def _profile_all_feeds(
    folder: FeedFolder, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_source(
        {feed.name: profile_fn(empty_to_null(folder.text(feed))) for feed in FEEDS},
        "source_table",
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each feed."""
    return _profile_all_feeds(FeedFolder(spark, data_dir), profiling.row_count)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values in each raw column."""
    return _profile_all_feeds(FeedFolder(spark, data_dir), profiling.null_counts)


def string_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each raw column."""
    return _profile_all_feeds(FeedFolder(spark, data_dir), profiling.string_cardinality)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, for use when an exact count is too expensive."""
    return _profile_all_feeds(FeedFolder(spark, data_dir), profiling.approx_cardinality)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's numeric columns after silver type casting, before repair and deduplication."""
    folder = FeedFolder(spark, data_dir)
    typed_dfs = (
        silver.typed_loans(folder.ledger),
        *folder.typed_profiles,
        silver.typed_clicks(folder.raw(CLICKSTREAM)),
    )
    return union_with_source(
        {feed.name: profiling.summary_stats(df) for feed, df in zip(FEEDS, typed_dfs)},
        "source_table",
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type, missing count, statistics and cardinality of each column in the CSV sources."""
    sources = FeedFolder(spark, data_dir).csv_sources()
    typed_dfs = run_concurrently(
        spark,
        [
            partial(read_typed_csv, spark, path, multiline=True)
            for path in sources.values()
        ],
    )
    return union_with_source(
        dict(zip(sources, map(profiling.profile, typed_dfs))), "source_table"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for age and income before repair."""
    attributes_df, financials_df = FeedFolder(spark, data_dir).typed_profiles
    boxplot_tasks = [
        partial(profiling.boxplot, attributes_df, "age"),
        partial(profiling.boxplot, financials_df, "annual_income"),
    ]
    return union_all(run_concurrently(spark, boxplot_tasks))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows for each value of marital status, occupation and credit grade."""
    folder = FeedFolder(spark, data_dir)
    categorical_columns = {
        ATTRIBUTES: ["marital_status", "occupation"],
        FINANCIALS: ["credit_grade"],
    }
    return union_all(
        profiling.value_counts(empty_to_null(folder.raw(feed)), columns)
        for feed, columns in categorical_columns.items()
    )


def limit_rows(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a small, deterministic subset of the raw attributes for previews and plots."""
    return first_rows(FeedFolder(spark, data_dir).text(ATTRIBUTES), count)


def approx_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and 99th percentiles of age and the financial measures before repair."""
    typed_dfs = FeedFolder(spark, data_dir).typed_profiles
    return union_all(
        approx_percentiles(df, numeric_columns(df), PERCENTILES, CAP_RANK_ERROR)
        for df in typed_dfs
    )


def feature_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature separately for the training and out-of-time periods."""
    folder = FeedFolder(spark, data_dir)
    return profiling.summary_stats(
        folder.with_features(folder.loans), by=["dataset_split"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's population stability index between the training and out-of-time periods."""
    folder = FeedFolder(spark, data_dir)
    features_df = folder.with_features(folder.loans)
    return compute_psi(
        features_df,
        numeric_columns(features_df),
        is_baseline=F.col("dataset_split") == TRAIN,
    )
