"""Queries over the CSV files sent by branches, whose raw lines are stored in the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.jobs.branch_refresh import refresh_from_branches
from lendmart.jobs.feature_refresh import FEATURE_STORE, FeatureMart
from lendmart.jobs.label_runs import run_branch_files
from lendmart.operators.columns import columns_except
from lendmart.plans import landing_checks, silver
from lendmart.plans.features import feature_store, pack_clicks
from lendmart.plans.labels import ARREARS_TYPES
from lendmart.policy import STANDARD_LABEL
from lendmart.queries.inputs import FeedFolder
from lendmart.runtime import create_small_df
from lendmart.sources import files, landing
from lendmart.sources.feeds import FEEDS, LEDGER

FEED_COLUMNS = tuple(dict.fromkeys(name for feed in FEEDS for name in feed.columns))


def _restore_files(folder: FeedFolder) -> str:
    path = folder.scratch("landing")
    landing.write_files(folder.landed_lines, path)
    return path


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all files as string columns, mapping fields by each file's own header."""
    path = _restore_files(FeedFolder(spark, data_dir))
    headers = landing.read_headers(spark, path, landing.FILE_KEY)
    return landing.read_rows(spark, path, headers, FEED_COLUMNS, landing.FILE_KEY)


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where malformed values turn numeric or date columns into strings."""
    return landing_checks.infer_column_types(FeedFolder(spark, data_dir).landed_lines)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's field count mismatches and missing required columns, and whether it is accepted."""
    return landing_checks.validate_files(FeedFolder(spark, data_dir).landed_lines)


def open_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature store from the branch files, preserving unknown loan and profile columns.

    The result is empty if any feed has no valid file.
    """
    folder = FeedFolder(spark, data_dir)
    path = _restore_files(folder)
    mart = FeatureMart(spark, folder.scratch("mart"))
    refresh_from_branches(
        mart, {feed.name: files.join(path, f"feed={feed.name}") for feed in FEEDS}
    )
    if not mart.table(FEATURE_STORE).exists():
        return pack_clicks(_empty_feature_store(spark))
    return pack_clicks(mart.table(FEATURE_STORE).read())


def _empty_feature_store(spark: SparkSession) -> DataFrame:
    ledger, attributes, financials, clicks = (
        create_small_df(spark, [], feed.text_schema) for feed in FEEDS
    )
    typed_profiles = silver.typed_attributes(attributes), silver.typed_financials(
        financials
    )
    profile = silver.silver_profile(
        *typed_profiles, silver.ImputationStats(None, None, None)
    )
    return feature_store(
        silver.silver_loans(ledger), profile, silver.silver_clicks(clicks)
    )


def label_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ledger snapshots from the branch files and return them with unknown columns as ``name=value`` entries."""
    folder = FeedFolder(spark, data_dir)
    run_branch_files(
        folder.label_mart,
        files.join(_restore_files(folder), f"feed={LEDGER.name}"),
        STANDARD_LABEL,
    )
    snapshots = folder.label_mart.snapshots.read()
    known_columns = (*LEDGER.columns, *ARREARS_TYPES)
    entries = (
        F.concat(F.lit(f"{name}="), quoted(name))
        for name in sorted(columns_except(snapshots, known_columns))
    )
    return snapshots.select(
        *known_columns,
        F.array_compact(F.array(*entries).cast("array<string>")).alias("extra_columns"),
    )
