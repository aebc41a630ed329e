"""Queries for loan default labels and each layer of the label pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.functions.dates import as_date
from lendmart.jobs import label_runs
from lendmart.operators.rows import split_by_date
from lendmart.policy import STANDARD_LABEL, LabelDefinition
from lendmart.queries.inputs import FeedFolder
from lendmart.sources.feeds import DELIVERED_AT, LEDGER

# Default date for single-date queries, and the first delivery date that a backfill treats as new.
SNAPSHOT_DATE = date(2024, 7, 1)
BACKFILL_START = date(2025, 7, 1)

CANDIDATE_DEFINITIONS = tuple(
    LabelDefinition(dpd, mob) for dpd in (30, 60, 90) for mob in (3, 6, 9, 12)
)


def label_bronze(
    spark: SparkSession, data_dir: str, day: date | str = SNAPSHOT_DATE
) -> DataFrame:
    """Write and return the ledger's CSV extract for one snapshot date."""
    dates = [as_date(day)]
    folder = FeedFolder(spark, data_dir)
    label_runs.extract_ledger(folder.label_mart, folder.ledger_from_csv(), dates)
    return folder.label_mart.extracts.read(dates)


def label_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the snapshots for all dates: typed ledger rows with month on book and days past due."""
    folder = FeedFolder(spark, data_dir)
    label_runs.extract_ledger(folder.label_mart, folder.ledger)
    label_runs.build_snapshots(folder.label_mart)
    return folder.label_mart.snapshots.read()


def label_store(
    spark: SparkSession, data_dir: str, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Write and return the labels for all dates."""
    folder = FeedFolder(spark, data_dir)
    folder.label_mart.snapshots.replace(folder.snapshots)
    label_runs.build_labels(folder.label_mart, definition)
    return folder.label_mart.labels(definition).read()


def label_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    day: date | str = SNAPSHOT_DATE,
    definition: LabelDefinition = STANDARD_LABEL,
) -> DataFrame:
    """Run all three layers from the CSV source for one snapshot date and return the stored labels."""
    dates = [as_date(day)]
    folder = FeedFolder(spark, data_dir)
    label_runs.run_label_pipeline(
        folder.label_mart, folder.ledger_from_csv(), definition, dates
    )
    return folder.label_mart.labels(definition).read(dates)


def label_late_catchup(
    spark: SparkSession, data_dir: str, since: date = BACKFILL_START
) -> DataFrame:
    """Backfill the dates affected by ledger rows delivered on or after ``since`` and return label changes by date."""
    folder = FeedFolder(spark, data_dir)
    ledger_df = folder.raw(LEDGER)
    initial_df, late_df = split_by_date(ledger_df, DELIVERED_AT, since)
    label_runs.run_label_pipeline(folder.label_mart, initial_df, STANDARD_LABEL)
    return label_runs.reprocess_affected_dates(
        folder.label_mart, ledger_df, late_df, STANDARD_LABEL
    )


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates by date across the twelve candidate label definitions."""
    folder = FeedFolder(spark, data_dir)
    return label_runs.compare_definitions(
        folder.label_mart, folder.snapshots, CANDIDATE_DEFINITIONS
    )
