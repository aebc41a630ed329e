"""Build labels by snapshot date in three steps: CSV extract, typed snapshot with arrears, and labels.

Each step processes any number of dates in one pass (all dates if ``dates`` is omitted) and leaves other
date partitions untouched. Rerunning a step overwrites its previous output. If its input is missing, a step
raises MissingInputError before writing anything.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.dates import as_date
from lendmart.functions.parsing import iso_date
from lendmart.operators.columns import require_columns
from lendmart.operators.rows import collect_distinct_dates, filter_by_dates, union_all
from lendmart.plans.labels import (
    LABEL_SCHEMA,
    SNAPSHOT_SCHEMA,
    build_default_labels,
    count_labels,
    ledger_snapshots,
)
from lendmart.policy import LabelDefinition
from lendmart.runtime import run_concurrently, materialize, create_small_df
from lendmart.sources import files, landing
from lendmart.sources.feeds import LEDGER
from lendmart.sources.snapshots import SnapshotTable
from lendmart.sources.tables import BatchLog, ParquetTable

log = logging.getLogger(__name__)

Dates = Collection[date | str] | None

# Number of dates a backfill processes between checkpoints. Each step scans the source once.
DATES_PER_STEP = 120

_BACKFILL_SCHEMA = "snapshot_date date, run_no int"


@dataclass(frozen=True)
class LabelMart:
    """Bronze, silver and gold tables under one root. Each label definition has its own label store."""

    spark: SparkSession
    root: str

    @property
    def extracts(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            files.join(self.root, "bronze", "ledger_extracts"),
            LEDGER.text_schema,
            "csv",
        )

    @property
    def snapshots(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            files.join(self.root, "silver", "ledger_snapshots"),
            SNAPSHOT_SCHEMA,
        )

    def labels(self, definition: LabelDefinition) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            files.join(self.root, "gold", "label_store", definition.tag),
            LABEL_SCHEMA,
        )

    @property
    def rejected_files(self) -> ParquetTable:
        """Table of files rejected by the last branch file run (``file_path``, ``missing_columns``)."""
        return ParquetTable(
            self.spark, files.join(self.root, "rejected", "ledger_extracts.parquet")
        )

    def backfilled(self, definition: LabelDefinition) -> BatchLog:
        """Return the backfill checkpoint log: each completed ``snapshot_date`` and its ``run_no``."""
        return BatchLog(self.spark, files.join(self.root, "backfills", definition.tag))


def extract_ledger(mart: LabelMart, ledger_df: DataFrame, dates: Dates = None) -> int:
    """Bronze: write the raw rows for the given dates to CSV extracts, including any extra columns."""
    require_columns(ledger_df, LEDGER.columns, LEDGER.name)
    return _replace(mart.extracts, ledger_df, dates)


def build_snapshots(mart: LabelMart, dates: Dates = None) -> int:
    """Silver: parse the extracts for the given dates and add arrears columns. Extra columns remain strings."""
    dates = _dates_to_build(mart.extracts, mart.snapshots, dates)
    return _replace(
        mart.snapshots,
        ledger_snapshots(mart.extracts.read(dates)),
        dates,
        rebalance=False,
    )


def build_labels(
    mart: LabelMart, definition: LabelDefinition, dates: Dates = None
) -> int:
    """Gold: label the loans that reach the definition's month on book on the given dates."""
    dates = _dates_to_build(mart.snapshots, mart.labels(definition), dates)
    return _replace(
        mart.labels(definition),
        build_default_labels(mart.snapshots.read(dates), definition),
        dates,
    )


def run_label_pipeline(
    mart: LabelMart,
    ledger_df: DataFrame,
    definition: LabelDefinition,
    dates: Dates = None,
) -> int:
    """Build all three layers for the given dates and return the number of labels written."""
    extract_ledger(mart, ledger_df, dates)
    build_snapshots(mart, dates)
    return build_labels(mart, definition, dates)


def run_branch_files(mart: LabelMart, folder: str, definition: LabelDefinition) -> int:
    """Run the pipeline for all dates in a folder of ledger files with varying headers and return the label count.

    A file missing a ledger column is rejected entirely and recorded. If no valid files remain, no layer changes.
    """
    ledger_df = landing.read_valid_files(
        mart.spark, folder, LEDGER.columns, LEDGER.columns, mart.rejected_files
    )
    if ledger_df is None:
        log.warning("no usable ledger file in %s", folder)
        return 0
    return run_label_pipeline(mart, ledger_df, definition)


def compare_definitions(
    mart: LabelMart, snapshots_df: DataFrame, definitions: Sequence[LabelDefinition]
) -> DataFrame:
    """Write the labels for each definition and return the default rates by definition and date."""
    mobs = sorted({definition.mob for definition in definitions})
    eligible_df = materialize(
        snapshots_df.filter(F.col("mob").isin(mobs)).select(*LEDGER.key, "mob", "dpd")
    )
    label_dfs = {
        definition: build_default_labels(eligible_df, definition)
        for definition in definitions
    }
    run_concurrently(
        mart.spark,
        [
            partial(_replace, mart.labels(definition), df, None)
            for definition, df in label_dfs.items()
        ],
    )
    stored_df = union_all(mart.labels(definition).read() for definition in label_dfs)
    counts_df = count_labels(stored_df, "label_def", "snapshot_date")
    return counts_df.withColumn(
        "default_rate", F.col("default_rows") / F.col("label_rows")
    )


def backfill(
    mart: LabelMart,
    ledger_df: DataFrame,
    definition: LabelDefinition,
    before: date | str = date.max,
    dates_per_step: int = DATES_PER_STEP,
) -> list[date]:
    """Process and return the ledger dates that no earlier backfill has completed.

    A date is checkpointed only after all its layers are written, so an interrupted run's partial output is overwritten.
    """
    checkpoint_log = mart.backfilled(definition)
    step_ids = checkpoint_log.batch_ids()
    completed = dict(checkpoint_log.read().collect()) if step_ids else {}
    run_no = max(completed.values(), default=0) + 1
    pending = [
        day
        for day in collect_distinct_dates(ledger_df)
        if day not in completed and day < as_date(before)
    ]
    log.info(
        "backfill run %d: %d dates done, %d to go", run_no, len(completed), len(pending)
    )
    for step_id, offset in enumerate(
        range(0, len(pending), dates_per_step), start=max(step_ids, default=0) + 1
    ):
        dates = pending[offset : offset + dates_per_step]
        run_label_pipeline(mart, ledger_df, definition, dates)
        checkpoint_df = create_small_df(
            mart.spark, [(day, run_no) for day in dates], _BACKFILL_SCHEMA
        )
        checkpoint_log.write(checkpoint_df, step_id)
    return pending


def layer_report(mart: LabelMart, definition: LabelDefinition) -> DataFrame:
    """Return row counts by layer for every stored date: 0 for an empty partition and null for a missing one."""
    tables = {
        "bronze": mart.extracts,
        "silver": mart.snapshots,
        "label": mart.labels(definition),
    }

    def build_count_rows(layer: str, table: SnapshotTable) -> DataFrame:
        df = table.read().withColumns(
            {"snapshot_date": F.col("snapshot_date").cast("date"), "rows": F.lit(1)}
        )
        zero_counts = [(day, 0, 0) for day in table.dates()]
        zero_counts_df = create_small_df(
            mart.spark, zero_counts, "snapshot_date date, rows int, label int"
        )
        columns = [
            "snapshot_date",
            f"rows AS {layer}_rows",
            *(["label AS default_rows"] if layer == "label" else []),
        ]
        return df.selectExpr(*columns).union(zero_counts_df.selectExpr(*columns))

    combined_df = union_all(build_count_rows(*item) for item in tables.items())
    return combined_df.groupBy("snapshot_date").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )


def backfill_report(mart: LabelMart, definition: LabelDefinition) -> DataFrame:
    """Return the :func:`layer_report` with the backfill run that completed each date."""
    checkpoint_log = mart.backfilled(definition)
    runs_df = (
        checkpoint_log.read()
        if checkpoint_log.batch_ids()
        else create_small_df(mart.spark, [], _BACKFILL_SCHEMA)
    )
    return layer_report(mart, definition).join(runs_df, "snapshot_date", "left")


def reprocess_affected_dates(
    mart: LabelMart,
    ledger_df: DataFrame,
    new_df: DataFrame,
    definition: LabelDefinition,
) -> DataFrame:
    """Rebuild only the dates present in ``new_df`` and report their label counts before and after.

    ``ledger_df`` must be the full source, including the new rows, which makes reprocessing idempotent.
    """
    snapshot_date = iso_date("snapshot_date").alias("snapshot_date")
    new_row_counts = (
        filter_by_dates(new_df, None).groupBy(snapshot_date).count().collect()
    )
    dates = [row.snapshot_date for row in new_row_counts]

    def get_label_counts(suffix: str) -> DataFrame:
        counts_df = count_labels(mart.labels(definition).read(dates), "snapshot_date")
        return materialize(
            counts_df.toDF("snapshot_date", f"labels_{suffix}", f"defaults_{suffix}")
        )

    before_df = get_label_counts("before")
    run_label_pipeline(mart, ledger_df, definition, dates)
    return (
        create_small_df(
            mart.spark, new_row_counts, "snapshot_date date, new_rows bigint"
        )
        .join(before_df, "snapshot_date", "left")
        .join(get_label_counts("after"), "snapshot_date", "left")
        .select(
            "snapshot_date",
            "new_rows",
            "labels_before",
            "labels_after",
            "defaults_before",
            "defaults_after",
        )
        .fillna(0)
    )


def _dates_to_build(
    source: SnapshotTable, target: SnapshotTable, dates: Dates
) -> Collection[date | str]:
    """Return the dates to build, requiring their input to exist. If ``dates`` is None, all target dates are required."""
    source_dates = source.require(target.dates() if dates is None else dates)
    return source_dates if dates is None else dates


def _replace(
    table: SnapshotTable, rows: DataFrame, dates: Dates, rebalance: bool = True
) -> int:
    row_count = table.replace(rows, dates, rebalance)
    log.info(
        "%d rows stored in %s for %s dates",
        row_count,
        table.path,
        "all" if dates is None else len(dates),
    )
    return row_count
