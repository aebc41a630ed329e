"""Streaming jobs over raw, string-typed ledger rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendmart.model.logistic import LogisticModel
from lendmart.operators.asof import asof_join
from lendmart.operators.rows import drop_null_keys, add_timestamp
from lendmart.plans import features, silver
from lendmart.plans.labels import build_default_labels, ledger_snapshots
from lendmart.policy import STANDARD_LABEL, LabelDefinition
from lendmart.runtime import run_concurrently, materialize
from lendmart.sources.feeds import (
    CUSTOMER_SNAPSHOT_KEY,
    INGESTED_AT,
    LOAN_KEY,
    LOAN_SNAPSHOT_KEY,
)
from lendmart.sources.histories import HistoryTable
from lendmart.sources.snapshots import SnapshotTable
from lendmart.sources.tables import BatchLog, ChangeLog, ParquetTable


def ingest(rows: DataFrame, bronze: ParquetTable) -> DataStreamWriter:
    """Append every row to a bronze table exactly once, with its micro-batch time as the ingestion timestamp."""
    return (
        add_timestamp(rows, INGESTED_AT)
        .writeStream.format("parquet")
        .option("path", bronze.path)
    )


def append_labels(
    ledger: DataFrame, store: SnapshotTable, definition: LabelDefinition
) -> DataStreamWriter:
    """Label loans as they reach the target month on book. Late labels go to their own snapshot date partition."""
    labels = build_default_labels(ledger_snapshots(ledger), definition)
    return (
        labels.writeStream.format("parquet")
        .partitionBy("snapshot_date")
        .option("path", store.path)
    )


def default_alerts(
    ledger: DataFrame, alerts: ChangeLog, dpd: int = STANDARD_LABEL.dpd
) -> DataStreamWriter:
    """Publish each micro-batch's new and updated default alerts to a change log keyed by loan.

    An alert records the first and last dates a loan was at least ``dpd`` days past due, and its maximum DPD.
    Alerts are never retracted and any late-arriving row may update them, so there is no watermark. The state is
    one small row per delinquent loan.
    """
    delinquent = drop_null_keys(ledger_snapshots(ledger), LOAN_KEY).filter(
        F.col("dpd") >= dpd
    )
    per_loan = delinquent.groupBy(*LOAN_KEY).agg(
        F.min("snapshot_date").alias("first_default_date"),
        F.max("snapshot_date").alias("last_default_date"),
        F.max("dpd").alias("worst_dpd"),
    )
    return per_loan.writeStream.outputMode("update").foreachBatch(alerts.publish)


def enrich(
    ledger: DataFrame, profile: HistoryTable, clicks: HistoryTable, enriched: BatchLog
) -> DataStreamWriter:
    """Append each ledger row with a valid key, enriched with profile and click features as of its snapshot date.

    ``profile`` and ``clicks`` hold the output of ``features.profile_history`` and ``features.click_history``.
    """

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        histories = run_concurrently(
            batch.sparkSession,
            [partial(table.rows_for, batch) for table in (profile, clicks)],
        )
        enriched.write(features.attach_histories(batch, *histories), batch_id)

    return (
        silver.drop_invalid_keys(silver.typed_loans(ledger))
        .select(*LOAN_SNAPSHOT_KEY)
        .writeStream.foreachBatch(enrich_batch)
    )


def score_openings(
    ledger: DataFrame, profile: HistoryTable, model: LogisticModel, scores: BatchLog
) -> DataStreamWriter:
    """Append each loan's default probability at origination. The model's features must be profile columns."""

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        features_df = asof_join(
            batch,
            [profile.rows_for(batch).select(*CUSTOMER_SNAPSHOT_KEY, *model.features)],
            *CUSTOMER_SNAPSHOT_KEY
        )
        scores.write(
            model.score(features_df).select(*LOAN_SNAPSHOT_KEY, "probability"), batch_id
        )

    originations = silver.drop_invalid_keys(silver.typed_loans(ledger)).filter(
        "installment_num = 0"
    )
    return originations.select(*LOAN_SNAPSHOT_KEY).writeStream.foreachBatch(score_batch)
