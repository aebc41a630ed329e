"""Tests for streaming jobs with out-of-order input and a replay of the last batch to simulate crash recovery."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from lendmart.jobs.label_runs import LabelMart
from lendmart.jobs.silver_merges import silver_table
from lendmart.model.logistic import LogisticModel
from lendmart.plans import features
from lendmart.policy import STANDARD_LABEL
from lendmart.queries import features_sql, labels_sql, steps_sql, streams, streams_sql
from lendmart.queries.inputs import FeedFolder
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    DELIVERED_AT,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
    LOAN_KEY,
)
from lendmart.sources.tables import BatchLog, ChangeLog, ParquetTable
from lendmart.streaming import clicks, ledger, profiles
from lendmart.streaming.running import run_available_now
from tests.support import assert_matches_sql


@pytest.fixture
def run_roughly(spark, tmp_path, odd_data_dir):
    """Return a runner that delivers each feed to a job in two batches, then replays the last batch.

    The first feed's later half arrives before its earlier half. A second feed arrives in the opposite order.
    """
    feed_folder = FeedFolder(spark, odd_data_dir)
    checkpoint = tmp_path / "checkpoint"
    is_later = F.col(DELIVERED_AT) >= "2025-01-01"

    def run(job, *feeds):
        for batch_filters in ((is_later, ~is_later), (~is_later, is_later)):
            input_streams = []
            for feed, batch_filter in zip(feeds, batch_filters):
                feed_folder.raw(feed).filter(batch_filter).write.parquet(
                    feed.path(tmp_path), mode="append"
                )
                input_streams.append(
                    spark.readStream.schema(feed_folder.raw(feed).schema).parquet(
                        feed.path(tmp_path)
                    )
                )
            run_available_now(job(*input_streams), str(checkpoint))
        # Delete the last commit log entry so the restarted job treats that batch as incomplete and replays it.
        for commit_file in ("1", ".1.crc"):
            (checkpoint / "commits" / commit_file).unlink()
        run_available_now(job(*input_streams), str(checkpoint))
        assert (checkpoint / "commits" / "1").exists()

    return run


def test_ingest(spark, tmp_path, odd_data_dir, run_roughly):
    bronze = ParquetTable(spark, str(tmp_path / "bronze"))
    run_roughly(partial(ledger.ingest, bronze=bronze), LEDGER)
    assert_matches_sql(
        bronze.read().drop(INGESTED_AT), "SELECT * FROM loan_ledger", odd_data_dir
    )
    assert bronze.read().select(INGESTED_AT).distinct().count() == 2


def test_labels(spark, tmp_path, odd_data_dir, run_roughly):
    store = LabelMart(spark, str(tmp_path)).labels(STANDARD_LABEL)
    run_roughly(
        partial(ledger.append_labels, store=store, definition=STANDARD_LABEL), LEDGER
    )
    # Simulate an uncommitted orphan file left by a lost executor.
    store.read(["2024-07-01"]).drop("snapshot_date").write.parquet(
        store.folder("2024-07-01"), mode="append"
    )
    assert_matches_sql(store.read(), labels_sql.LABELS, odd_data_dir)
    assert_matches_sql(
        store.read(["2024-07-01"]), labels_sql.SINGLE_DATE_LABELS, odd_data_dir
    )


def test_alerts(spark, tmp_path, odd_data_dir, run_roughly):
    change_log = ChangeLog(spark, str(tmp_path / "log"), LOAN_KEY, batches_per_state=2)
    run_roughly(partial(ledger.default_alerts, alerts=change_log), LEDGER)
    assert change_log.changes.batch_ids() == [0, 1]
    assert_matches_sql(change_log.read(), streams_sql.DEFAULT_ALERTS, odd_data_dir)


def test_enrichment(spark, tmp_path, odd_data_dir, run_roughly):
    feed_folder = FeedFolder(spark, odd_data_dir)
    batch_log = BatchLog(spark, str(tmp_path / "log"))
    profile_df = streams.stored_profiles(feed_folder)
    rolling_clicks_df = streams.stored_clicks(feed_folder)
    run_roughly(
        partial(
            ledger.enrich,
            profile=profile_df,
            clicks=rolling_clicks_df,
            enriched=batch_log,
        ),
        LEDGER,
    )
    assert_matches_sql(
        features.pack_clicks(batch_log.read()),
        streams_sql.ENRICHED_LEDGER_ROWS,
        odd_data_dir,
    )


def test_scoring(spark, tmp_path, odd_data_dir, run_roughly):
    profile_df = streams.stored_profiles(FeedFolder(spark, odd_data_dir))
    batch_log = BatchLog(spark, str(tmp_path / "log"))
    model = LogisticModel(("age",), (-2.0, 0.05), examples=2, converged=True)
    run_roughly(
        partial(
            ledger.score_openings, profile=profile_df, model=model, scores=batch_log
        ),
        LEDGER,
    )
    expected_sql = f"""
        SELECT loan_id, customer_id, snapshot_date, 1 / (1 + exp(2 - 0.05 * age)) AS probability
        FROM ({steps_sql.LOANS_WITH_VALID_KEYS}) JOIN ({features_sql.FILLED_PROFILE}) USING (customer_id, snapshot_date)
        WHERE installment_num = 0
    """
    assert_matches_sql(batch_log.read(), expected_sql, odd_data_dir)


def test_clicks(spark, tmp_path, odd_data_dir, run_roughly):
    change_log = ChangeLog(spark, str(tmp_path / "log"), ["customer_id"])
    table = silver_table(spark, str(tmp_path / "clicks"), CLICKSTREAM)
    run_roughly(
        partial(clicks.keep_click_features, table=table, features=change_log),
        CLICKSTREAM,
    )
    assert_matches_sql(table.read(), features_sql.SILVER_CLICKS, odd_data_dir)
    assert_matches_sql(
        change_log.read(), streams_sql.CURRENT_CLICK_WINDOWS, odd_data_dir
    )


def test_profiles(spark, tmp_path, odd_data_dir, run_roughly):
    tables = profiles.ProfileTables(spark, str(tmp_path / "profiles"))
    run_roughly(partial(profiles.join_profiles, tables=tables), ATTRIBUTES, FINANCIALS)
    assert_matches_sql(
        tables.profiles.read(), streams_sql.LATEST_PROFILES, odd_data_dir
    )


def test_anomaly_rates(spark, tmp_path, odd_data_dir, run_roughly):
    change_log = ChangeLog(spark, str(tmp_path / "log"), profiles.ANOMALY_RATE_KEY)
    run_roughly(
        partial(profiles.monitor_anomalies, rates=change_log), ATTRIBUTES, FINANCIALS
    )
    assert_matches_sql(change_log.read(), streams_sql.DAILY_ANOMALY_RATES, odd_data_dir)
