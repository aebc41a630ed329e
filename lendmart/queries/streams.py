"""Queries that replay the feeds through each streaming job, with restarts, and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.jobs.modelling import load_model
from lendmart.jobs.silver_merges import silver_table
from lendmart.plans import features
from lendmart.policy import STANDARD_LABEL
from lendmart.queries.inputs import FeedFolder
from lendmart.queries.model import stored_scorecard
from lendmart.runtime import run_concurrently
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
    LOAN_KEY,
    Feed,
)
from lendmart.sources.histories import HistoryTable
from lendmart.sources.tables import BatchLog, ChangeLog
from lendmart.streaming import clicks, ledger, profiles
from lendmart.streaming.running import replay


def _replay_feeds(
    folder: FeedFolder, job: partial, *feeds: Feed, as_csv: bool = False
) -> None:
    replay(
        job,
        [folder.raw(feed) for feed in feeds],
        folder.scratch("replay"),
        as_csv=as_csv,
    )


def stored_profiles(folder: FeedFolder) -> HistoryTable:
    history = HistoryTable(folder.scratch_table("profile_history"))
    history.replace(features.profile_history(folder.profile))
    return history


def stored_clicks(folder: FeedFolder) -> HistoryTable:
    history = HistoryTable(folder.scratch_table("click_history"))
    history.replace(
        features.click_history(features.build_click_features(folder.sieved_clicks))
    )
    return history


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze ledger ingested from a stream of CSV files."""
    folder = FeedFolder(spark, data_dir)
    bronze = folder.scratch_table("bronze")
    _replay_feeds(folder, partial(ledger.ingest, bronze=bronze), LEDGER, as_csv=True)
    return bronze.read().drop(INGESTED_AT)


def stream_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default labels appended as loans reach six months on book."""
    folder = FeedFolder(spark, data_dir)
    label_store = folder.label_mart.labels(STANDARD_LABEL)
    _replay_feeds(
        folder,
        partial(ledger.append_labels, store=label_store, definition=STANDARD_LABEL),
        LEDGER,
    )
    return label_store.read()


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per loan that reached 30 days past due, with its first and last default dates and maximum DPD."""
    folder = FeedFolder(spark, data_dir)
    alerts = ChangeLog(spark, folder.scratch("alerts"), LOAN_KEY)
    _replay_feeds(folder, partial(ledger.default_alerts, alerts=alerts), LEDGER)
    return alerts.read()


def stream_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed ledger row enriched with profile and click features as of its snapshot date."""
    folder = FeedFolder(spark, data_dir)
    profile_history, click_history = run_concurrently(
        spark, [partial(stored_profiles, folder), partial(stored_clicks, folder)]
    )
    enriched = BatchLog(spark, folder.scratch("enriched"))
    _replay_feeds(
        folder,
        partial(
            ledger.enrich,
            profile=profile_history,
            clicks=click_history,
            enriched=enriched,
        ),
        LEDGER,
    )
    return features.pack_clicks(enriched.read())


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's probability of default, predicted by the stored scorecard when its origination row arrives."""
    folder = FeedFolder(spark, data_dir)
    profile_history, scorecard = run_concurrently(
        spark, [partial(stored_profiles, folder), partial(stored_scorecard, folder)]
    )
    scores = BatchLog(spark, folder.scratch("scores"))
    _replay_feeds(
        folder,
        partial(
            ledger.score_openings,
            profile=profile_history,
            model=load_model(scorecard),
            scores=scores,
        ),
        LEDGER,
    )
    return scores.read()


def stream_silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver clicks, updated incrementally from the clickstream."""
    folder = FeedFolder(spark, data_dir)
    table = silver_table(spark, folder.scratch("clicks"), CLICKSTREAM)
    _replay_feeds(folder, partial(clicks.keep_silver_clicks, table=table), CLICKSTREAM)
    return table.read()


def stream_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest 90-day click features, updated incrementally from the clickstream."""
    folder = FeedFolder(spark, data_dir)
    table = silver_table(spark, folder.scratch("clicks"), CLICKSTREAM)
    click_features = ChangeLog(spark, folder.scratch("features"), ["customer_id"])
    _replay_feeds(
        folder,
        partial(clicks.keep_click_features, table=table, features=click_features),
        CLICKSTREAM,
    )
    return click_features.read()


def stream_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profiles joined from the attributes and financials streams, with later corrections applied."""
    folder = FeedFolder(spark, data_dir)
    tables = profiles.ProfileTables(spark, folder.scratch("profiles"))
    _replay_feeds(
        folder, partial(profiles.join_profiles, tables=tables), ATTRIBUTES, FINANCIALS
    )
    return tables.profiles.read()


def stream_anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly rates and severity levels for the profile feeds by delivery date."""
    folder = FeedFolder(spark, data_dir)
    rates = ChangeLog(spark, folder.scratch("rates"), profiles.ANOMALY_RATE_KEY)
    _replay_feeds(
        folder, partial(profiles.monitor_anomalies, rates=rates), ATTRIBUTES, FINANCIALS
    )
    return rates.read()
