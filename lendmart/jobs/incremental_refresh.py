"""Incrementally refresh the feature store from batches of new and late-arriving rows, matching a full refresh.

A silver row affects only its own customer's features, from its snapshot date onward. Each batch therefore
yields a set of customers and their earliest affected dates, and only those rows are rebuilt. The medians and
the income cap are the exception because they are computed over all customers: when they change, rows whose
imputed or capped values change are rebuilt too. Raw strings are parsed once at ingestion, and the statistics
are computed from value counts.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.jobs.feature_refresh import (
    FEATURE_STORE,
    LAYERS,
    SILVER_CLICKSTREAM,
    SILVER_LOANS,
    SILVER_PROFILE,
)
from lendmart.jobs.silver_merges import silver_table
from lendmart.operators.changes import get_changed_rows
from lendmart.operators.columns import select_columns
from lendmart.operators.dedup import build_key_filter
from lendmart.operators.quantiles import quantiles_from_counts, count_values
from lendmart.operators.rows import add_timestamp, union_all
from lendmart.operators.sieve import KeyBloomFilter, hash_key
from lendmart.operators.skew import build_skew_safe_join
from lendmart.plans import features, silver
from lendmart.runtime import run_concurrently, materialize, create_small_df
from lendmart.sources import files
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_SNAPSHOT_KEY,
    FEEDS,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
    LOAN_SNAPSHOT_KEY,
    Feed,
)
from lendmart.sources.merged import (
    MONTH_COLUMN,
    MergedTable,
    MonthPartitionedLog,
    min_month_filter,
    make_key_filter,
)
from lendmart.sources.tables import BatchLog

log = logging.getLogger(__name__)

_PARSERS = {
    LEDGER: silver.typed_loans,
    ATTRIBUTES: silver.typed_attributes,
    FINANCIALS: silver.typed_financials,
    CLICKSTREAM: silver.typed_clicks,
}
_PROFILE_FEEDS = (ATTRIBUTES, FINANCIALS)


@dataclass(frozen=True)
class IncrementalMart:
    """Incremental pipeline tables. Bronze has one folder per batch; batches are upserted into silver and gold."""

    spark: SparkSession
    root: str

    def bronze(self, feed: Feed) -> BatchLog:
        return BatchLog(self.spark, files.join(self.root, "bronze", feed.name))

    def reviews(self, feed: Feed) -> MonthPartitionedLog:
        """Return a profile feed's typed history. All rows are retained because deduplication depends on imputation."""
        return MonthPartitionedLog(
            self.spark, files.join(self.root, "silver", feed.name)
        )

    def table(self, name: str) -> MergedTable:
        """Return a silver or gold table. Full snapshots are too large for an extra shuffle on write."""
        path = files.join(self.root, LAYERS[name], name)
        if feed := {SILVER_LOANS: LEDGER, SILVER_CLICKSTREAM: CLICKSTREAM}.get(name):
            return replace(silver_table(self.spark, path, feed), gather_states=False)
        return MergedTable(
            self.spark,
            path,
            CUSTOMER_SNAPSHOT_KEY if name == SILVER_PROFILE else LOAN_SNAPSHOT_KEY,
            gather_states=False,
        )

    @property
    def tallies(self) -> BatchLog:
        """Per-batch value counts for the imputed and capped columns."""
        return BatchLog(self.spark, files.join(self.root, "tallies"))

    @property
    def repairs(self) -> BatchLog:
        """Imputation statistics after each batch. They are written last and act as the batch's commit marker."""
        return BatchLog(self.spark, files.join(self.root, "repairs"))

    def feature_store(self) -> DataFrame:
        """Return the current features, with ``change_type`` showing how the last batch affected each row."""
        in_last_batch = F.col("changed_in_batch") == max(
            self.repairs.batch_ids(), default=None
        )
        change_type = F.when(in_last_batch, F.col("change_type")).otherwise("unchanged")
        return (
            self.table(FEATURE_STORE)
            .read()
            .withColumn("change_type", change_type)
            .drop("changed_in_batch")
        )


def apply_batch(
    mart: IncrementalMart, batch_id: int, rows: Mapping[Feed, DataFrame]
) -> bool:
    """Process a batch of raw rows through all layers. The first batch creates them, and feeds may be omitted.

    Batch IDs must increase, and an interrupted batch must be retried before the next one. Returns False
    without making changes if the batch is already committed.
    """
    committed_ids = mart.repairs.batch_ids()
    if batch_id in committed_ids:
        log.info("batch %d is already applied", batch_id)
        return False
    ingested_ids = {
        ingested_id for feed in FEEDS for ingested_id in mart.bronze(feed).batch_ids()
    }
    if uncommitted_ids := ingested_ids.difference(committed_ids, [batch_id]):
        raise ValueError(
            f"batch {min(uncommitted_ids)} was stopped and must be applied again first"
        )
    if committed_ids and batch_id < committed_ids[-1]:
        raise ValueError(f"batch {batch_id} cannot follow batch {committed_ids[-1]}")

    def ingest_feed(feed: Feed) -> DataFrame:
        has_input = feed in rows and rows[feed].columns
        raw_df = (
            rows[feed]
            if has_input
            else create_small_df(mart.spark, [], feed.text_schema)
        )
        table = mart.bronze(feed).batch(batch_id)
        row_count = table.replace(add_timestamp(raw_df, INGESTED_AT))
        log.info("batch %d brings %d %s rows", batch_id, row_count, feed.name)
        return _PARSERS[feed](table.read())

    new = dict(
        zip(
            FEEDS,
            run_concurrently(
                mart.spark, [partial(ingest_feed, feed) for feed in FEEDS]
            ),
        )
    )
    previous_stats = (
        silver.ImputationStats(*mart.repairs.batch(committed_ids[-1]).read().first())
        if committed_ids
        else None
    )
    merge_tasks = [
        partial(_update_profile, mart, batch_id, new, previous_stats),
        partial(mart.table(SILVER_LOANS).merge, silver.drop_invalid_keys(new[LEDGER])),
        partial(
            mart.table(SILVER_CLICKSTREAM).merge,
            silver.drop_invalid_keys(new[CLICKSTREAM]),
        ),
    ]
    stats, profile_keys_df = run_concurrently(mart.spark, merge_tasks)[0]

    if committed_ids:
        changed_count = _update_features(
            mart, batch_id, _keys(profile_keys_df, new[LEDGER], new[CLICKSTREAM])
        )
    else:
        changed_count = _build_features(mart, batch_id)
    log.info("batch %d changed %d feature rows", batch_id, changed_count)

    mart.repairs.write(
        create_small_df(mart.spark, [stats], silver.IMPUTATION_STATS_SCHEMA), batch_id
    )
    return True


def _keys(*typed_dfs: DataFrame) -> DataFrame:
    return silver.drop_invalid_keys(
        union_all(df.select(*CUSTOMER_SNAPSHOT_KEY) for df in typed_dfs)
    )


def _refit_repairs(
    mart: IncrementalMart, batch_id: int, new: Mapping[Feed, DataFrame]
) -> silver.ImputationStats:
    values_df = union_all(
        select_columns(new[feed], feed.required) for feed in _PROFILE_FEEDS
    )
    mart.tallies.write(
        count_values(values_df, [column for column, _ in silver.IMPUTATION_QUANTILES]),
        batch_id,
    )
    return silver.ImputationStats(
        *quantiles_from_counts(mart.tallies.read(), silver.IMPUTATION_QUANTILES)
    )


def _find_affected_reviews(
    mart: IncrementalMart, before: silver.ImputationStats, after: silver.ImputationStats
) -> list[DataFrame]:
    """Return the stored profile rows affected by changed statistics. Feeds with unchanged statistics are not read."""

    def values_differ(old: dict[str, Column], new: dict[str, Column]) -> Column:
        return F.array(*old.values()) != F.array(*new.values())

    predicates = {}
    if before.age_median != after.age_median:
        predicates[ATTRIBUTES] = values_differ(
            before.attribute_columns(), after.attribute_columns()
        )
    if (before.loan_count_median, before.income_cap) != (
        after.loan_count_median,
        after.income_cap,
    ):
        predicates[FINANCIALS] = values_differ(
            before.financial_columns(), after.financial_columns()
        )
    return [
        mart.reviews(feed).read().filter(predicate)
        for feed, predicate in predicates.items()
    ]


def _update_profile(
    mart: IncrementalMart,
    batch_id: int,
    new: Mapping[Feed, DataFrame],
    previous: silver.ImputationStats | None,
) -> tuple[silver.ImputationStats, DataFrame]:
    """Refit the imputation statistics and rebuild affected profiles. Return the statistics and the rebuilt keys."""
    write_tasks = [
        partial(mart.reviews(feed).write, silver.drop_invalid_keys(new[feed]), batch_id)
        for feed in _PROFILE_FEEDS
    ]
    stats = run_concurrently(
        mart.spark, [partial(_refit_repairs, mart, batch_id, new), *write_tasks]
    )[0]
    feed_dfs = [new[feed] for feed in _PROFILE_FEEDS]
    keys_df = _keys(*feed_dfs)
    if previous is not None:
        keys_df = materialize(
            _keys(keys_df, *_find_affected_reviews(mart, previous, stats)).distinct()
        )
        key_filter = make_key_filter(keys_df)
        feed_dfs = [
            key_filter(
                silver.reorder_feed_columns(mart.reviews(feed).read(), feed)
            ).drop(MONTH_COLUMN)
            for feed in _PROFILE_FEEDS
        ]
    mart.table(SILVER_PROFILE).append(silver.silver_profile(*feed_dfs, stats))
    return stats, keys_df


def _with_batch_id(changes_df: DataFrame, batch_id: int) -> DataFrame:
    return changes_df.withColumn("changed_in_batch", F.lit(batch_id).cast("bigint"))


def _silver_tables(mart: IncrementalMart) -> list[MergedTable]:
    return [
        mart.table(name) for name in (SILVER_LOANS, SILVER_PROFILE, SILVER_CLICKSTREAM)
    ]


def _build_features(mart: IncrementalMart, batch_id: int) -> int:
    features_df = features.feature_store(
        *(table.read() for table in _silver_tables(mart))
    )
    return mart.table(FEATURE_STORE).append(
        _with_batch_id(
            features_df.withColumn("change_type", F.lit("inserted")), batch_id
        )
    )


def _update_features(
    mart: IncrementalMart, batch_id: int, affected_keys_df: DataFrame
) -> int:
    """Rebuild each affected customer's features from their earliest affected date and upsert the changed rows."""
    stale_df = materialize(
        affected_keys_df.groupBy("customer_id").agg(
            F.min("snapshot_date").alias("stale_from")
        )
    )
    earliest_date = stale_df.agg(F.min("stale_from")).first()[0]
    if earliest_date is None:
        return 0
    # False positives from the customer and key filters are harmless because they match no target rows.
    customer_filter = build_key_filter(stale_df, "customer_id", exact=False)
    month_filter = min_month_filter(earliest_date)
    loans_df = mart.table(SILVER_LOANS).read(
        lambda rows: customer_filter(rows.filter(month_filter)), many=True
    )
    stale_loans_df = build_skew_safe_join(stale_df, "customer_id", "inner")(
        loans_df
    ).filter("snapshot_date >= stale_from")
    read_tasks = [
        partial(table.read, customer_filter, many=True)
        for table in _silver_tables(mart)
    ]
    materialize_targets = partial(
        materialize, select_columns(stale_loans_df, loans_df.columns)
    )
    target_df, *history_dfs = run_concurrently(
        mart.spark, [materialize_targets, *read_tasks]
    )
    rebuilt_df = features.feature_store(*history_dfs, rows=target_df)
    store = mart.table(FEATURE_STORE)
    bloom_filter = KeyBloomFilter(target_df, hash_key(LOAN_SNAPSHOT_KEY))
    existing_df = store.read(
        lambda rows: bloom_filter.caught(rows.filter(month_filter))
    )
    return store.append(
        _with_batch_id(
            get_changed_rows(existing_df, rebuilt_df, LOAN_SNAPSHOT_KEY), batch_id
        )
    )
