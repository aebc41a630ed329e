"""Refresh the feature store from branch files with varying headers."""

from collections.abc import Mapping
from functools import partial

from lendmart.jobs.feature_refresh import (
    FeatureMart,
    TableStatus,
    write_bronze,
    refresh,
)
from lendmart.operators.columns import prefix_conflicting_columns
from lendmart.runtime import run_concurrently
from lendmart.sources import files, landing
from lendmart.sources.feeds import ARRIVAL_COLUMNS, FEEDS, Feed
from lendmart.sources.tables import ParquetTable


def rejected_files(mart: FeatureMart, feed: Feed) -> ParquetTable:
    """Return the table of files rejected by the feed's last load (``file_path``, ``missing_columns``)."""
    return ParquetTable(mart.spark, feed.path(files.join(mart.root, "rejected")))


def refresh_from_branches(
    mart: FeatureMart, sources: Mapping[str, str]
) -> list[TableStatus]:
    """Refresh all layers. ``sources`` maps each feed name to its folder of CSV files.

    Each bronze table has the union of the accepted files' columns, with nulls where a file lacks a column.
    A file missing a column required by the features is rejected entirely and recorded.
    """
    tasks = [
        partial(_ingest_branch_files, mart, feed, sources.get(feed.name))
        for feed in FEEDS
    ]
    return run_concurrently(mart.spark, tasks) + refresh(mart, start_at="silver")


def _ingest_branch_files(
    mart: FeatureMart, feed: Feed, folder: str | None
) -> TableStatus:
    raw_df = folder and landing.read_valid_files(
        mart.spark, folder, feed.columns, feed.required, rejected_files(mart, feed)
    )
    return write_bronze(
        mart,
        feed,
        (
            prefix_conflicting_columns(raw_df, ARRIVAL_COLUMNS, feed.name)
            if raw_df
            else None
        ),
    )
