"""Full refresh of the feature store: sources to bronze, bronze to silver, silver to gold.

Each stage reads only the previous stage's stored output and fully overwrites its own tables. Stages can
therefore run independently, and an interrupted refresh can resume from the stage where it stopped. A table
with a missing input is skipped and keeps its existing data.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.operators.quality import log_findings
from lendmart.operators.rows import add_timestamp, union_all
from lendmart.plans import anomalies, features, silver
from lendmart.runtime import run_concurrently, create_small_df
from lendmart.sources import files
from lendmart.sources.csv import read_csv
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
    Feed,
)
from lendmart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

SILVER_CLICKSTREAM = "silver_clickstream"
SILVER_PROFILE = "silver_profile"
SILVER_LOANS = "silver_loans"
FEATURE_STORE = "gold_feature_store"

STAGES = ("bronze", "silver", "gold")

# Maps each table to its layer, in build order.
LAYERS = {
    **{feed.name: "bronze" for feed in FEEDS},
    **dict.fromkeys((SILVER_CLICKSTREAM, SILVER_PROFILE, SILVER_LOANS), "silver"),
    FEATURE_STORE: "gold",
}


@dataclass(frozen=True)
class FeatureMart:
    """Feature pipeline tables under one root. ``bronze_dir`` points to external, read-only bronze tables."""

    spark: SparkSession
    root: str
    bronze_dir: str | None = None

    def table(self, name: str) -> ParquetTable:
        if LAYERS[name] == "bronze" and self.bronze_dir:
            return ParquetTable(
                self.spark, files.join(self.bronze_dir, f"{name}.parquet"), foreign=True
            )
        return ParquetTable(
            self.spark, files.join(self.root, LAYERS[name], f"{name}.parquet")
        )


class TableStatus(NamedTuple):
    """Outcome of a run for one table: ``written``, with a row count, or ``skipped``."""

    layer: str
    table_name: str
    status: str
    row_count: int | None


def status_report(spark: SparkSession, statuses: Sequence[TableStatus]) -> DataFrame:
    return create_small_df(
        spark,
        statuses,
        "layer string, table_name string, status string, row_count bigint",
    )


def table_count_report(mart: FeatureMart) -> DataFrame:
    """Return the row count and distinct customer count of each stored table."""
    return union_all(
        mart.table(name)
        .read()
        .select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
        )
        for name, layer in LAYERS.items()
    )


def refresh(
    mart: FeatureMart,
    sources: Mapping[str, str] | None = None,
    start_at: str = STAGES[0],
    stop_after: str = STAGES[-1],
    multiline: bool = False,
    every_click_date: bool = False,
) -> list[TableStatus]:
    """Run the stages in order. ``sources`` maps feed names to CSV files or folders; files must have a header."""
    if start_at not in STAGES or stop_after not in STAGES[STAGES.index(start_at) :]:
        raise ValueError(
            f"cannot run from {start_at!r} to {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    stage_runners = {
        "bronze": partial(run_bronze, mart, sources or {}, multiline),
        "silver": partial(run_silver, mart),
        "gold": partial(run_gold, mart, every_click_date),
    }
    statuses = []
    for stage in STAGES[STAGES.index(start_at) : STAGES.index(stop_after) + 1]:
        log.info("%s stage started", stage)
        statuses += stage_runners[stage]()
    return statuses


def run_bronze(
    mart: FeatureMart, sources: Mapping[str, str], multiline: bool = False
) -> list[TableStatus]:
    """Ingest each feed's CSV source into bronze as string columns."""
    if unknown_feeds := set(sources).difference(feed.name for feed in FEEDS):
        raise ValueError(f"unknown feeds: {', '.join(sorted(unknown_feeds))}")

    def ingest_feed(feed: Feed) -> TableStatus:
        path = sources.get(feed.name)
        has_data = path is not None and files.has_data(mart.spark, path)
        return write_bronze(
            mart, feed, read_csv(mart.spark, path, multiline) if has_data else None
        )

    return run_concurrently(mart.spark, [partial(ingest_feed, feed) for feed in FEEDS])


def write_bronze(
    mart: FeatureMart, feed: Feed, raw_df: DataFrame | None
) -> TableStatus:
    """Overwrite a feed's bronze table with its raw rows and an ingestion timestamp.

    The table is skipped if ``raw_df`` is None (a missing source) or has no columns (e.g. an empty file).
    """
    if mart.bronze_dir:
        raise ValueError(
            f"the bronze tables in {mart.bronze_dir} are not this mart's to replace"
        )
    if raw_df is None or not raw_df.columns:
        return _skip_table(feed.name, "its source", logging.WARNING)
    return _write_table(mart, feed.name, add_timestamp(raw_df, INGESTED_AT))


def run_silver(mart: FeatureMart) -> list[TableStatus]:
    builders = (build_silver_clickstream, build_silver_profile, build_silver_loans)
    return run_concurrently(
        mart.spark, [partial(builder, mart) for builder in builders]
    )


def build_silver_clickstream(mart: FeatureMart) -> TableStatus:
    return _build_table(
        mart,
        SILVER_CLICKSTREAM,
        [CLICKSTREAM.name],
        partial(silver.silver_clicks, sieved=True),
    )


def build_silver_loans(mart: FeatureMart) -> TableStatus:
    return _build_table(
        mart, SILVER_LOANS, [LEDGER.name], partial(silver.silver_loans, sieved=True)
    )


def build_silver_profile(
    mart: FeatureMart, repairs: silver.ImputationStats | None = None
) -> TableStatus:
    """Log the anomaly rates of both profile feeds, then apply imputation and merge them."""

    def check_and_build_profile(
        attributes_df: DataFrame, financials_df: DataFrame
    ) -> DataFrame:
        typed_dfs = silver.typed_attributes(attributes_df), silver.typed_financials(
            financials_df
        )
        log_anomalies = partial(
            log_findings, anomalies.compute_overall_rates(*typed_dfs)
        )
        _, profile_df = run_concurrently(
            mart.spark,
            [log_anomalies, partial(silver.silver_profile, *typed_dfs, repairs)],
        )
        return profile_df

    return _build_table(
        mart,
        SILVER_PROFILE,
        [ATTRIBUTES.name, FINANCIALS.name],
        check_and_build_profile,
    )


def run_gold(mart: FeatureMart, every_click_date: bool = False) -> list[TableStatus]:
    transform = partial(features.feature_store, every_click_date=every_click_date)
    return [
        _build_table(
            mart,
            FEATURE_STORE,
            [SILVER_LOANS, SILVER_PROFILE, SILVER_CLICKSTREAM],
            transform,
            logging.ERROR,
        )
    ]


def _build_table(
    mart: FeatureMart,
    name: str,
    inputs: Sequence[str],
    transform: Callable[..., DataFrame],
    skip_log_level: int = logging.WARNING,
) -> TableStatus:
    if missing_inputs := [table for table in inputs if not mart.table(table).exists()]:
        return _skip_table(name, " and ".join(missing_inputs), skip_log_level)
    return _write_table(
        mart, name, transform(*(mart.table(table).read() for table in inputs))
    )


def _write_table(mart: FeatureMart, name: str, df: DataFrame) -> TableStatus:
    row_count = mart.table(name).replace(df)
    log.info("%s table %s written with %d rows", LAYERS[name], name, row_count)
    return TableStatus(LAYERS[name], name, "written", row_count)


def _skip_table(name: str, missing_inputs: str, log_level: int) -> TableStatus:
    log.log(
        log_level,
        "%s table %s skipped for lack of %s",
        LAYERS[name],
        name,
        missing_inputs,
    )
    return TableStatus(LAYERS[name], name, "skipped", None)
