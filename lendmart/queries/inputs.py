"""Access to a directory of feed tables and the derived DataFrames that queries use as inputs."""

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lendmart.jobs.feature_refresh import FeatureMart
from lendmart.jobs.label_runs import LabelMart
from lendmart.model import examples
from lendmart.operators.columns import select_columns
from lendmart.plans import features, labels, portfolio, silver
from lendmart.policy import STANDARD_LABEL
from lendmart.runtime import run_concurrently, materialize, create_scratch_dir
from lendmart.sources import csv, files
from lendmart.sources.feeds import (
    ARRIVAL_COLUMNS,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_SNAPSHOT_KEY,
    FEEDS,
    FINANCIALS,
    LEDGER,
    LOAN_SNAPSHOT_KEY,
    Feed,
)
from lendmart.sources.tables import ParquetTable


def export_csv(
    spark: SparkSession, feed_dfs: Mapping[Feed, DataFrame], output_dir: str
) -> dict[str, str]:
    """Write feeds as CSV files with headers for the ingestion jobs, and return their paths by feed name."""
    paths = {feed.name: files.join(output_dir, feed.name) for feed in feed_dfs}
    # Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
    write = partial(csv.write_csv, gzip=True)
    run_concurrently(
        spark,
        [
            partial(write, df.drop(*ARRIVAL_COLUMNS), paths[feed.name])
            for feed, df in feed_dfs.items()
        ],
    )
    return paths


class FeedFolder:
    """Provides the feeds under ``data_dir``, DataFrames derived from them, and a scratch directory for output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[Feed, DataFrame] = {}

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows, including delivery timestamps."""
        if feed not in self._tables:
            self._tables[feed] = self.spark.read.parquet(feed.path(self.data_dir))
        return self._tables[feed]

    def text(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows without the arrival metadata columns."""
        return self.raw(feed).drop(*ARRIVAL_COLUMNS)

    @cached_property
    def landed_lines(self) -> DataFrame:
        return self.spark.read.parquet(
            files.join(self.data_dir, "landing_lines.parquet")
        )

    @cached_property
    def _scratch_root(self) -> str:
        return create_scratch_dir(self.spark)

    def scratch(self, name: str) -> str:
        return files.join(self._scratch_root, name)

    def scratch_table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.scratch(name))

    def csv_sources(self, feeds: Sequence[Feed] = FEEDS) -> dict[str, str]:
        return export_csv(
            self.spark,
            {feed: self.raw(feed) for feed in feeds},
            self.scratch("sources"),
        )

    def ledger_from_csv(self) -> DataFrame:
        return csv.read_csv(
            self.spark, self.csv_sources([LEDGER])[LEDGER.name], multiline=True
        )

    @cached_property
    def feature_mart(self) -> FeatureMart:
        """A mart that uses ``data_dir`` as its bronze layer. Use it only for the silver and gold stages."""
        return FeatureMart(
            self.spark, self.scratch("features"), bronze_dir=self.data_dir
        )

    @cached_property
    def label_mart(self) -> LabelMart:
        return LabelMart(self.spark, self.scratch("labels"))

    @cached_property
    def typed_profiles(self) -> tuple[DataFrame, DataFrame]:
        return silver.typed_attributes(self.raw(ATTRIBUTES)), silver.typed_financials(
            self.raw(FINANCIALS)
        )

    @cached_property
    def profile(self) -> DataFrame:
        return silver.silver_profile(*self.typed_profiles)

    @cached_property
    def profile_days(self) -> DataFrame:
        """The silver profile keys. Imputation does not affect them, so no statistics are fitted."""
        return silver.silver_profile(
            *self.typed_profiles, silver.ImputationStats(None, None, None)
        ).select(*CUSTOMER_SNAPSHOT_KEY)

    @cached_property
    def clicks(self) -> DataFrame:
        return silver.silver_clicks(self.raw(CLICKSTREAM))

    @cached_property
    def sieved_clicks(self) -> DataFrame:
        """The same rows as :attr:`clicks`, with a duplicate-key pre-scan that pays off when all measures are read."""
        return silver.silver_clicks(self.raw(CLICKSTREAM), sieved=True)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.text(LEDGER)

    @cached_property
    def loans(self) -> DataFrame:
        return silver.silver_loans(self.ledger)

    @cached_property
    def loan_rows(self) -> DataFrame:
        """The silver ledger before deduplication. Saves a shuffle for plans that aggregate it anyway."""
        return silver.drop_invalid_keys(silver.typed_loans(self.ledger))

    @cached_property
    def delinquency(self) -> DataFrame:
        return portfolio.compute_loan_delinquency(self.loans)

    @cached_property
    def snapshots(self) -> DataFrame:
        return labels.ledger_snapshots(self.ledger)

    @cached_property
    def labels(self) -> DataFrame:
        return labels.build_default_labels(self.snapshots, STANDARD_LABEL)

    def with_features(self, loans_df: DataFrame) -> DataFrame:
        """Add the feature store columns to a subset of silver loan rows."""
        return features.feature_store(
            self.loan_rows, self.profile, self.sieved_clicks, loans_df
        )

    @cached_property
    def openings(self) -> DataFrame:
        """The earliest silver row and the label of each loan in the training set."""
        return materialize(examples.labelled_openings(self.ledger, STANDARD_LABEL))

    @cached_property
    def examples(self) -> DataFrame:
        """The training set. Each loan's earliest row is selected first to avoid joining features to every row."""
        run_concurrently(
            self.spark,
            [lambda: self.openings, lambda: self.profile, lambda: self.sieved_clicks],
        )
        return examples.select_training_columns(self.with_features(self.openings))

    def profile_examples(self, columns: Sequence[str]) -> DataFrame:
        """Return the training set loans with the given profile columns, without reading the clickstream."""
        loans_df = self.openings.select(*LOAN_SNAPSHOT_KEY, *examples.LABEL_COLUMNS)
        return features.attach_profile(
            loans_df, select_columns(self.profile, (*CUSTOMER_SNAPSHOT_KEY, *columns))
        )
