"""Individual steps of the feature and label jobs, each run over a full feed.

Use these queries to trace an incorrect stored value to the step that introduced it.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions import credit, dates, parsing
from lendmart.operators import columns, rows, temporal
from lendmart.plans import features, labels, silver
from lendmart.policy import (
    CLICK_WINDOW_DAYS,
    LOAN_COUNT_RULE,
    OUT_OF_TIME_START,
    STANDARD_LABEL,
    LabelDefinition,
)
from lendmart.queries.inputs import FeedFolder
from lendmart.queries.labels import SNAPSHOT_DATE
from lendmart.sources.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    CUSTOMER_SNAPSHOT_KEY,
    FINANCIAL_MEASURES,
    FINANCIALS,
    INGESTED_AT,
    LEDGER,
    LOAN_SNAPSHOT_KEY,
)

# A stricter definition of default than the standard one: 90 days past due at 12 months on book.
YEAR_END_LABEL = LabelDefinition(dpd=90, mob=12)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze ledger table without transformations."""
    return FeedFolder(spark, data_dir).feature_mart.table(LEDGER.name).read()


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with the typed financials and read it back."""
    folder = FeedFolder(spark, data_dir)
    table = folder.scratch_table("financials")
    table.replace(silver.typed_financials(folder.raw(FINANCIALS)))
    return table.read()


def snapshot_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ledger rows with valid dates to one CSV extract per date and read them back."""
    folder = FeedFolder(spark, data_dir)
    folder.label_mart.extracts.replace(folder.ledger)
    return folder.label_mart.extracts.read()


def snapshot_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed ledger rows and their arrears columns to one Parquet snapshot per date and read them back."""
    folder = FeedFolder(spark, data_dir)
    folder.label_mart.snapshots.replace(folder.snapshots)
    return folder.label_mart.snapshots.read()


def snapshot_scan(
    spark: SparkSession, data_dir: str, day: date | str = SNAPSHOT_DATE
) -> DataFrame:
    """Write the snapshots and read back one date without listing files for other dates."""
    folder = FeedFolder(spark, data_dir)
    folder.label_mart.snapshots.replace(folder.snapshots)
    return folder.label_mart.snapshots.read([day])


def snapshot_filter(
    spark: SparkSession, data_dir: str, day: date | str = SNAPSHOT_DATE
) -> DataFrame:
    """Filter the raw ledger to one snapshot date."""
    return rows.filter_by_dates(FeedFolder(spark, data_dir).ledger, [day])


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw financial columns required by the silver layer."""
    return columns.select_columns(
        FeedFolder(spark, data_dir).raw(FINANCIALS), FINANCIALS.required
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw attributes without the arrival timestamp columns."""
    return FeedFolder(spark, data_dir).text(ATTRIBUTES)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and numeric columns from the typed financials."""
    typed_df = silver.typed_financials(FeedFolder(spark, data_dir).raw(FINANCIALS))
    return columns.select_columns(
        typed_df, (*CUSTOMER_SNAPSHOT_KEY, *columns.numeric_columns(typed_df))
    )


def ingestion_stamp(
    spark: SparkSession, data_dir: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the same ingestion timestamp to every raw attribute row, as the bronze layer does."""
    return rows.add_timestamp(
        FeedFolder(spark, data_dir).text(ATTRIBUTES), INGESTED_AT, ingested_at
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ledger to the label job's schema. Values that cannot be cast become null."""
    return columns.enforce_schema(
        FeedFolder(spark, data_dir).ledger, labels.ledger_types()
    )


def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the typed ledger's numeric columns with 0."""
    return columns.fill_nulls(enforce_schema(spark, data_dir))


def cast_column_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the 20 raw clickstream measures to double."""
    clicks_df = FeedFolder(spark, data_dir).text(CLICKSTREAM)
    return columns.enforce_schema(clicks_df, dict.fromkeys(CLICK_MEASURES, "double"))


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw financial measures after stripping non-numeric characters."""
    financials_df = FeedFolder(spark, data_dir).text(FINANCIALS)
    return columns.parse_columns(
        financials_df, dict.fromkeys(FINANCIAL_MEASURES, parsing.stripped_number)
    )


def clean_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw age with its parsed integer value."""
    attributes_df = FeedFolder(spark, data_dir).raw(ATTRIBUTES)
    return attributes_df.select(
        *CUSTOMER_SNAPSHOT_KEY,
        "age",
        parsing.stripped_integer("age").alias("clean_age")
    )


def clean_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw SSN with a cleaned value containing only digits and hyphens."""
    attributes_df = FeedFolder(spark, data_dir).raw(ATTRIBUTES)
    return attributes_df.select(
        *CUSTOMER_SNAPSHOT_KEY,
        "ssn",
        parsing.stripped_identifier("ssn").alias("clean_ssn")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw clickstream date string with its parsed date, which is null if invalid."""
    clicks_df = FeedFolder(spark, data_dir).raw(CLICKSTREAM)
    return clicks_df.select(
        *CUSTOMER_SNAPSHOT_KEY, parsing.iso_date("snapshot_date").alias("parsed_date")
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw clickstream date to Unix epoch seconds in UTC."""
    return parse_date(spark, data_dir).withColumn(
        "epoch_seconds", dates.epoch_seconds(F.col("parsed_date"))
    )


def range_anomaly_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed financial rows whose loan count is null or out of range, keeping all columns."""
    return silver.typed_financials(FeedFolder(spark, data_dir).raw(FINANCIALS)).filter(
        LOAN_COUNT_RULE.broken()
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned ledger rows with a customer ID and a valid date, before deduplication."""
    return FeedFolder(spark, data_dir).loan_rows


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger deduplicated by loan and snapshot date."""
    return FeedFolder(spark, data_dir).loans


def profile_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned attributes and financials, inner-joined on customer and snapshot date."""
    return FeedFolder(spark, data_dir).profile


def distinct_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (customer, date) pairs for which loans need features."""
    return temporal.build_timeline(
        [FeedFolder(spark, data_dir).loan_rows], CUSTOMER_SNAPSHOT_KEY
    )


def timeline_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the (customer, date) pairs from loans and profiles. The feature store joins clicks on these keys."""
    folder = FeedFolder(spark, data_dir)
    return temporal.build_timeline(
        [folder.loan_rows, folder.profile_days], CUSTOMER_SNAPSHOT_KEY
    )


def timeline_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join profiles to the loan and profile timeline on exact dates, before forward filling."""
    folder = FeedFolder(spark, data_dir)
    return temporal.align_to_timeline(
        temporal.build_timeline([folder.loan_rows], CUSTOMER_SNAPSHOT_KEY),
        folder.profile,
        CUSTOMER_SNAPSHOT_KEY,
    )


def spine_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer profiles to the full silver loan rows without dropping or duplicating any loan row."""
    folder = FeedFolder(spark, data_dir)
    return features.attach_profile(folder.loans, folder.profile)


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile snapshot's debt-to-income ratio from its cleaned income."""
    ratios_df = features.with_debt_to_income(FeedFolder(spark, data_dir).profile)
    return ratios_df.select(
        *CUSTOMER_SNAPSHOT_KEY, "outstanding_debt", "annual_income", "debt_to_income"
    )


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 90-day sums of the click measures."""
    clicks_df = FeedFolder(spark, data_dir).clicks
    return temporal.compute_rolling_stats(
        clicks_df, *CUSTOMER_SNAPSHOT_KEY, CLICK_MEASURES, CLICK_WINDOW_DAYS, ["sum"]
    )


def rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 90-day averages of the click measures."""
    clicks_df = FeedFolder(spark, data_dir).clicks
    return temporal.compute_rolling_stats(
        clicks_df, *CUSTOMER_SNAPSHOT_KEY, CLICK_MEASURES, CLICK_WINDOW_DAYS, ["avg"]
    )


def fill_named_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill click features with 0 where the rolling window has no non-null values."""
    return columns.fill_nulls(
        features.build_click_features(FeedFolder(spark, data_dir).clicks),
        features.CLICK_FEATURES,
    )


def temporal_split(
    spark: SparkSession, data_dir: str, cutoff: date = OUT_OF_TIME_START
) -> DataFrame:
    """Assign each silver loan row to the training or out-of-time split."""
    split_col = dates.temporal_split(F.col("snapshot_date"), cutoff)
    return FeedFolder(spark, data_dir).loans.select(
        *LOAN_SNAPSHOT_KEY, split_col.alias("dataset_split")
    )


def month_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month on book and loan start date for each ledger snapshot row."""
    return FeedFolder(spark, data_dir).snapshots.select(
        *LOAN_SNAPSHOT_KEY, "loan_start_date", "mob"
    )


def installments_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger snapshot row's missed installment count and the amounts it is derived from."""
    return FeedFolder(spark, data_dir).snapshots.select(
        *LOAN_SNAPSHOT_KEY, "due_amt", "overdue_amt", "installments_missed"
    )


def first_missed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the due date of the oldest unpaid installment for each ledger snapshot row."""
    return FeedFolder(spark, data_dir).snapshots.select(
        *LOAN_SNAPSHOT_KEY, "installments_missed", "first_missed_date"
    )


def days_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days past due, overdue amount and first missed date for each ledger snapshot row."""
    return FeedFolder(spark, data_dir).snapshots.select(
        *LOAN_SNAPSHOT_KEY, "overdue_amt", "first_missed_date", "dpd"
    )


def default_label(
    spark: SparkSession, data_dir: str, dpd: int = STANDARD_LABEL.dpd
) -> DataFrame:
    """Flag whether each ledger snapshot row is in default, regardless of month on book."""
    label_col = credit.default_label(F.col("dpd"), dpd)
    return FeedFolder(spark, data_dir).snapshots.select(
        *LOAN_SNAPSHOT_KEY, "mob", "dpd", label_col.alias("label")
    )


def mob_filter(
    spark: SparkSession, data_dir: str, mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Filter the typed ledger to the month on book used for labels, keeping all columns."""
    return labels.filter_by_month_on_book(FeedFolder(spark, data_dir).snapshots, mob)


def label_definition(
    spark: SparkSession, data_dir: str, definition: LabelDefinition = YEAR_END_LABEL
) -> DataFrame:
    """Build labels for an alternative definition of default and tag them with it. Nothing is persisted."""
    return labels.build_default_labels(
        FeedFolder(spark, data_dir).snapshots, definition
    )
