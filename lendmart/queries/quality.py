"""Data quality queries: anomaly detection and repair, data cleaning audits and feature monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.jobs.quarantine import quarantine_dropped_rows
from lendmart.operators.quality import Rule, check_rules, log_findings
from lendmart.operators.rows import union_with_source
from lendmart.plans import anomalies, audits, monitoring, silver
from lendmart.policy import AGE_RULE, INCOME_RULE, LOAN_COUNT_RULE
from lendmart.queries.inputs import FeedFolder
from lendmart.runtime import run_concurrently
from lendmart.sources.feeds import (
    ATTRIBUTES,
    DELIVERED_AT,
    FEEDS,
    FINANCIAL_MEASURES,
    FINANCIALS,
    LEDGER,
    LEDGER_NUMERIC_COLUMNS,
)

_RULE_FEEDS = {
    AGE_RULE: ATTRIBUTES,
    LOAN_COUNT_RULE: FINANCIALS,
    INCOME_RULE: FINANCIALS,
}


def anomaly_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing or out-of-range raw ages, loan counts and incomes, and log the findings."""
    return log_findings(
        anomalies.compute_overall_rates(*FeedFolder(spark, data_dir).typed_profiles)
    )


def custom_anomaly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw feeds against format, cross-column and range rules, and log the findings."""
    folder = FeedFolder(spark, data_dir)
    attributes_df, financials_df = folder.typed_profiles
    ssn_rule = Rule(
        "ssn_malformed", F.isnull("ssn") | ~F.col("ssn").rlike(r"^\d{3}-\d{2}-\d{4}$")
    )
    salary_rule = Rule(
        "salary_above_income", F.col("monthly_inhand_salary") > F.col("annual_income")
    )
    overdue_rule = Rule(
        "overdue_above_balance", F.col("overdue_amt") > F.col("balance")
    )
    rates_by_feed = {
        ATTRIBUTES.name: check_rules(attributes_df, [AGE_RULE, ssn_rule]),
        FINANCIALS.name: check_rules(financials_df, [INCOME_RULE, salary_rule]),
        LEDGER.name: check_rules(silver.typed_loans(folder.ledger), [overdue_rule]),
    }
    return log_findings(union_with_source(rates_by_feed, "source_table"))


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly anomaly rates to identify when a source's data quality degraded."""
    return anomalies.compute_monthly_rates(*FeedFolder(spark, data_dir).typed_profiles)


def range_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that violates a range rule."""
    folder = FeedFolder(spark, data_dir)
    violations = {
        rule.column: anomalies.find_rule_violations(folder.raw(feed), rule)
        for rule, feed in _RULE_FEEDS.items()
    }
    return union_with_source(violations, "rule_name")


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw ages and loan counts, imputing missing and out-of-range values with the approximate median."""
    folder = FeedFolder(spark, data_dir)
    impute_tasks = {
        rule.column: partial(
            anomalies.median_imputed, folder.raw(_RULE_FEEDS[rule]), rule
        )
        for rule in (AGE_RULE, LOAN_COUNT_RULE)
    }
    return union_with_source(
        dict(zip(impute_tasks, run_concurrently(spark, impute_tasks.values()))),
        "column_name",
    )


def winsorize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap raw incomes at the approximate 99th percentile and replace missing or negative values with 0."""
    return anomalies.cap_incomes(FeedFolder(spark, data_dir).raw(FINANCIALS))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's raw and silver row counts by drop reason, and quarantine the dropped rows."""
    folder = FeedFolder(spark, data_dir)
    return quarantine_dropped_rows(
        spark, {feed: folder.raw(feed) for feed in FEEDS}, folder.scratch("quarantine")
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values in each feed and report which columns differ."""
    folder = FeedFolder(spark, data_dir)
    audit_tasks = {
        feed.name: partial(audits.conflicting_keys, folder.raw(feed), feed)
        for feed in FEEDS
    }
    return union_with_source(
        dict(zip(audit_tasks, run_concurrently(spark, audit_tasks.values()))),
        "source_table",
    )


def numeric_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values recovered, lost or silently changed by stripping invalid characters from each numeric column."""
    folder = FeedFolder(spark, data_dir)
    numeric_columns = {
        LEDGER: LEDGER_NUMERIC_COLUMNS,
        ATTRIBUTES: ["age"],
        FINANCIALS: FINANCIAL_MEASURES,
    }
    outcomes = {
        feed.name: audits.count_stripping_outcomes(folder.raw(feed), columns)
        for feed, columns in numeric_columns.items()
    }
    return union_with_source(outcomes, "source_table")


def label_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each labelled loan for features before the label date and for duplicate or conflicting labels."""
    folder = FeedFolder(spark, data_dir)
    return audits.check_label_joinability(folder.labels, folder.loan_rows)


def float_money_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows where the label job miscounts missed installments because it uses floating-point amounts."""
    return audits.find_arrears_mismatches(FeedFolder(spark, data_dir).ledger)


def ledger_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's monthly history and flag those that include the label month."""
    return audits.find_ledger_gaps(FeedFolder(spark, data_dir).loans)


def ledger_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows whose balance or arrears do not reconcile with the previous month and the payment."""
    return audits.find_balance_mismatches(FeedFolder(spark, data_dir).loans)


def shared_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SSNs shared by multiple customers, which can put the same person in both the train and test splits."""
    folder = FeedFolder(spark, data_dir)
    return audits.find_shared_identities(folder.raw(ATTRIBUTES), folder.openings)


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage and age of profile and click history for loan snapshots, by date."""
    folder = FeedFolder(spark, data_dir)
    return monitoring.compute_feature_freshness(
        folder.loans, folder.profile_days, folder.clicks
    )


def click_uptake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan snapshots per date that miss click activity because it matches no loan or profile date."""
    folder = FeedFolder(spark, data_dir)
    return monitoring.count_skipped_clicks(
        folder.loans, folder.profile_days, folder.clicks
    )


def late_data_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each loan snapshot's as-of debt comes from a record that arrived after the snapshot date."""
    folder = FeedFolder(spark, data_dir)
    return monitoring.compare_point_in_time_debt(
        folder.loans,
        silver.typed_financials(folder.raw(FINANCIALS), keep=[DELIVERED_AT]),
    )
