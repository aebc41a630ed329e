"""Anomaly rates, range rule violations and value repairs for the profile feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.parsing import stripped_integer, stripped_number
from lendmart.operators.quality import (
    RangeRule,
    compute_anomaly_rates,
    check_rules,
    imputed,
    evaluate_rules,
    winsorize,
)
from lendmart.operators.quantiles import approx_quantile
from lendmart.policy import AGE_RULE, INCOME_CAP_QUANTILE, INCOME_RULE, LOAN_COUNT_RULE
from lendmart.sources.feeds import CUSTOMER_SNAPSHOT_KEY

ATTRIBUTE_RULES = (AGE_RULE,)
FINANCIAL_RULES = (LOAN_COUNT_RULE, INCOME_RULE)

# Quantile rank errors for the single-scan repairs. The cap needs a tighter bound: at 0.01 it could be the maximum.
MEDIAN_RANK_ERROR = 0.01
CAP_RANK_ERROR = 0.0001


def compute_rates_by_group(
    attributes: DataFrame, financials: DataFrame, *group_columns: Column
) -> DataFrame:
    """Compute and grade each rule's anomaly rate per group of typed rows. Supports streaming inputs."""
    attribute_outcomes = evaluate_rules(attributes, ATTRIBUTE_RULES, *group_columns)
    return compute_anomaly_rates(
        attribute_outcomes.unionByName(
            evaluate_rules(financials, FINANCIAL_RULES, *group_columns)
        )
    )


def compute_overall_rates(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute and grade each rule's anomaly rate over all typed rows. Reports every rule even for empty inputs."""
    return check_rules(attributes, ATTRIBUTE_RULES).union(
        check_rules(financials, FINANCIAL_RULES)
    )


def compute_monthly_rates(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute anomaly rates per ``snapshot_month``. Rows without a valid date are grouped under a null month."""
    return compute_rates_by_group(
        attributes,
        financials,
        F.trunc("snapshot_date", "month").alias("snapshot_month"),
    )


def _select_raw_and_parsed_values(bronze: DataFrame, rule: RangeRule) -> DataFrame:
    """Select each row's raw key and the rule's column, both as a raw string and as parsed for silver."""
    parse = stripped_integer if rule.column == AGE_RULE.column else stripped_number
    parsed_value = parse(rule.column).cast("double")
    return bronze.select(
        *CUSTOMER_SNAPSHOT_KEY,
        F.col(rule.column).alias("raw_value"),
        parsed_value.alias(rule.column),
    )


def find_rule_violations(bronze: DataFrame, rule: RangeRule) -> DataFrame:
    """Return the raw rows that violate ``rule``, with a reason, for the data provider to correct."""
    return (
        _select_raw_and_parsed_values(bronze, rule)
        .filter(rule.broken())
        .withColumn("reason", rule.reason())
        .withColumnRenamed(rule.column, "parsed_value")
    )


def median_imputed(bronze: DataFrame, rule: RangeRule) -> DataFrame:
    """Return each parsed value before and after imputing anomalies with the approximate median of all values."""
    values = _select_raw_and_parsed_values(bronze, rule)
    median = approx_quantile(values, rule.column, 0.5, MEDIAN_RANK_ERROR)
    return values.select(
        *CUSTOMER_SNAPSHOT_KEY,
        F.col(rule.column).alias("parsed_value"),
        rule.broken().alias("imputed"),
        imputed(rule, median).alias("repaired_value"),
    )


def cap_incomes(financials: DataFrame, rank_error: float = CAP_RANK_ERROR) -> DataFrame:
    """Return each parsed income before and after capping at an approximate quantile. Anomalies are set to 0."""
    values = _select_raw_and_parsed_values(financials, INCOME_RULE)
    cap = approx_quantile(values, INCOME_RULE.column, INCOME_CAP_QUANTILE, rank_error)
    return values.select(
        *CUSTOMER_SNAPSHOT_KEY,
        F.col(INCOME_RULE.column).alias("parsed_income"),
        winsorize(INCOME_RULE, cap).alias("repaired_income"),
    )
