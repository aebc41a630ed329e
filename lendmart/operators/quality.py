"""Row-level data quality rules: measuring violation rates and repairing out-of-range values."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.runtime import create_small_df

log = logging.getLogger(__name__)

# The violation rate above which each severity applies. A rule with no violations is "OK".
SEVERITIES = {"CRITICAL": 0.20, "WARNING": 0.05, "INFO": 0.0}


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that a row violates when ``condition`` is true. A null condition counts as a pass."""

    name: str
    condition: Column

    def broken(self) -> Column:
        return self.condition.eqNullSafe(True)


@dataclass(frozen=True)
class RangeRule:
    """A rule requiring a numeric value to be present, at least ``low`` and, if ``high`` is set, at most ``high``."""

    column: str
    low: float
    high: float | None = None

    @property
    def name(self) -> str:
        return self.column

    def reason(self) -> Column:
        """Return the violation reason (``missing``, ``low`` or ``high``), or null for a valid value."""
        value = F.col(self.column)
        reason = F.when(value.isNull() | value.isNaN(), "missing").when(
            value < self.low, "low"
        )
        return reason if self.high is None else reason.when(value > self.high, "high")

    def broken(self) -> Column:
        """Return whether the row violates the rule. The result is never null."""
        return self.reason().isNotNull()


def severity(bad_rate: Column) -> Column:
    return F.coalesce(
        *(
            F.when(bad_rate > threshold, level)
            for level, threshold in SEVERITIES.items()
        ),
        F.lit("OK")
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule | RangeRule], *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per input row and rule, with ``rule_name``, ``broken`` and ``passthrough_cols``."""
    results = [
        F.struct(F.lit(rule.name).alias("rule_name"), rule.broken().alias("broken"))
        for rule in rules
    ]
    return df.select(F.inline(F.array(*results)), *passthrough_cols)


def check_rules(df: DataFrame, rules: Sequence[Rule | RangeRule]) -> DataFrame:
    """Compute each rule's violation rate and severity in a single pass. Empty input still yields a row per rule."""
    counts = (
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.broken()).alias("bad_rows"),
            F.count("*").alias("total_rows"),
        )
        for rule in rules
    )
    return add_severity(
        df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
    )


def compute_anomaly_rates(rule_results: DataFrame) -> DataFrame:
    """Compute the rate and severity of ``broken`` rows, grouped by all other columns. Supports batch and streaming."""
    group_cols = [name for name in rule_results.columns if name != "broken"]
    counts = rule_results.groupBy(*group_cols).agg(
        F.count_if("broken").alias("bad_rows"), F.count("*").alias("total_rows")
    )
    return add_severity(counts)


def add_severity(counts: DataFrame) -> DataFrame:
    """Add ``bad_rate`` and ``severity`` from ``bad_rows`` and ``total_rows``. The rate is 0 when there are no rows."""
    bad_rate = F.coalesce(F.try_divide("bad_rows", "total_rows"), F.lit(0.0))
    return counts.withColumns({"bad_rate": bad_rate, "severity": severity(bad_rate)})


def log_findings(rates: DataFrame) -> DataFrame:
    """Log each rule's result at its severity (``OK`` at INFO) and return the rows. Findings never fail the run."""
    findings = rates.collect()
    for finding in findings:
        log.log(
            logging.getLevelNamesMapping().get(finding.severity, logging.INFO),
            "rule %s is broken in %d of %d rows (%.2f%%): %s",
            finding.rule_name,
            finding.bad_rows,
            finding.total_rows,
            100 * finding.bad_rate,
            finding.severity,
        )
    return create_small_df(rates.sparkSession, findings, rates.schema.toDDL())


def imputed(rule: RangeRule, fill_value: float | None) -> Column:
    """Return the rule's column as a double, replacing invalid values with ``fill_value``."""
    return (
        F.when(rule.broken(), fill_value).otherwise(F.col(rule.column)).cast("double")
    )


def winsorize(rule: RangeRule, cap: float | None, fill_value: float = 0.0) -> Column:
    """Cap the rule's column at ``cap``, if given, and replace invalid values with ``fill_value``."""
    return F.when(rule.broken(), fill_value).otherwise(
        F.least(rule.column, F.lit(cap).cast("double"))
    )
