"""Audits of how cleaning, deduplication and labelling affect the raw rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import month_number
from lendmart.functions.names import quoted
from lendmart.functions.parsing import iso_date, plain_number, stripped_number
from lendmart.operators.columns import empty_to_null, melt
from lendmart.operators.dedup import (
    find_key_conflicts,
    find_duplicate_keys,
    filter_by_skewed_keys,
    filter_by_keys,
)
from lendmart.operators.rows import drop_null_keys, fill_missing_report_rows, union_all
from lendmart.plans import silver
from lendmart.plans.labels import ledger_snapshots, with_arrears
from lendmart.policy import STANDARD_LABEL
from lendmart.runtime import materialize
from lendmart.sources.feeds import ARRIVAL_COLUMNS, LOAN_KEY, LOAN_SNAPSHOT_KEY, Feed

# Reasons a raw row is dropped before silver.
DROP_REASONS = ("bad_key", "repeat", "unmatched")

_STRIPPING_OUTCOMES = ("missing", "unreadable", "rescued", "distorted", "intact")

# Wide enough to sum a few decimal(18,2) amounts without overflow.
_WIDE_MONEY = "decimal(20,2)"


def conflicting_keys(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys with conflicting raw rows, where the row kept by deduplication can affect features."""
    normalized = empty_to_null(
        bronze.drop(*ARRIVAL_COLUMNS).withColumn(
            "snapshot_date", iso_date("snapshot_date")
        )
    )
    return find_key_conflicts(silver.drop_invalid_keys(normalized), feed.key)


def find_dropped_rows(
    bronze: DataFrame,
    feed: Feed,
    to_silver: Callable[[DataFrame], DataFrame],
    reference: DataFrame | None = None,
) -> DataFrame:
    """Return the raw rows dropped before silver, each with a ``reason`` and its number of ``copies``.

    ``to_silver`` returns the deduplicated row for each key. If a ``reference`` feed is given, keys must also exist in it.
    """
    raw_rows = empty_to_null(bronze.drop(*ARRIVAL_COLUMNS))
    has_valid_key = F.isnotnull("customer_id") & iso_date("snapshot_date").isNotNull()
    valid_rows = raw_rows.filter(has_valid_key)

    # Valid dates have one format, so keys can be compared as strings. Only duplicate or unmatched keys need to_silver.
    duplicate_keys = find_duplicate_keys(valid_rows, feed.key)
    unmatched_keys = duplicate_keys.limit(0)
    if reference is not None:
        keys, reference_keys = (
            df.select(*feed.key).distinct() for df in (valid_rows, reference)
        )
        unmatched_keys = keys.join(reference_keys, list(feed.key), "anti")
    candidates = materialize(
        filter_by_skewed_keys(
            valid_rows, duplicate_keys.union(unmatched_keys).distinct()
        )
    )
    # Silver passes unknown columns through, so each deduplicated row can retain its raw values in a struct.
    deduplicated = to_silver(candidates.selectExpr("*", "struct(*) AS _raw")).select(
        "_raw.*"
    )

    # Subtract retained rows using negative counts, because row_number would send all of a key's rows to one task.
    signed_counts = [
        raw_rows.filter(~has_valid_key).selectExpr(
            "*", "'bad_key' AS reason", "1 AS copies"
        ),
        candidates.selectExpr("*", "'repeat' AS reason", "1 AS copies"),
        deduplicated.selectExpr("*", "'repeat' AS reason", "-1 AS copies"),
        filter_by_keys(deduplicated, unmatched_keys).selectExpr(
            "*", "'unmatched' AS reason", "1 AS copies"
        ),
    ]
    totals = (
        union_all(signed_counts)
        .groupBy(*map(quoted, raw_rows.columns), "reason")
        .agg(F.sum("copies").alias("copies"))
    )
    return totals.filter("copies > 0")


def reconcile_row_counts(bronze: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return one row that breaks a feed's ``raw_rows`` down into dropped rows per reason and ``silver_rows``."""
    rows = union_all(
        [
            bronze.selectExpr("'raw' AS reason", "1L AS copies"),
            dropped.select("reason", "copies"),
        ]
    )
    count_exprs = (
        f"coalesce(sum(IF(reason = '{name}', copies, 0)), 0) AS {name}_rows"
        for name in ("raw", *DROP_REASONS)
    )
    return rows.selectExpr(*count_exprs).selectExpr(
        "*", "raw_rows - bad_key_rows - repeat_rows - unmatched_rows AS silver_rows"
    )


def count_stripping_outcomes(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the outcomes of stripping non-numeric characters per column, compared with parsing values directly.

    ``rescued`` values parse only after stripping, and ``distorted`` values parse to a different number.
    """
    cells = melt(bronze, columns, as_type="string").withColumns(
        {"stripped": stripped_number("value"), "plain": plain_number("value")}
    )
    outcome = (
        F.when(F.coalesce("value", F.lit("")) == "", "missing")
        .when(F.isnull("stripped"), "unreadable")
        .when(F.isnull("plain"), "rescued")
        .when(F.col("stripped") != F.col("plain"), "distorted")
        .otherwise("intact")
    )
    counts = (
        cells.withColumn("outcome", outcome)
        .groupBy("column_name")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in _STRIPPING_OUTCOMES
            )
        )
    )
    return fill_missing_report_rows(
        counts, "column_name", columns, counts=_STRIPPING_OUTCOMES
    )


def check_label_joinability(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Report whether each labelled loan has unambiguous labels and earlier features to join them to."""
    label_stats = labels.groupBy(*LOAN_KEY).agg(
        F.count("*").alias("label_rows"),
        F.sum("label").alias("default_rows"),
        F.min("snapshot_date").alias("label_date"),
    )
    first_feature_dates = loans.groupBy(*LOAN_KEY).agg(
        F.min("snapshot_date").alias("feature_date")
    )
    status = (
        F.when(F.isnull("loan_id") | F.isnull("customer_id"), "no_id")
        .when(F.expr("(feature_date < label_date) IS NOT TRUE"), "no_earlier_features")
        .when(F.expr("default_rows NOT IN (0, label_rows)"), "conflicting")
        .when(F.col("label_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return label_stats.join(first_feature_dates, list(LOAN_KEY), "left").select(
        *LOAN_KEY, "label_rows", "default_rows", status.alias("status")
    )


def find_arrears_mismatches(ledger: DataFrame) -> DataFrame:
    """Return the raw ledger rows whose missed installments differ between the label job's floats and exact decimals."""
    amount_columns = ("due_amt", "overdue_amt")
    arrears_columns = ("installments_missed", "dpd")
    decimal_amounts = {
        f"_{name}": plain_number(name, "decimal(18,2)") for name in amount_columns
    }
    float_arrears = ledger_snapshots(
        ledger.withColumns(decimal_amounts)
    ).withColumnsRenamed({n: f"float_{n}" for n in arrears_columns})
    decimal_arrears = with_arrears(
        float_arrears.withColumns({name: F.col(f"_{name}") for name in amount_columns})
    )
    return decimal_arrears.filter(
        "installments_missed != float_installments_missed"
    ).select(
        *LOAN_SNAPSHOT_KEY,
        "mob",
        *amount_columns,
        *arrears_columns,
        *(f"float_{name}" for name in arrears_columns),
    )


def find_ledger_gaps(
    loans: DataFrame, label_mob: int = STANDARD_LABEL.mob
) -> DataFrame:
    """Find runs of missing calendar months in each loan's silver history, and flag those covering the label month."""
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("snapshot_date")
    covers_label_month = (F.col("installment_num") < label_mob) & (
        F.lead("installment_num").over(loan_window) > label_mob
    )
    snapshot_pairs = drop_null_keys(loans, LOAN_KEY).select(
        *LOAN_KEY,
        F.col("snapshot_date").alias("last_seen"),
        F.lead("snapshot_date").over(loan_window).alias("next_seen"),
        F.coalesce(covers_label_month, F.lit(False)).alias("covers_label_month"),
    )
    months_missing = (
        month_number(F.col("next_seen")) - month_number(F.col("last_seen")) - 1
    )
    return snapshot_pairs.select(
        *LOAN_KEY,
        "last_seen",
        "next_seen",
        months_missing.alias("months_missing"),
        "covers_label_month",
    ).filter("months_missing > 0")


def find_balance_mismatches(loans: DataFrame) -> DataFrame:
    """Return the silver rows whose balance or arrears do not reconcile to the cent with the prior month and payment.

    A row is checked only if the preceding row is from the previous calendar month. That row is taken as reported.
    """
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("snapshot_date")
    due, paid, overdue, balance = (
        F.col(name).try_cast("decimal(18,2)")
        for name in ("due_amt", "paid_amt", "overdue_amt", "balance")
    )
    expected_balance = F.lag(balance).over(loan_window) - paid
    expected_overdue = F.lag(overdue).over(loan_window) + due - paid
    reconciliation = drop_null_keys(loans, LOAN_KEY).select(
        *LOAN_SNAPSHOT_KEY,
        F.lag("snapshot_date").over(loan_window).alias("previous_date"),
        balance.alias("balance"),
        expected_balance.cast(_WIDE_MONEY).alias("expected_balance"),
        (balance - expected_balance).cast(_WIDE_MONEY).alias("balance_gap"),
        overdue.alias("overdue_amt"),
        expected_overdue.cast(_WIDE_MONEY).alias("expected_overdue"),
        (overdue - expected_overdue).cast(_WIDE_MONEY).alias("overdue_gap"),
    )
    is_consecutive_month = (
        month_number(F.col("snapshot_date")) == month_number(F.col("previous_date")) + 1
    )
    return reconciliation.filter(is_consecutive_month).filter(
        "balance_gap != 0 OR overdue_gap != 0"
    )


def find_shared_identities(attributes: DataFrame, examples: DataFrame) -> DataFrame:
    """Find identity numbers shared by customers in the raw attributes, and count the customers with training examples.

    Only digits are compared, so empty and fully masked numbers never match. Both steps use aggregation rather
    than a self-join of customers, so a widely shared number does not cause task skew.
    """
    identity_number = F.regexp_replace("ssn", "[^0-9]", "").alias("identity_number")
    customer_identities = (
        attributes.select(identity_number, "customer_id")
        .filter("identity_number != '' AND customer_id != ''")
        .distinct()
    )
    labelled_customers = examples.select(
        "customer_id", F.lit(True).alias("labelled")
    ).distinct()
    is_plausible = (
        F.col("identity_number").rlike("^(?!0{9})[0-9]{9}$").alias("plausible")
    )
    return (
        customer_identities.join(labelled_customers, "customer_id", "left")
        .groupBy("identity_number", is_plausible)
        .agg(
            F.count("*").alias("customers"),
            F.count("labelled").alias("labelled_customers"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
        )
        .filter("customers > 1")
    )
