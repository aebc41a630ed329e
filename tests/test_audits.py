"""Hand-computed cases for delinquency episodes, audits, quality rules and correlations. All SSNs are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendmart.operators.correlation import pairwise_correlations
from lendmart.operators.quality import RangeRule, Rule, check_rules
from lendmart.plans import audits, portfolio, silver
from lendmart.runtime import create_small_df
from lendmart.sources.feeds import ATTRIBUTES, LEDGER
from tests.support import day, make_feed_df, get_physical_plan, rows_of


def make_single_loan_df(spark, columns, *rows):
    defaults = {"loan_id": "L", "customer_id": "c", "due_amt": "100"}
    records = (defaults | dict(zip(("snapshot_date", *columns), row)) for row in rows)
    return silver.silver_loans(make_feed_df(spark, LEDGER, *records))


def test_missing_months_and_unknown_arrears_do_not_split_or_cure_episode(spark):
    overdue_by_month = {
        1: "0",
        2: "100",
        3: "n/a",
        5: "250",
        6: "40",
        7: "-10",
        8: "0.004",
        9: "5",
    }
    loans_df = make_single_loan_df(
        spark,
        ["overdue_amt"],
        *(
            (f"2024-0{month}-01", overdue)
            for month, overdue in overdue_by_month.items()
        ),
    )
    assert [
        row[2:] for row in rows_of(portfolio.find_delinquency_episodes(loans_df))
    ] == [
        (1, day("2024-02-01"), day("2024-06-01"), 5, 250, 90, True, day("2024-07-01")),
        (2, day("2024-09-01"), day("2024-09-01"), 1, 5, 31, False, None),
    ]


def test_reconciles_balances_to_the_cent_against_previous_month_only(spark):
    loans_df = make_single_loan_df(
        spark,
        ["paid_amt", "overdue_amt", "balance"],
        ("2024-01-31", "0", "0", "1000.30"),
        ("2024-02-01", "100.10", "-0.10", "900.20"),
        ("2024-03-01", "100", "-0.10", "800.21"),
        ("2024-04-01", "0", "0", None),
        ("2024-06-01", "0", "7", "7"),
        ("2024-07-01", None, "9", "9"),
    )
    assert rows_of(
        audits.find_balance_mismatches(loans_df),
        "snapshot_date",
        "balance_gap",
        "overdue_gap",
    ) == [
        (day("2024-03-01"), Decimal("0.01"), 0),
        (day("2024-04-01"), None, Decimal("-99.90")),
    ]


def test_matches_ssns_on_digits_and_ignores_fully_masked_values(spark):
    customer_ssns = [
        ("a", "000-00-0001"),
        ("a", "000-00-0001"),
        ("A", "No. 000 00 0001"),
        ("a", "***-12"),
        ("b", "12"),
    ]
    customer_ssns += [
        (customer_id, ssn)
        for customer_id in "cd"
        for ssn in (None, "withheld", "000-00-0000")
    ] + [("", "77"), ("e", "77")]
    attributes_df = make_feed_df(
        spark,
        ATTRIBUTES,
        *(
            {"customer_id": customer_id, "ssn": ssn}
            for customer_id, ssn in customer_ssns
        ),
    )
    examples_df = create_small_df(spark, [("a",), ("a",)], "customer_id string")
    assert rows_of(audits.find_shared_identities(attributes_df, examples_df)) == [
        ("000000000", False, 2, 0, "c", "d"),
        ("000000001", True, 2, 1, "A", "a"),
        ("12", False, 2, 1, "a", "b"),
    ]


def test_evaluates_text_cross_column_and_range_rules_in_one_scan(spark):
    df = create_small_df(
        spark,
        [("ok", 1.0, 2.0), ("?", 3.0, 2.0), (None, None, 2.0)],
        "code string, x double, y double",
    )
    rules = [
        RangeRule("x", 0, 2),
        Rule("odd_code", F.col("code") != "ok"),
        Rule("x_above_y", F.expr("x > y")),
    ]
    rates_df = check_rules(df, rules)
    assert get_physical_plan(rates_df).count("Scan") == 1
    assert [row[:3] for row in rows_of(rates_df)] == [
        ("odd_code", 1, 3),
        ("x", 2, 3),
        ("x_above_y", 1, 3),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1e9 + 1, 3.0, 0.1),
        (1e9 + 2, 2.0, 0.1),
        (1e9 + 3, 1.0, 0.1),
        (None, 5.0, None),
        (None, None, 4.0),
    ]
    df = create_small_df(spark, rows, "x double, y double, z double")
    assert rows_of(pairwise_correlations(df, df.columns)) == [
        ("x", "y", 3, pytest.approx(-1)),
        ("x", "z", 3, None),
        ("y", "z", 3, None),
    ]
