"""Tests for column expressions with ANSI mode on and off. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendmart.functions import credit, dates, parsing
from lendmart.plans.labels import with_arrears
from lendmart.runtime import create_small_df
from tests.support import day


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a function that evaluates an expression on column ``x`` and maps each input value to its result."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return dict(df.repartition(1).select("x", expression).collect())

    return evaluate_expression


def test_stripped_number_removes_non_numeric_characters(evaluate):
    expected = {
        "23_": 23.0,
        "$1,234.50": 1234.5,
        "-1.9": -1.9,
        "1e5": 15.0,
        "(100)": 100.0,
        "5.": 5.0,
    }
    expected |= dict.fromkeys(
        ["1.2.3", "12-34", "_", "", ".", "-", "NaN", "３４", None]
    )
    assert evaluate(parsing.stripped_number("x"), expected) == expected


def test_stripped_integers_are_truncated_and_limited_to_32_bits(evaluate):
    expected = {
        "34 yrs": 34,
        "34.7": 34,
        "-1.9": -1,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "?": None,
    }
    assert evaluate(parsing.stripped_integer("x"), expected) == expected


def test_stripped_identifier_can_return_empty_string(evaluate):
    expected = {
        "no. 000-00-0001 ": "000-00-0001",
        "withheld": "",
        "1.5": "15",
        None: None,
    }
    assert evaluate(parsing.stripped_identifier("x"), expected) == expected


def test_plain_number_returns_null_for_malformed_or_non_finite_input(evaluate):
    expected = {
        "1e2": 100.0,
        " +7 ": 7.0,
        "-.5": -0.5,
        "1.7e308": 1.7e308,
        "5e-324": 5e-324,
    }
    expected |= dict.fromkeys(
        [
            "23_",
            "1d",
            "0x1p3",
            "\t6",
            "6\n",
            "NaN",
            "Infinity",
            "2e999",
            "-2e999",
            "1 2",
            "",
        ]
    )
    assert evaluate(parsing.plain_number("x"), expected) == expected


def test_iso_date_parses_only_valid_dates_in_strict_format(evaluate):
    expected = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-7-1",
            "2024-07-01 00:00:00",
            "2024-07-01\n",
            "0000-01-01",
            "2024",
        ]
    )
    assert evaluate(parsing.iso_date("x"), expected) == expected


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            "int",
            {"6": 6, "6.9": 6, " 1e1 ": 10, "6_": None, "3000000000": None, "-": None},
        ),
        ("bigint", {"9007199254740993": 2**53 + 1, "-2.5": -2}),
        ("float", {"0.5": 0.5, "1e39": None}),
        ("decimal(18,2)", {"100.025": Decimal("100.03"), "1e30": None}),
    ],
)
def test_parse_as_casts_strings_to_target_type(evaluate, data_type, expected):
    assert evaluate(parsing.parse_as("x", data_type), expected) == expected


def test_epoch_seconds_ignores_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    expected = {day("1970-01-02"): 86_400, day("2100-01-01"): 4_102_444_800}
    assert evaluate(dates.epoch_seconds(F.col("x")), expected, "date") == expected


def test_temporal_split_marks_cutoff_date_as_out_of_time(evaluate):
    expected = {day("2025-04-30"): "Train", day("2025-05-01"): "OOT"}
    assert (
        evaluate(dates.temporal_split(F.col("x"), day("2025-05-01")), expected, "date")
        == expected
    )


def test_debt_to_income_returns_null_on_division_by_zero(evaluate):
    expected = {999.0: 0.1, 0.0: 100.0, -1.0: None, None: None}
    assert (
        evaluate(credit.debt_to_income(F.lit(100.0), F.col("x")), expected, "double")
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["2024-7-1", "20240701", "2024-02-30", "2024-W27-1", "", datetime(2024, 7, 1)],
)
def test_malformed_date_arguments_are_rejected(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        dates.as_date(text)


@pytest.mark.parametrize(
    "snapshot, due, overdue, missed, first_missed, dpd, label",
    [
        ("2023-07-01", 1000, 0, 0, None, 0, 0),
        ("2023-07-01", 1000, 1000, 1, "2023-06-01", 30, 1),
        ("2023-03-01", 1000, 1000, 1, "2023-02-01", 28, 0),
        ("2023-07-01", 1000, 1001, 2, "2023-05-01", 61, 1),
        ("2024-03-31", 1000, 1000, 1, "2024-02-29", 31, 1),
        ("2023-07-01", 0, 500, 0, None, None, 0),
        ("2023-07-01", 1000, None, 0, None, 0, 0),
        ("2023-07-01", 1000, -1500, -1, None, 0, 0),
        ("2023-07-01", 1, 24_270, 24_270, "0001-01-01", 738_701, 1),
        ("2023-07-01", 1, 24_271, 24_271, None, 738_701 + 31, 1),
        ("2023-07-01", 1, 4_800_001, 4_800_001, None, 146_097_000 + 30, 1),
        ("2023-07-01", 1, 2_000_000_000, 2_000_000_000, None, None, 0),
    ],
)
def test_computes_arrears_and_default_label(
    spark, snapshot, due, overdue, missed, first_missed, dpd, label
):
    schema = (
        "snapshot_date date, installment_num int, due_amt double, overdue_amt double"
    )
    ledger_df = with_arrears(
        create_small_df(spark, [(day(snapshot), 6, due, overdue)], schema)
    )
    result_df = ledger_df.select(
        "installments_missed",
        "first_missed_date",
        "dpd",
        credit.default_label(F.col("dpd"), 30),
    )
    assert tuple(result_df.first()) == (
        missed,
        first_missed and day(first_missed),
        dpd,
        label,
    )
