"""Tests for silver and feature plans against hand-computed results. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from lendmart.operators.columns import MissingColumnsError
from lendmart.plans import features, labels, portfolio, silver
from lendmart.queries.inputs import FeedFolder
from lendmart.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER
from tests.support import assert_same_rows, day, make_feed_df, rows_of

NO_REPAIRS = silver.ImputationStats(None, None, None)


def make_customer_feed_df(spark, feed, rows_by_date):
    return make_feed_df(
        spark,
        feed,
        *(
            {"customer_id": "A", "snapshot_date": dt, **row}
            for dt, row in rows_by_date.items()
        ),
    )


@pytest.mark.parametrize("every_click_date, later_sum", [(False, 10), (True, 80)])
def test_as_of_join_uses_latest_non_null_value_per_column(
    spark, every_click_date, later_sum
):
    profile_rows = {
        "2023-01-01": {"annual_income": "999", "outstanding_debt": "100"},
        "2023-03-01": {"annual_income": "1999"},
    }
    profile_df = silver.silver_profile(
        silver.typed_attributes(make_customer_feed_df(spark, ATTRIBUTES, profile_rows)),
        silver.typed_financials(make_customer_feed_df(spark, FINANCIALS, profile_rows)),
    )
    clicks_by_date = {
        "2023-01-01": "10",
        "2023-02-01": None,
        "2023-04-01": "30",
        "2023-04-02": "50",
        "2023-12-01": None,
    }
    clicks_df = silver.silver_clicks(
        make_customer_feed_df(
            spark, CLICKSTREAM, {dt: {"fe_1": n} for dt, n in clicks_by_date.items()}
        )
    )
    loan_dates = ["2022-12-01", "2023-01-01", "2023-03-01", "2023-05-01", "2025-05-01"]
    loans_df = silver.silver_loans(
        make_customer_feed_df(spark, LEDGER, dict.fromkeys(loan_dates, {}))
    )

    features_df = features.feature_store(
        loans_df, profile_df, clicks_df, every_click_date=every_click_date
    )
    assert rows_of(
        features_df,
        "snapshot_date",
        "annual_income",
        "debt_to_income",
        "fe_1_sum_90d",
        "dataset_split",
    ) == [
        (day("2022-12-01"), None, None, 0, "Train"),
        (day("2023-01-01"), 999, 0.1, 10, "Train"),
        (day("2023-03-01"), 1999, 0.05, 10, "Train"),
        (day("2023-05-01"), 1999, 0.05, later_sum, "Train"),
        (day("2025-05-01"), 1999, 0.05, later_sum, "OOT"),
    ]


def test_future_silver_rows_do_not_leak_into_earlier_features(spark, odd_data_dir):
    folder = FeedFolder(spark, odd_data_dir)
    silver_dfs = (folder.loans, folder.profile, folder.clicks)
    cutoff_filter = "snapshot_date <= DATE '2024-10-01'"
    point_in_time_df = features.feature_store(
        *(df.filter(cutoff_filter) for df in silver_dfs)
    )
    assert_same_rows(
        point_in_time_df, features.feature_store(*silver_dfs).filter(cutoff_filter)
    )


def test_imputation_median_includes_outliers_and_dropped_rows(spark):
    ages = {
        "2024-01-01": "-500",
        "2024-01-02": "18",
        "2024-01-03": "30",
        "2024-01-04": None,
        "2026-01-01": "100",
    }
    ages |= {"2026-01-02": "101", "n/a": "8000", "": "9000"}
    attributes_df = silver.typed_attributes(
        make_customer_feed_df(
            spark, ATTRIBUTES, {dt: {"age": age} for dt, age in ages.items()}
        )
    )
    financials_df = silver.typed_financials(make_feed_df(spark, FINANCIALS))
    assert silver.fit_imputation_stats(attributes_df, financials_df) == (
        100,
        None,
        None,
    )
    assert silver.fit_imputation_stats(
        attributes_df, financials_df, before=day("2026-01-01")
    ) == (18, None, None)


def test_deduplication_is_independent_of_source_column_order(spark):
    key = {"customer_id": "A", "snapshot_date": "2024-01-01"}
    ledger_df = make_feed_df(
        spark,
        LEDGER,
        key | {"tenure": "9", "balance": "2"},
        key | {"tenure": "10", "balance": "1"},
    )
    assert rows_of(
        silver.silver_loans(ledger_df.select(*reversed(ledger_df.columns))),
        "tenure",
        "balance",
    ) == [(9, 2)]


def test_allows_missing_optional_columns_and_passes_through_extra_columns(spark):
    def make_minimal_df(feed):
        df = make_customer_feed_df(spark, feed, {"2024-01-01": {}})
        return df.select(
            *feed.required,
            F.lit(feed.name).alias("desk"),
            F.lit("x").alias(f"{feed.name}.v2"),
        )

    typed_dfs = silver.typed_attributes(
        make_minimal_df(ATTRIBUTES)
    ), silver.typed_financials(make_minimal_df(FINANCIALS).drop("desk"))
    loans_df = silver.silver_loans(make_minimal_df(LEDGER))
    clicks_df = silver.silver_clicks(make_minimal_df(CLICKSTREAM))
    row = (
        features.feature_store(
            loans_df, silver.silver_profile(*typed_dfs, NO_REPAIRS), clicks_df
        )
        .first()
        .asDict()
    )
    assert (row["desk"], row["profile_desk"]) == (LEDGER.name, ATTRIBUTES.name)
    assert row["loan_ledger.v2"] == row["customer_financials.v2"] == "x"
    assert not {"debt_to_income", "balance", "clickstream.v2"} & row.keys()


@pytest.mark.parametrize(
    "plan, feed, column",
    [
        (silver.typed_loans, LEDGER, "loan_id"),
        (silver.typed_attributes, ATTRIBUTES, "ssn"),
        (silver.typed_financials, FINANCIALS, "num_of_loan"),
        (silver.typed_clicks, CLICKSTREAM, "fe_20"),
        (labels.ledger_snapshots, LEDGER, "balance"),
    ],
)
def test_missing_required_column_raises(spark, plan, feed, column):
    with pytest.raises(MissingColumnsError, match=column):
        plan(make_feed_df(spark, feed).drop(column))


def test_decimal_amounts_avoid_overcounting_missed_installments(spark):
    ledger_df = make_customer_feed_df(
        spark,
        LEDGER,
        {"2024-07-01": {"loan_id": "L", "due_amt": "100.02", "overdue_amt": "300.06"}},
    )
    assert labels.ledger_snapshots(ledger_df).first().installments_missed == 4
    assert (
        labels.ledger_snapshots(ledger_df, money="decimal(18,2)")
        .first()
        .installments_missed
        == 3
    )
    assert (
        portfolio.compute_loan_delinquency(silver.silver_loans(ledger_df))
        .first()
        .installments_missed
        == 3
    )
