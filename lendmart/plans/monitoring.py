"""Monitor feature freshness and data leakage from late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.asof import asof_join
from lendmart.operators.rows import drop_null_keys
from lendmart.operators.temporal import build_timeline
from lendmart.plans.features import add_history_date
from lendmart.policy import CLICK_WINDOW_DAYS
from lendmart.sources.feeds import (
    CUSTOMER_SNAPSHOT_KEY,
    DELIVERED_AT,
    LOAN_SNAPSHOT_KEY,
)


def compute_feature_freshness(
    loans: DataFrame, profile: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute the coverage and mean age of profile and click features per silver ledger date.

    Forward-filled values never expire, so click features older than their rolling window are counted as stale.
    """
    histories = [
        add_history_date(profile.select(*CUSTOMER_SNAPSHOT_KEY), "profile_date"),
        add_history_date(clicks.select(*CUSTOMER_SNAPSHOT_KEY), "click_date"),
    ]
    profile_age, click_age = (
        F.datediff("snapshot_date", name) for name in ("profile_date", "click_date")
    )
    return (
        asof_join(loans.select(*LOAN_SNAPSHOT_KEY), histories, *CUSTOMER_SNAPSHOT_KEY)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("loan_rows"),
            F.count(profile_age).alias("with_profile"),
            F.count(click_age).alias("with_clicks"),
            F.count_if(click_age > CLICK_WINDOW_DAYS).alias("stale_clicks"),
            F.avg(profile_age).alias("mean_profile_age"),
            F.avg(click_age).alias("mean_click_age"),
        )
    )


def count_skipped_clicks(
    loans: DataFrame, profile: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Count the rows affected by sampling clicks only on loan and profile dates, per silver ledger date.

    Of the rows ``with_clicks``, ``unseen`` rows get no click history in the feature store, and ``behind`` rows
    use a click date older than the customer's latest.
    """
    click_dates = clicks.select(*CUSTOMER_SNAPSHOT_KEY)
    sampled_dates = click_dates.join(
        build_timeline([loans, profile], CUSTOMER_SNAPSHOT_KEY),
        list(CUSTOMER_SNAPSHOT_KEY),
        "semi",
    )
    days_behind = F.nullif(F.datediff("latest", "used"), F.lit(0))
    return (
        asof_join(
            loans.select(*LOAN_SNAPSHOT_KEY),
            [
                add_history_date(click_dates, "latest"),
                add_history_date(sampled_dates, "used"),
            ],
            *CUSTOMER_SNAPSHOT_KEY
        )
        .groupBy("snapshot_date")
        .agg(
            F.count("latest").alias("with_clicks"),
            (F.count("latest") - F.count("used")).alias("unseen"),
            F.count(days_behind).alias("behind"),
            F.avg(days_behind).alias("mean_days_behind"),
        )
    )


def compare_point_in_time_debt(loans: DataFrame, financials: DataFrame) -> DataFrame:
    """Compare each silver loan row's as-of debt using all records and using only those delivered by that date.

    A difference indicates leakage: a model trained on the feature store would use data unavailable at scoring time.
    ``financials`` must contain typed rows with their delivery timestamps.
    """
    # The maximum of this struct selects the latest snapshot, breaking ties by latest delivery, then lowest debt.
    sort_key = F.struct(
        "snapshot_date", DELIVERED_AT, (-F.col("outstanding_debt")).alias("credit")
    )
    records = drop_null_keys(
        financials, (*CUSTOMER_SNAPSHOT_KEY, "outstanding_debt")
    ).withColumn("record", sort_key)
    records_by_arrival = records.withColumn(
        "snapshot_date", F.greatest("snapshot_date", F.to_date(DELIVERED_AT))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("snapshot_date")

    def build_debt_history(debt_records: DataFrame, output_column: str) -> DataFrame:
        daily_records = debt_records.groupBy(*CUSTOMER_SNAPSHOT_KEY).agg(
            F.max("record").alias("record")
        )
        return daily_records.select(
            *CUSTOMER_SNAPSHOT_KEY,
            (-F.max("record").over(cumulative_window)["credit"]).alias(output_column)
        )

    histories = [
        build_debt_history(records, "debt_hindsight"),
        build_debt_history(records_by_arrival, "debt_known"),
    ]
    return asof_join(
        loans.select(*LOAN_SNAPSHOT_KEY), histories, *CUSTOMER_SNAPSHOT_KEY
    ).selectExpr("*", "debt_hindsight IS DISTINCT FROM debt_known AS leaked")
