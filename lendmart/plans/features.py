"""Point-in-time features: each row uses only silver rows dated on or before its own date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.credit import debt_to_income
from lendmart.functions.dates import temporal_split
from lendmart.functions.names import quoted
from lendmart.operators.asof import asof_join
from lendmart.operators.columns import (
    fill_nulls,
    columns_except,
    prefix_conflicting_columns,
    select_columns,
)
from lendmart.operators.temporal import (
    ROLLING_STATISTICS,
    build_timeline_with_counts,
    compute_rolling_stats_with_expiry,
    forward_fill,
    compute_latest_rolling_stats,
    get_latest_values,
    compute_rolling_stats,
    rolling_column_name,
    compute_rolling_stats_for_keys,
)
from lendmart.policy import CLICK_WINDOW_DAYS, OUT_OF_TIME_START
from lendmart.sources.feeds import (
    ARRIVAL_COLUMNS,
    CLICK_MEASURES,
    CLICKSTREAM,
    CUSTOMER_SNAPSHOT_KEY,
    LEDGER,
)

CLICK_FEATURES = tuple(
    rolling_column_name(measure, statistic, CLICK_WINDOW_DAYS)
    for measure in CLICK_MEASURES
    for statistic in ROLLING_STATISTICS
)

# Column names reserved by the feature store, across packed and unpacked layouts and all refresh modes.
DERIVED_COLUMNS = (
    "debt_to_income",
    *CLICK_FEATURES,
    *(
        rolling_column_name("fe", statistic, CLICK_WINDOW_DAYS)
        for statistic in ROLLING_STATISTICS
    ),
    "dataset_split",
    "change_type",
    "changed_in_batch",
)


def with_debt_to_income(profile: DataFrame) -> DataFrame:
    """Add ``debt_to_income`` if both the debt and income columns are present."""
    if not {"outstanding_debt", "annual_income"}.issubset(profile.columns):
        return profile
    ratio = debt_to_income(F.col("outstanding_debt"), F.col("annual_income"))
    return profile.withColumn("debt_to_income", ratio)


def add_history_date(history: DataFrame, date_alias: str) -> DataFrame:
    """Copy ``snapshot_date`` as the first value column, so an as-of join also returns the date of the matched row."""
    value_columns = map(quoted, columns_except(history, CUSTOMER_SNAPSHOT_KEY))
    return history.selectExpr(
        *CUSTOMER_SNAPSHOT_KEY, f"snapshot_date AS {date_alias}", *value_columns
    )


def profile_history(profile: DataFrame) -> DataFrame:
    """Forward-fill each customer's profile columns with no expiry, and add ``debt_to_income`` if available."""
    return with_debt_to_income(forward_fill(profile, *CUSTOMER_SNAPSHOT_KEY))


def build_click_features(
    clicks: DataFrame, timeline: DataFrame | None = None
) -> DataFrame:
    """Compute the rolling sum and mean of each measure at every click date.

    A ``timeline`` with row counts limits the output to its customer dates. All clicks still contribute to the sums.
    """
    measures = select_columns(clicks, CLICKSTREAM.columns)
    if timeline is None:
        return compute_rolling_stats(
            measures, *CUSTOMER_SNAPSHOT_KEY, CLICK_MEASURES, CLICK_WINDOW_DAYS
        )
    return compute_rolling_stats_for_keys(
        measures,
        timeline.filter("count > 0"),
        *CUSTOMER_SNAPSHOT_KEY,
        CLICK_MEASURES,
        CLICK_WINDOW_DAYS,
    )


def click_history(click_features: DataFrame) -> DataFrame:
    """Forward-fill each customer's click features across click dates, with no expiry."""
    return forward_fill(click_features, *CUSTOMER_SNAPSHOT_KEY)


def attach_profile(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """As-of join the customer profile to each row, including the ``profile_date`` of the matched snapshot."""
    return asof_join(
        rows,
        [add_history_date(profile_history(profile), "profile_date")],
        *CUSTOMER_SNAPSHOT_KEY,
    )


def attach_clicks(rows: DataFrame, click_features: DataFrame) -> DataFrame:
    """As-of join the latest click features and ``click_date``. Features never expire and default to 0."""
    history = add_history_date(click_history(click_features), "click_date")
    return fill_nulls(
        asof_join(rows, [history], *CUSTOMER_SNAPSHOT_KEY), CLICK_FEATURES
    )


def attach_histories(
    rows: DataFrame,
    profiles: DataFrame,
    clicks: DataFrame,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """As-of join a :func:`profile_history` and a :func:`click_history` to ``rows`` in one shuffle."""
    return fill_nulls(
        asof_join(
            rows, [profiles, clicks], *CUSTOMER_SNAPSHOT_KEY, row_counts=row_counts
        ),
        CLICK_FEATURES,
    )


def feature_store(
    loans: DataFrame,
    profile: DataFrame,
    clicks: DataFrame,
    rows: DataFrame | None = None,
    every_click_date: bool = False,
    cutoff: date = OUT_OF_TIME_START,
) -> DataFrame:
    """Return each silver loan row with its features and ``dataset_split``.

    Click features are sampled only on dates when the customer also has a loan or profile row, unless
    ``every_click_date`` is set. ``rows`` limits the build to a subset of loan rows, which get the same features
    as in a full build. In that case, only the customer IDs and dates of ``loans`` are used.

    Unknown columns pass through. Conflicting column names are prefixed with ``loan_ledger_`` or ``profile_``.
    """
    # Both consumers of the timeline use its counts, which lets them share one scan and one shuffle.
    timeline = (
        None
        if every_click_date
        else build_timeline_with_counts([loans, profile], CUSTOMER_SNAPSHOT_KEY)
    )
    target_rows = prefix_conflicting_columns(
        rows or loans.drop(*ARRIVAL_COLUMNS), DERIVED_COLUMNS, LEDGER.name
    )
    reserved_columns = (
        *DERIVED_COLUMNS,
        *columns_except(target_rows, CUSTOMER_SNAPSHOT_KEY),
    )
    profiles = profile_history(
        prefix_conflicting_columns(
            profile.drop(*ARRIVAL_COLUMNS), reserved_columns, "profile"
        )
    )
    features = attach_histories(
        target_rows,
        profiles,
        click_history(build_click_features(clicks, timeline)),
        None if rows else timeline,
    )
    return features.withColumn(
        "dataset_split", temporal_split(F.col("snapshot_date"), cutoff)
    )


def attach_click_window(rows: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add click features and ``click_days`` for the rolling window ending on each row's date.

    Activity outside the window expires. If the window is empty, the features are null rather than 0.
    """
    rolling_stats = compute_rolling_stats_with_expiry(
        clicks, *CUSTOMER_SNAPSHOT_KEY, CLICK_MEASURES, CLICK_WINDOW_DAYS
    )
    joined = asof_join(
        rows,
        [rolling_stats.withColumnRenamed("rows_in_window", "click_days")],
        *CUSTOMER_SNAPSHOT_KEY,
    )
    return fill_nulls(joined, ["click_days"])


def get_latest_click_window(clicks: DataFrame) -> DataFrame:
    """Return each customer's click features and ``click_days`` for the window ending on their latest ``click_date``."""
    latest_stats = compute_latest_rolling_stats(
        clicks, *CUSTOMER_SNAPSHOT_KEY, CLICK_MEASURES, CLICK_WINDOW_DAYS
    )
    return latest_stats.withColumnsRenamed(
        {"snapshot_date": "click_date", "rows_in_window": "click_days"}
    )


def latest_customer_features(profile: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the latest feature row for each customer with a profile or clicks, for scoring new applications."""
    latest_profile = get_latest_values(
        profile, *CUSTOMER_SNAPSHOT_KEY
    ).withColumnRenamed("snapshot_date", "profile_date")
    latest_clicks = get_latest_values(
        build_click_features(clicks), *CUSTOMER_SNAPSHOT_KEY
    )
    customers = with_debt_to_income(latest_profile).join(
        latest_clicks.withColumnRenamed("snapshot_date", "click_date"),
        "customer_id",
        "full",
    )
    leading_columns = ("customer_id", "profile_date", "click_date")
    return fill_nulls(
        select_columns(
            customers, (*leading_columns, *columns_except(customers, leading_columns))
        ),
        CLICK_FEATURES,
    )


def pack_clicks(features: DataFrame) -> DataFrame:
    """Pack the 40 click columns into two arrays, ``fe_sum_90d`` and ``fe_avg_90d``, in measure order."""
    array_exprs = [
        f"array({', '.join(rolling_column_name(measure, statistic, CLICK_WINDOW_DAYS) for measure in CLICK_MEASURES)})"
        f" AS {rolling_column_name('fe', statistic, CLICK_WINDOW_DAYS)}"
        for statistic in ROLLING_STATISTICS
    ]
    other_columns = [quoted(name) for name in columns_except(features, CLICK_FEATURES)]
    position = features.columns.index(CLICK_FEATURES[0])
    return features.selectExpr(
        *other_columns[:position], *array_exprs, *other_columns[position:]
    )
