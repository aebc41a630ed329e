"""Time series operators for history tables, which have at most one row per entity and date.

This grain makes it safe to partition windows by entity. However many raw rows an entity has, the size of its
history is bounded by the date range.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import columns_except, select_columns
from lendmart.operators.dedup import order_grouping_keys
from lendmart.operators.rows import drop_null_keys, union_all

ROLLING_STATISTICS = ("sum", "avg")


def build_timeline(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return the distinct (entity, date) pairs across all the DataFrames."""
    keys_df = union_all(select_columns(df, key) for df in dfs)
    return select_columns(
        select_columns(keys_df, order_grouping_keys(keys_df, key)).distinct(), key
    )


def build_timeline_with_counts(
    dfs: Iterable[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Return the pairs from :func:`build_timeline` that contain no nulls, each with its row ``count``."""
    keys_df = drop_null_keys(union_all(select_columns(df, key) for df in dfs), key)
    return keys_df.groupBy(*order_grouping_keys(keys_df, key)).count()


def align_to_timeline(
    timeline: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a null-filled row for each ``timeline`` key missing from the history. Flag original rows as ``observed``."""
    observed_df = history.select(F.lit(True).alias("observed"), "*")
    return timeline.join(observed_df, list(key), "full").fillna(False, ["observed"])


def forward_fill(history: DataFrame, by: str, on: str) -> DataFrame:
    """Fill each null with the entity's previous non-null value in that column. Leading nulls are preserved."""
    window_spec = (
        f"PARTITION BY {quoted(by)} ORDER BY {quoted(on)} ROWS UNBOUNDED PRECEDING"
    )
    value_cols = map(quoted, columns_except(history, (by, on)))
    return history.selectExpr(
        quoted(by),
        quoted(on),
        *(f"last({name}, true) OVER ({window_spec}) AS {name}" for name in value_cols),
    )


def get_latest_values(history: DataFrame, by: str, on: str) -> DataFrame:
    """Return one row per entity, with its latest date and each column's latest non-null value."""
    value_cols = map(quoted, columns_except(history, (by,)))
    latest_fields = ", ".join(
        f"max_by({c}, IF({c} IS NULL, NULL, {quoted(on)})) AS {c}" for c in value_cols
    )
    return (
        history.groupBy(by)
        .agg(F.expr(f"struct({latest_fields}) AS _latest"))
        .select(by, "_latest.*")
    )


def first_values(history: DataFrame, by: Sequence[str], on: str) -> DataFrame:
    """Return each entity's earliest row. Spark avoids a sort if all value columns are numeric or dates."""
    first_fields = ", ".join(
        f"min_by({c}, {quoted(on)}) AS {c}"
        for c in map(quoted, columns_except(history, by))
    )
    return (
        history.groupBy(*by)
        .agg(F.expr(f"struct({first_fields}) AS _first"))
        .select(*by, "_first.*")
    )


def rolling_column_name(measure: str, statistic: str, days: int) -> str:
    return f"{measure}_{statistic}_{days}d"


def compute_rolling_stats(
    history: DataFrame,
    by: str,
    on: str,
    measures: Sequence[str],
    days: int,
    statistics: Sequence[str] = ROLLING_STATISTICS,
) -> DataFrame:
    """Replace each measure with its rolling statistics over the row's date and the preceding ``days`` days.

    Nulls are ignored, and a window with no values yields null. Other columns pass through unchanged.
    """
    window_spec = _trailing_window_sql(by, on, days)
    # Spark recomputes a sliding window for every row, so derive the mean from the sum to avoid summing twice.
    window_exprs = (
        f"{agg_func}({quoted(measure)}) OVER ({window_spec}) AS _{agg_func}_{i}"
        for i, measure in enumerate(measures)
        for agg_func in ("sum", "count")
    )
    formulas = {"sum": "_sum_{0}", "avg": "try_divide(_sum_{0}, _count_{0})"}
    stat_exprs = (
        f"{formulas[statistic].format(i)} AS {quoted(rolling_column_name(measure, statistic, days))}"
        for i, measure in enumerate(measures)
        for statistic in statistics
    )
    return history.selectExpr("*", *window_exprs).selectExpr(
        *map(quoted, columns_except(history, measures)), *stat_exprs
    )


def compute_rolling_stats_for_keys(
    history: DataFrame,
    keys: DataFrame,
    by: str,
    on: str,
    measures: Sequence[str],
    days: int,
) -> DataFrame:
    """Return the keys and statistics of :func:`compute_rolling_stats` for the (entity, date) pairs in ``keys``.

    ``keys`` must be distinct. Any history row can contribute, but only the requested windows are computed.
    """
    entity_col, date_col = quoted(by), quoted(on)
    window_ends = keys.join(
        select_columns(history, (by, on)), order_grouping_keys(keys, (by, on)), "semi"
    )
    # One date array per entity lets the join and aggregation share a shuffle. The date range bounds its size.
    ends_by_entity = window_ends.groupBy(entity_col).agg(
        F.collect_list(date_col).alias("_ends")
    )
    # Sum in date order, as a window does, so floating-point rounding is independent of input order.
    sorted_df = history.join(ends_by_entity.hint("merge"), by).sortWithinPartitions(
        entity_col, date_col
    )
    exploded_df = sorted_df.withColumn("_end", F.explode("_ends"))
    windows = exploded_df.filter(F.datediff("_end", date_col).between(0, days)).groupBy(
        entity_col, F.col("_end").alias(on)
    )
    formulas = {"sum": "sum({0})", "avg": "try_divide(sum({0}), count({0}))"}
    return windows.agg(
        *(
            F.expr(formulas[statistic].format(quoted(measure))).alias(
                rolling_column_name(measure, statistic, days)
            )
            for measure in measures
            for statistic in ROLLING_STATISTICS
        )
    )


def compute_rolling_stats_with_expiry(
    history: DataFrame, by: str, on: str, measures: Sequence[str], days: int
) -> DataFrame:
    """Apply :func:`compute_rolling_stats` on each date a row enters or leaves the window, adding ``rows_in_window``.

    The statistics are constant between those dates, so an as-of join to the result gives the values for any date.
    """
    entry_events = select_columns(history, (by, on, *measures)).withColumn(
        "_enters", F.lit(True)
    )
    expiry_events = history.select(by, F.date_add(on, days + 1).alias(on))
    events = union_all([entry_events, expiry_events]).selectExpr(
        "*",
        f"count(_enters) OVER ({_trailing_window_sql(by, on, days)}) AS rows_in_window",
        f"lag({quoted(on)}) OVER (PARTITION BY {quoted(by)} ORDER BY {quoted(on)}) AS _previous",
    )
    # An entry and an expiry on the same date share a window frame, so deduplication can keep either one.
    stats_df = compute_rolling_stats(events, by, on, measures, days)
    return stats_df.filter(f"_previous IS DISTINCT FROM {quoted(on)}").drop(
        "_enters", "_previous"
    )


def compute_latest_rolling_stats(
    history: DataFrame, by: str, on: str, measures: Sequence[str], days: int
) -> DataFrame:
    """Return the statistics of :func:`compute_rolling_stats` for each entity's latest date, with ``rows_in_window``."""
    with_end_date = history.withColumn(
        "_end", F.expr(f"max({quoted(on)}) OVER (PARTITION BY {quoted(by)})")
    )
    stat_fields = ", ".join(
        f"{statistic}({quoted(measure)}) AS {quoted(rolling_column_name(measure, statistic, days))}"
        for measure in measures
        for statistic in ROLLING_STATISTICS
    )
    return (
        with_end_date.filter(F.datediff("_end", on) <= days)
        .groupBy(by, F.col("_end").alias(on))
        .agg(F.expr(f"struct(count(*) AS rows_in_window, {stat_fields}) AS _window"))
        .select(by, on, "_window.*")
    )


def _trailing_window_sql(by: str, on: str, days: int) -> str:
    return f"PARTITION BY {quoted(by)} ORDER BY {quoted(on)} RANGE {days:d} PRECEDING"
