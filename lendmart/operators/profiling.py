"""Data profiling reports with one row per column. Each scans its input once unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import (
    melt,
    numeric_columns,
    string_columns,
    string_array_literal,
)
from lendmart.operators.quantiles import exact_quantiles
from lendmart.operators.rows import fill_missing_report_rows
from lendmart.runtime import create_small_df

_STATISTICS = {
    "mean_value": F.avg,
    "std_dev": F.stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# A sketch of 2^14 hashes is exact up to that many distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def _statistic_columns(column: Column | str) -> list[Column]:
    return [agg_func(column).alias(name) for name, agg_func in _STATISTICS.items()]


def _is_missing(name: str, data_type: str) -> str:
    value = quoted(name)
    return (
        f"({value} IS NULL OR isnan({value}))"
        if data_type in ("float", "double")
        else f"{value} IS NULL"
    )


def _unpivot_column_stats(
    df: DataFrame, columns: Sequence[str], field_exprs: Sequence[str]
) -> DataFrame:
    """Evaluate each column's comma-separated SQL expressions and unpivot the results to one row per column."""
    structs = ", ".join(f"struct({fields})" for fields in field_exprs)
    return df.selectExpr(f"posexplode(array({structs})) AS (position, entry)").select(
        F.get(string_array_literal(columns), "position").alias("column_name"), "entry.*"
    )


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the ``missing`` (null or NaN) values in each column."""
    count_exprs = [
        f"count_if({_is_missing(name, data_type)}) AS missing"
        for name, data_type in df.dtypes
    ]
    return _unpivot_column_stats(df, df.columns, count_exprs)


def compute_control_totals(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Compute load control totals per string column: rows, non-null values, characters and distinct timestamps."""
    string_cols = string_columns(df)
    total_exprs = [
        f"count(*) AS row_count, count({name}) AS filled, coalesce(sum(length({name})), 0) AS total_chars, "
        f"count(DISTINCT {quoted(timestamp_col)}) AS stamp_count"
        for name in map(quoted, string_cols)
    ]
    return _unpivot_column_stats(df, string_cols, total_exprs)


def summary_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, missing count, mean, sample standard deviation, min and max of each numeric column."""
    long_df = melt(
        df, [name for name in numeric_columns(df) if name not in by], keep=by
    )
    value = F.expr("nanvl(value, NULL)")
    return long_df.groupBy(*by, "column_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing"),
        *_statistic_columns(value),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each non-null ``category`` in the given columns."""
    long_df = melt(df, columns, as_type="string").filter("value IS NOT NULL")
    return long_df.groupBy("column_name", F.col("value").alias("category")).agg(
        F.count("*").alias("row_count")
    )


def string_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact number of ``distinct_values`` in each string column."""
    string_cols = string_columns(df)
    counts = (
        value_counts(df, string_cols)
        .groupBy("column_name")
        .agg(F.count("*").alias("distinct_values"))
    )
    return fill_missing_report_rows(
        counts, "column_name", string_cols, counts=["distinct_values"]
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Compute a ``distinct_estimate`` for each string column, using sketches to avoid shuffling the values.

    A theta sketch keeps the smallest hashes, so it is unaffected by row order, partitioning and duplicates.
    """
    string_cols = string_columns(df)
    long_df = melt(df, string_cols, as_type="string").filter("value != ''")
    estimates = long_df.groupBy("column_name").agg(
        F.count("*").alias("filled"),
        F.theta_sketch_estimate(F.theta_sketch_agg("value", _SKETCH_BITS)).alias(
            "distinct_estimate"
        ),
    )
    return fill_missing_report_rows(
        estimates, "column_name", string_cols, counts=["filled", "distinct_estimate"]
    )


def profile(df: DataFrame) -> DataFrame:
    """Report each column's type, row count and missing count, plus numeric statistics or string cardinality."""
    numeric_cols = set(numeric_columns(df))
    string_cols = set(string_columns(df))
    field_exprs = [
        f"{_is_missing(name, data_type)} AS is_missing, "
        f"nanvl(double({quoted(name) if name in numeric_cols else 'NULL'}), NULL) AS number, "
        f"string({quoted(name) if name in string_cols else 'NULL'}) AS text"
        for name, data_type in df.dtypes
    ]
    # String columns are grouped by value. A numeric column forms a single group, so its statistics are already final.
    group_stats = (
        _unpivot_column_stats(df, df.columns, field_exprs)
        .groupBy("column_name", "text")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_missing").alias("missing"),
            *_statistic_columns("number"),
        )
    )
    column_stats = group_stats.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("missing").alias("missing"),
        *(F.max(name).alias(name) for name in _STATISTICS),
        F.count("text").alias("distinct_values"),
    )
    return (
        create_small_df(
            df.sparkSession, df.dtypes, "column_name string, data_type string"
        )
        .join(F.broadcast(column_stats), "column_name", "left")
        .fillna(0, ["row_count", "missing", "distinct_values"])
        .withColumn(
            "distinct_values", F.expr("IF(data_type = 'string', distinct_values, NULL)")
        )
    )


def boxplot(df: DataFrame, column: str) -> DataFrame:
    """Compute box plot statistics over all rows: exact quartiles, then one more scan for whiskers and outliers."""
    quartiles = exact_quantiles(
        df,
        [(column, probability) for probability in (0.25, 0.5, 0.75)],
        interpolate=True,
    )
    q1, median, q3 = (F.lit(quartile).cast("double") for quartile in quartiles)
    value = F.expr(f"nanvl(double({quoted(column)}), NULL)")
    within_fences = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    return df.select(
        F.lit(column).alias("column_name"),
        F.count(value).alias("value_count"),
        q1.alias("q1"),
        median.alias("median_value"),
        q3.alias("q3"),
        F.min(F.when(within_fences, value)).alias("low_whisker"),
        F.max(F.when(within_fences, value)).alias("high_whisker"),
        F.count_if(~within_fences).alias("outliers"),
    )
