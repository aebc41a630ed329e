"""Distribution drift between two periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.columns import melt
from lendmart.operators.cumulative import add_running_totals
from lendmart.operators.rows import fill_missing_report_rows

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001


def quantile_bin_index(count_col: str, num_bins: int) -> Column:
    """Return the zero-based quantile bin of ``value`` from the running totals of ``count_col``, preserving nulls.

    The k-th edge lies below a value exactly when at least k / num_bins of the counted values do, so the bin can
    be derived from the value's rank without a separate pass to compute the edges.
    """
    return F.expr(
        f"IF(value IS NULL, NULL, least({num_bins - 1}, {count_col}_below * {num_bins} DIV greatest({count_col}_total, 1)))"
    )


def compute_psi(
    df: DataFrame, columns: Sequence[str], is_baseline: Column, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (``psi``) of non-baseline against baseline rows per ``column_name``.

    Upper bin edges are the baseline's exact quantiles, and nulls get a separate bin. ``bin_count`` is the number
    of non-empty bins. The PSI is null if either population is empty.
    """
    long_df = melt(
        df.withColumn("_is_baseline", is_baseline), columns, keep=["_is_baseline"]
    )
    value_counts = long_df.groupBy("column_name", "value").agg(
        F.expr("count_if(_is_baseline) AS baseline"),
        F.expr("count_if(NOT _is_baseline) AS recent"),
    )
    cumulative_counts = add_running_totals(
        value_counts.selectExpr("*", "IF(value IS NULL, 0, baseline) AS ranked"),
        ["column_name"],
        "value",
        ["ranked"],
    )
    bin_counts = cumulative_counts.groupBy(
        "column_name", quantile_bin_index("ranked", num_bins)
    ).agg(F.sum("baseline").alias("baseline"), F.sum("recent").alias("recent"))

    def bin_proportion(count_col: str) -> Column:
        proportion = F.try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("column_name"))
        )
        return (
            F.when(proportion < MIN_BIN_PROPORTION, MIN_BIN_PROPORTION)
            .otherwise(proportion)
            .alias(count_col)
        )

    psi_df = (
        bin_counts.select(
            "column_name", bin_proportion("baseline"), bin_proportion("recent")
        )
        .groupBy("column_name")
        .agg(
            F.expr("int(count(*)) AS bin_count"),
            F.expr("sum((recent - baseline) * ln(recent / baseline)) AS psi"),
        )
    )
    return fill_missing_report_rows(
        psi_df, "column_name", columns, counts=["bin_count"]
    )
