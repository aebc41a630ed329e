"""Row filtering, timestamping and union helpers."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.dates import as_date
from lendmart.functions.names import quoted
from lendmart.functions.parsing import iso_date
from lendmart.operators.columns import string_columns, string_array_literal


def filter_by_dates(
    df: DataFrame, dates: Collection[date | str] | None, on: str = "snapshot_date"
) -> DataFrame:
    """Return the rows whose date is in ``dates``, or all rows with a valid date if ``dates`` is None.

    The column may hold dates or date strings. It is compared without a cast to allow predicate pushdown.
    """
    is_string = on in string_columns(df)
    if dates is None:
        return df.filter((iso_date(on) if is_string else F.col(on)).isNotNull())
    date_literals = ", ".join(
        f"'{as_date(day)}'" if is_string else f"DATE '{as_date(day)}'" for day in dates
    )
    return df.filter(f"{quoted(on)} IN ({date_literals})" if date_literals else "false")


def collect_distinct_dates(df: DataFrame, on: str = "snapshot_date") -> list[date]:
    """Collect the distinct valid dates in ascending order. The result size is bounded by the date range."""
    return sorted(df.agg(F.collect_set(iso_date(on))).first()[0])


def split_by_date(
    df: DataFrame, on: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the start of ``cutoff_date`` and those at or after it."""
    return df.filter(F.col(on) < F.lit(cutoff_date)), df.filter(
        F.col(on) >= F.lit(cutoff_date)
    )


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def add_timestamp(
    df: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a column set to ``timestamp``, defaulting to the query time. All rows in one write get the same value."""
    return df.withColumn(
        column, F.current_timestamp() if timestamp is None else F.lit(timestamp)
    )


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows, ordered by all columns for determinism. Each task emits at most ``n`` rows."""
    return df.orderBy(*(F.asc_nulls_last(quoted(name)) for name in df.columns)).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply :func:`union_all`, adding a leading ``source_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def fill_missing_report_rows(
    report: DataFrame, column: str, names: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row with ``counts`` set to 0 for each missing name. ``report`` must have at most one row per name."""
    names_df = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(string_array_literal(names)).alias(column)
    )
    return names_df.join(F.broadcast(report), column, "left").fillna(0, list(counts))
