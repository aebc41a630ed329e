"""Deduplication, key-based filtering and detection of conflicting duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import (
    columns_except,
    select_columns,
    string_columns,
    string_array_literal,
)
from lendmart.operators.sieve import KeyBloomFilter, hash_key
from lendmart.operators.skew import build_skew_safe_join
from lendmart.runtime import materialize

# Use an IN filter for up to this many values, which enables data skipping on sorted files.
MAX_ISIN_KEYS = 200


def order_grouping_keys(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns with strings last. Tables grouped in the same order join without another shuffle.

    When Spark sorts by the key, a leading date resolves far more comparisons than the prefix of a string ID.
    """
    string_cols = string_columns(df)
    return sorted(key, key=lambda name: name in string_cols)


def lowest(order_cols: Sequence[str]) -> Column:
    """Build an aggregate that returns the minimum struct of ``order_cols``, compared in order with nulls last."""
    sort_fields = ", ".join(
        f"{name} IS NULL AS _null_{i}, {name}"
        for i, name in enumerate(map(quoted, order_cols))
    )
    return F.expr(f"min(struct({sort_fields}))")


def keep_lowest(
    df: DataFrame, key: Sequence[str], first_by: Column | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``first_by`` and then the other columns, nulls last.

    The result is independent of input order and partitioning, so task retries are deterministic. Partial aggregation
    shuffles only one row per key and task, however often a key repeats. Null keys are grouped like any other value.
    """
    value_cols = columns_except(df, key)
    if not value_cols:
        return df.distinct()
    input_df, order_cols = df, value_cols
    if first_by is not None:
        input_df = df.withColumn("_first_by", first_by)
        order_cols = ["_first_by", *value_cols]
    deduped = input_df.groupBy(*map(quoted, order_grouping_keys(df, key))).agg(
        lowest(order_cols).alias("_row")
    )
    return deduped.selectExpr(
        *(
            f"_row.{quoted(name)}" if name in value_cols else quoted(name)
            for name in df.columns
        )
    )


def keep_latest(df: DataFrame, key: Sequence[str], on: str) -> DataFrame:
    """Keep the latest row per key by the date or timestamp column ``on``, breaking ties as in :func:`keep_lowest`."""
    epoch = F.lit("1970-01-01").cast(df.schema[on].dataType)
    return keep_lowest(df, key, first_by=epoch - F.col(quoted(on)))


def null_safe_join_condition(
    key: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in map(quoted, key)
        )
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``. If ``df`` may be skewed, use :func:`filter_by_skewed_keys`."""
    return df.alias("rows").join(
        keys.alias("keys"),
        null_safe_join_condition(keys.columns, "rows", "keys"),
        "semi",
    )


def filter_by_skewed_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter like :func:`filter_by_keys` with a skew-safe join. ``keys`` must be distinct and is materialized first."""
    join_key = F.struct(*map(quoted, keys.columns)).alias("_key")
    return build_skew_safe_join(materialize(keys).select(join_key), "_key", "semi")(
        df.select("*", join_key)
    ).drop("_key")


def collect_isin_values(keys: DataFrame, column: str) -> list | None:
    """Collect a column's distinct values, or return None if there are too many for an IN filter."""
    values = [
        value
        for (value,) in keys.select(column)
        .distinct()
        .limit(MAX_ISIN_KEYS + 1)
        .collect()
    ]
    return values if len(values) <= MAX_ISIN_KEYS else None


def build_key_filter(
    keys: DataFrame, column: str, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows whose ``column`` value appears in ``keys``.

    With ``exact=False``, the filter may keep false positives but never shuffles the filtered DataFrame.
    """
    if (isin_values := collect_isin_values(keys, column)) is not None:
        return lambda df: df.filter(F.col(column).isin(isin_values))
    if not exact:
        return KeyBloomFilter(keys, hash_key([column])).caught
    semi_join = build_skew_safe_join(keys.select(column).distinct(), column, "semi")
    return lambda df: select_columns(semi_join(df), df.columns)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*map(quoted, key))
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def find_key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that have conflicting rows, with ``row_count``, ``version_count`` and ``differing_columns``.

    Most keys are unique, so duplicate keys are found first and only their rows are compared.
    """
    value_cols = columns_except(df, key)
    duplicates = filter_by_skewed_keys(df, find_duplicate_keys(df, key))
    versions = duplicates.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    # Wrap values in a struct so that min and max compare nulls instead of ignoring them.
    diff_flags = ", ".join(
        f"min(struct({name})) != max(struct({name}))"
        for name in map(quoted, value_cols)
    )
    key_stats = versions.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.expr(f"array({diff_flags}) AS _differs"),
    )
    differing_cols = F.filter(
        string_array_literal(value_cols), lambda _, i: F.get("_differs", i)
    )
    return key_stats.filter("version_count > 1").select(
        *key,
        "row_count",
        "version_count",
        F.array_join(differing_cols, ",").alias("differing_columns"),
    )
