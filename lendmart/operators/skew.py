"""Skew-safe joins that salt hot keys, or broadcast where possible to avoid shuffling the large side."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.runtime import is_broadcastable

# A key is hot only if it has more than this many rows and more than 1 / MAX_HOT_KEYS of all rows.
MIN_HOT_KEY_ROWS = 100
MAX_HOT_KEYS = 2000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's measured size allows it. Otherwise a shuffle join is used."""
    return F.broadcast(table) if is_broadcastable(table) else table


def compute_salt(salt_cols: Sequence[str], num_salts: Column | str) -> Column:
    """Compute a row's salt by hashing ``salt_cols``. It depends only on the row, so retries are deterministic."""
    return F.pmod(F.xxhash64(*map(quoted, salt_cols)), num_salts)


def explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))


def salted_join(
    df: DataFrame, table: DataFrame, join_key: str, salt_cols: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a ``table`` that has one row per key. ``how`` must be ``inner``, ``left`` or ``semi``.

    Rows with a hot key are salted by ``salt_cols``, and the matching table row is replicated for each salt.
    At most MAX_HOT_KEYS keys can be hot. Detecting them takes an extra pass over the join keys of ``df``.
    """
    rows_per_salt = F.greatest(
        F.lit(MIN_HOT_KEY_ROWS), df.agg(F.count("*")).scalar() / MAX_HOT_KEYS
    )
    salt_counts = (
        df.groupBy(join_key)
        .count()
        .select(join_key, F.ceil(F.col("count") / rows_per_salt).alias("_lanes"))
    )
    hot_keys_arrow = salt_counts.filter(F.col("_lanes") > 1).toArrow()
    if not hot_keys_arrow.num_rows:
        return df.join(table, join_key, how)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot_keys_arrow))
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted_df = (
        df.join(hot_keys, join_key, "left")
        .withColumn("_lane", compute_salt(salt_cols, num_salts))
        .drop("_lanes")
    )
    replicated_df = (
        table.join(hot_keys, join_key, "left")
        .withColumn("_lane", explode_salts(num_salts))
        .drop("_lanes")
    )
    return salted_df.join(replicated_df, [join_key, "_lane"], how).drop("_lane")


def build_skew_safe_join(
    table: DataFrame, join_key: str, how: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to a materialized ``table``: broadcast if small, otherwise salted."""
    if is_broadcastable(table):
        return lambda df: df.join(F.broadcast(table), join_key, how)
    return lambda df: salted_join(df, table, join_key, df.columns, how)
