"""Running totals that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.runtime import materialize


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add each count column's sum over preceding rows in the group (``*_below``) and the whole group (``*_total``).

    ``df`` must have one row per group and ``order_col`` value, and no nulls in ``by``. A plain window would sort
    each group in a single task. Instead, rows are range-partitioned, summed within each partition, and offset by
    the totals of preceding partitions. The partitioned data is materialized because range boundaries are sampled
    and both passes must see the same ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*by, "_slice"]

    group_window = Window.partitionBy(*by)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_df.groupBy(partition_key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = partition_totals.select(
        *partition_key,
        *(
            F.sum(name).over(preceding_partitions).alias(f"{name}_below")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )

    preceding_rows = (
        Window.partitionBy(partition_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        f"{name}_below": F.zeroifnull(f"{name}_below")
        + F.coalesce(F.sum(name).over(preceding_rows), F.lit(0))
        for name in count_cols
    }
    return (
        partitioned_df.join(offsets, partition_key)
        .withColumns(running_totals)
        .drop("_slice")
    )
