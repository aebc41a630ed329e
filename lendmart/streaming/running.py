"""Helpers for reading file streams and running streaming jobs.

A job takes streaming DataFrames and returns a ``DataStreamWriter``, leaving the source, trigger and checkpoint
to the caller. A job restarted from the same checkpoint neither loses nor duplicates rows.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendmart.operators.rows import union_all
from lendmart.runtime import run_concurrently
from lendmart.sources import csv, files
from lendmart.sources.feeds import DELIVERED_AT


def read_csv_stream(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read a directory of CSV files as a stream. Each file must have a header that matches ``schema``."""
    return (
        spark.readStream.schema(schema).options(**csv.read_options(multiline)).csv(path)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter],
    tables: Sequence[DataFrame],
    work_dir: str,
    num_deliveries: int = 3,
    as_csv: bool = False,
) -> None:
    """Replay historical data through a streaming job, for example to backfill its tables before it goes live.

    Each table becomes one of the job's input streams. Its rows arrive unchanged, in delivery order and in
    batches of similar size, and the job is restarted for each batch. ``work_dir`` must be a new directory.
    """
    spark = tables[0].sparkSession
    input_dirs = [
        files.join(work_dir, f"inbox-{index}") for index in range(len(tables))
    ]

    def stage_input(df: DataFrame, input_dir: str) -> DataFrame:
        if as_csv:
            csv_df = df.drop(DELIVERED_AT)
            csv.write_csv(csv_df, input_dir, mode="append")
            return read_csv_stream(
                spark, input_dir, csv_df.schema.toDDL(), multiline=True
            )
        df.write.parquet(input_dir, mode="append")
        return spark.readStream.schema(df.schema).parquet(input_dir)

    writer = None
    for period_filter in _delivery_period_filters(tables, num_deliveries):
        tasks = [
            partial(stage_input, table.filter(period_filter), path)
            for table, path in zip(tables, input_dirs)
        ]
        streams = run_concurrently(spark, tasks)
        writer = writer or job(*streams)
        run_available_now(writer, files.join(work_dir, "checkpoint"))


def _delivery_period_filters(
    tables: Sequence[DataFrame], num_periods: int
) -> list[Column]:
    """Return filters that split all rows into consecutive delivery periods. Null timestamps go in the first."""
    delivered_at = F.col(DELIVERED_AT)
    timestamps = union_all(table.select(delivered_at) for table in tables)
    quantiles = F.percentile_approx(
        delivered_at, [index / num_periods for index in range(num_periods)], 100
    )
    # Collect the boundaries as strings to avoid time zone conversion.
    bounds = (timestamps.agg(quantiles.cast("array<string>")).first()[0] or [])[1:]
    at_or_after = [
        delivered_at.isNotNull()
        & (delivered_at >= F.lit(bound).cast(timestamps.schema[0].dataType))
        for bound in bounds
    ]
    return [
        start & ~end
        for start, end in pairwise([F.lit(True), *at_or_after, F.lit(False)])
    ]
