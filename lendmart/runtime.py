"""Utilities for shared scratch space, lineage truncation, concurrent Spark actions and broadcast size limits."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmart.sources import files

MAX_CONCURRENT_ACTIONS = 8

TABLE_CODEC = "zstd"

# Size limit for broadcasts that grow with the input data, as measured by `json_size_bytes`.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; the machine's folder for temporary files then serves.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return files.create_temp_dir(spark, get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as Parquet in the shared directory, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate sizes for join planning.
    """
    spark = df.sparkSession
    path = files.join(create_scratch_dir(spark), "rows")
    df.write.parquet(path, compression=TABLE_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps straggler tasks from leaving the cluster idle. Actions inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def json_size_bytes(columns: Sequence[str]) -> Column:
    """Return the JSON-serialized size of the columns in bytes, a rough estimate of a row's broadcast size."""
    return F.octet_length(F.to_json(F.struct(*columns)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast size limit. Triggers a full scan."""
    return (
        df.agg(F.sum(json_size_bytes(["*"]))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as statuses or coefficients. Uses Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
