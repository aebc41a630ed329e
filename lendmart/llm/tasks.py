"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmart.runtime import create_scratch_dir
from lendmart.sources import files

# Intermediate arrays use tens of bytes per byte of text, so this keeps worker memory at around 100 MB.
BATCH_BYTES = 2 * 1024 * 1024

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 32

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark)
    path = files.join(scratch_dir, f"{scratch_dir.rpartition('/')[2]}.zip")
    files.write_bytes(spark, buffer.getvalue(), path)
    sc.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(sc)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about ``limit`` bytes of ``column`` each. Oversized rows are never split."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        offsets = np.concatenate([[0], sizes.cumsum()])
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(offsets.searchsorted(offsets[start] + limit - pending_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            pending_bytes = pending_bytes + offsets[stop] - offsets[start]
            start = stop
            if pending_bytes >= limit:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def table_from_dicts(parts: Iterable[dict], schema: pa.Schema) -> pa.Table:
    """Concatenate zero or more column dictionaries into one Arrow table."""
    return pa.concat_tables(
        [schema.empty_table(), *(pa.table(columns, schema=schema) for columns in parts)]
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.Table]], Iterable[dict]],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, batched by :func:`rebatch_by_size`. It must yield column dictionaries."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def process_partition(batches):
        for columns in func(rebatch_by_size(batches, column, limit)):
            yield from pa.table(columns, schema=pa_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_tables(
    df: DataFrame,
    func: Callable[[pa.Table], dict],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each table independently. This is the stateless variant of :func:`map_partitions`."""
    return map_partitions(df, lambda tables: map(func, tables), schema, column, limit)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, pa.Table], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's key and rows. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda keys, table: table_from_dicts(func(keys[0].as_py(), table), pa_schema),
        schema,
    )
