"""Helpers for temporary intermediate tables and direct file access from Spark tasks."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lendmart.runtime import create_scratch_dir, get_shared_dir
from lendmart.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    The setting is reference-counted across threads and unset on the last exit. An existing session value is preserved.
    """
    with _cleanup_lock:
        if (
            owns_setting := spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        ):
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_setting and _cleanup_ref_counts[spark] > 1:
                _cleanup_ref_counts[spark] -= 1
            elif owns_setting:
                del _cleanup_ref_counts[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP)


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with row groups small enough to read into memory, even for multi-megabyte rows."""
    parquet_options = {
        "parquet.block.size": 16 * 1024 * 1024,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 100,
    }
    with shuffles_released(df.sparkSession):
        df.write.options(**parquet_options).parquet(path, compression="zstd")


def _materialise_in(directory: str, df: DataFrame) -> DataFrame:
    path = files.join(directory, uuid.uuid4().hex)
    write_large_rows(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared directory, retained until the application ends."""
    return _materialise_in(create_scratch_dir(df.sparkSession), df)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    with files.short_lived_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield lambda df: _materialise_in(temp_dir, df)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and the path within it, for use inside a task."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
