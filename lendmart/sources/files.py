"""Path and small-file utilities for any file system available to the session: local, HDFS or object storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Glob patterns are supported."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Like :func:`exists`, but a directory must contain an entry that Spark does not treat as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return exists(spark, join(path, "[!_.]*") if fs.isDirectory(hadoop_path) else path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern`` in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last :func:`glob` match, or None. Hadoop sorts the matches, so only one is fetched from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` and return its path. It is deleted when the application exits."""
    path = join(parent, f"lendmart-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the context exits."""
    path = create_temp_dir(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomic(
    spark: SparkSession, text: str, temp_path: str, path: str
) -> None:
    """Create a file atomically by writing to ``temp_path`` and then renaming it to ``path``."""
    fs, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
    _, hadoop_path = _get_fs_and_path(spark, path)
    write_bytes(spark, text.encode(), temp_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(temp_hadoop_path, hadoop_path):
        raise OSError(f"could not publish {path}")
