"""Read and write standard CSV with a header row. Fields are quoted as needed and embedded quotes are doubled."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.operators.columns import lowercase_column_names
from lendmart.operators.type_inference import with_inferred_types

# Spark's defaults would trim whitespace on write and treat backslashes as escape characters.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Cap the file size because multiline CSV is not splittable: a single task reads each file.
    "maxRecordsPerFile": 2_000_000,
}

# Higher compression levels are much slower for little size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def read_options(multiline: bool) -> dict:
    """Return CSV reader options that fail on mismatched headers instead of misaligning columns across files."""
    return {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multiline,
    }


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file or directory as string columns with lowercase names.

    Empty fields and missing trailing fields become null, and extra fields are dropped. ``multiline`` allows
    line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    return lowercase_column_names(
        spark.read.options(**read_options(multiline)).csv(path)
    )


def read_typed_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory, inferring the narrowest type that fits all values in each column."""
    return with_inferred_types(read_csv(spark, path, multiline))


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write a directory of CSV files that round-trip through ``read_csv(..., multiline=True)``."""
    df.write.options(**WRITE_OPTIONS, **(_GZIP_OPTIONS if gzip else {})).mode(mode).csv(
        path
    )
