"""Read and write landing CSV files from multiple senders, where each file has its own header.

Spark's CSV reader applies one header to a whole directory. This module reads fields by position instead, then
maps positions to columns using each file's header.
"""

import io
import logging
import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.operators.columns import string_array_literal
from lendmart.runtime import is_broadcastable, materialize, create_small_df
from lendmart.sources import files
from lendmart.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Identifies a file in a landing table, whose other columns are `line_no` and `line_text`.
FILE_KEY = ("feed", "file_name")

# Large files are split into parts of this many lines.
LINES_PER_PART = 200_000

# More distinct column names than this indicate that non-header lines are being parsed as headers.
MAX_COLUMNS = 2000

# Files are joined to their column layout in chunks of this size, so a large file does not skew the join.
_STRETCH_BYTES = 128 * 1024 * 1024

# URI schemes that tasks can open directly with PyArrow. Other schemes need a full scan to find the headers.
_SCHEMES_OF_ARROW = ("file:", "hdfs:", "s3:", "s3a:", "gs:")

# Schema of Spark's binaryFile source. The content is only read if it is selected.
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Matches any character that makes a CSV reader treat a line as non-blank.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    unquoted_fields = F.transform(
        raw_fields, lambda field: F.regexp_replace(field, '^"|"$|"(")', "$1")
    )
    fields = F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))
    return F.transform(fields, lambda field: F.when(field != "", field))


def lines_with_headers(
    lines: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Return the data lines of a landing table, each with its file's ``header`` and its ``part`` number."""
    headers = _part_headers(lines, lines_per_part).withColumn(
        "header", _parse_header(F.col("header_text"))
    )
    return _data_lines(lines, headers, lines_per_part)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``: the lowercased fields of its first non-blank line, or null if there is none."""
    header_line = F.min_by("line_text", F.when(_is_non_blank(), F.col("line_no")))
    return (
        lines.groupBy(*FILE_KEY)
        .agg(header_line.alias("header"))
        .withColumn("header", _parse_header(F.col("header")))
    )


def write_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write a landing table back to files under ``feed=.../file_name=.../part=...``, with URL-encoded names.

    Every part starts with the file's header, so a large file can be written by many tasks in parallel.
    """
    part_headers = materialize(_part_headers(lines, lines_per_part))
    header_lines = part_headers.select(
        *FILE_KEY, "part", F.col("header_text").alias("line_text")
    )
    data_lines = _data_lines(lines, part_headers, lines_per_part)
    text = F.col("line_text")
    # Quote lines of only tabs or other control characters, which CSV readers would otherwise treat as blank.
    escaped_text = F.when(text.rlike(_NON_BLANK_PATTERN), text).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )
    (
        data_lines.unionByName(header_lines, allowMissingColumns=True)
        .withColumns({name: F.url_encode(name) for name in FILE_KEY})
        .repartition(*FILE_KEY, "part")
        .sortWithinPartitions(*FILE_KEY, "part", F.asc_nulls_first("line_no"))
        .select(*FILE_KEY, "part", escaped_text.alias("value"))
        .write.partitionBy(*FILE_KEY, "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def read_headers(
    spark: SparkSession, path: str, folder_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``file_path``, ``file_size``, ``header`` and the given partition columns for each file with a header."""
    partition_ddl = "".join(f", {name} string" for name in folder_columns)
    if not files.exists(
        spark, files.join(path, *(f"{name}=*" for name in folder_columns))
    ):
        return create_small_df(
            spark,
            [],
            f"file_path string, file_size bigint{partition_ddl}, header array<string>",
        )
    file_columns = ("_metadata.file_path", "_metadata.file_size", *folder_columns)
    if files.qualify_path(spark, path).startswith(_SCHEMES_OF_ARROW):
        listing = (
            spark.read.format("binaryFile")
            .schema(_LISTING_SCHEMA + partition_ddl)
            .load(path)
        )
        headers = _read_first_lines(
            listing.select(*file_columns, F.col("path").alias("header"))
        )
    else:
        # A task reads its file split sequentially, so this sort key gives the line order within each file.
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        ).alias("position")
        lines = (
            spark.read.schema(f"value string{partition_ddl}")
            .text(path)
            .select(*file_columns, "value", position)
        )
        by_file = lines.filter(F.col("value").rlike(_NON_BLANK_PATTERN)).groupBy(
            "file_path", "file_size", *folder_columns
        )
        headers = by_file.agg(F.min_by("value", "position").alias("header"))
    decoded = {
        name: F.coalesce(F.url_decode(name), F.lit("")) for name in folder_columns
    }
    return materialize(
        headers.filter("header IS NOT NULL").withColumns(
            {"header": _parse_header(F.col("header")), **decoded}
        )
    )


def _read_first_lines(listing: DataFrame) -> DataFrame:
    """Replace the path in the last column with that file's first non-blank line, without reading further.

    The task closure references nothing else in this library, so executors do not need it installed.
    """
    non_blank_regex = re.compile(_NON_BLANK_PATTERN)

    def read_first_line(path: str) -> str | None:
        uri_prefix, uri_path = re.fullmatch(
            r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL
        ).groups()
        filesystem, fs_path = fs.FileSystem.from_uri(
            uri_prefix.replace("s3a:", "s3:") + quote(uri_path)
        )
        with io.TextIOWrapper(
            filesystem.open_input_stream(fs_path), "utf-8-sig", "replace"
        ) as reader:
            return next(
                (line.rstrip("\n") for line in reader if non_blank_regex.search(line)),
                None,
            )

    def replace_paths(batches):
        for batch in batches:
            lines = pa.array(
                [read_first_line(path) for path in batch.columns[-1].to_pylist()],
                pa.string(),
            )
            yield pa.record_batch([*batch.columns[:-1], lines], batch.schema.names)

    return listing.mapInArrow(replace_paths, listing.schema.toNullable())


def read_rows(
    spark: SparkSession,
    path: str,
    headers: DataFrame,
    names: Sequence[str],
    about_file: Sequence[str] = (),
) -> DataFrame:
    """Read the data rows of the files in ``headers``, returning its ``about_file`` columns followed by ``names``.

    Columns missing from a header are null, and a duplicate column name resolves to its first position. Short
    lines are padded with nulls and extra fields are dropped.
    """
    positions = F.transform(
        string_array_literal(names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    chunk_ids = F.expr(
        f"explode(sequence(0L, file_size DIV {_STRETCH_BYTES})) AS _stretch"
    )
    layouts = headers.select(
        "file_path", chunk_ids, *about_file, positions.alias("_positions")
    )
    if is_broadcastable(layouts):
        layouts = F.broadcast(layouts)

    # Spark's CSV reader skips headers and blank lines, but fails on lines with too many fields. Read whole lines
    # by using a separator that cannot occur in them, then split them the same way validation does.
    lines = spark.read.schema("line string").csv(
        path, header=True, sep="\r", quote="", maxColumns=2
    )
    chunk_id = F.expr(f"_metadata.file_block_start DIV {_STRETCH_BYTES} AS _stretch")
    records = lines.select(
        "_metadata.file_path", chunk_id, split_fields(F.col("line")).alias("_fields")
    )
    column_exprs = (
        f"get(_fields, _positions[{index}]) AS {quoted(name)}"
        for index, name in enumerate(names)
    )
    return records.join(layouts, ["file_path", "_stretch"]).selectExpr(
        *map(quoted, about_file), *column_exprs
    )


def read_valid_files(
    spark: SparkSession,
    path: str,
    known: Sequence[str],
    required: Sequence[str],
    rejected: ParquetTable,
) -> DataFrame | None:
    """Read the files that have all ``required`` columns, or return None if there are none.

    The result has the union of those files' columns, with the ``known`` ones first. The remaining files are
    recorded in ``rejected`` with their ``file_path`` and ``missing_columns``.
    """
    if not files.has_data(spark, path):
        return None
    headers = read_headers(spark, path)
    missing = F.array_except(string_array_literal(required), "header")
    invalid_files = headers.filter(F.size(missing) > 0).select(
        "file_path", missing.alias("missing_columns")
    )
    if count := rejected.replace(invalid_files):
        log.warning(
            "%d files in %s rejected for lack of required columns; see %s",
            count,
            path,
            rejected.path,
        )

    valid_files = headers.filter(F.size(missing) == 0)
    found = {
        name
        for (name,) in valid_files.select(F.explode("header"))
        .dropna()
        .distinct()
        .head(MAX_COLUMNS + 1)
    }
    if len(found) > MAX_COLUMNS:
        raise ValueError(
            f"the headers in {path} name more than {MAX_COLUMNS} different columns"
        )
    names = [name for name in known if name in found] + sorted(found.difference(known))
    return read_rows(spark, path, valid_files, names) if names else None


def _parse_header(line: Column) -> Column:
    return split_fields(F.lower(line))


def _is_non_blank() -> Column:
    return F.trim("line_text") != ""


def _non_blank_lines(lines: DataFrame, lines_per_part: int) -> DataFrame:
    return lines.filter(_is_non_blank()).withColumn(
        "part", F.expr(f"line_no DIV {lines_per_part:d}")
    )


def _data_lines(
    lines: DataFrame, part_headers: DataFrame, lines_per_part: int
) -> DataFrame:
    with_header = _non_blank_lines(lines, lines_per_part).join(
        part_headers, [*FILE_KEY, "part"]
    )
    return with_header.filter("line_no > header_no").drop("header_no", "header_text")


def _part_headers(lines: DataFrame, lines_per_part: int) -> DataFrame:
    """Return the file's header line for each part. Including the part in the join key avoids skew on large files."""
    first_line = F.expr(
        "min(struct(line_no AS header_no, line_text AS header_text)) AS first"
    )
    parts = (
        _non_blank_lines(lines, lines_per_part)
        .groupBy(*FILE_KEY, "part")
        .agg(first_line)
    )
    with_file_header = parts.withColumn(
        "first", F.min("first").over(Window.partitionBy(*FILE_KEY))
    )
    return with_file_header.select(*FILE_KEY, "part", "first.*")
