"""Build, read and write WARC records as DataFrames.

Each record is a row with two binary columns. ``header`` holds the exact bytes before the payload, including any
HTTP headers. ``payload`` holds the rest of the content block. On disk, each record is followed by two CRLFs.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.scratch import resolve_filesystem, store, write_large_rows
from lendmart.llm.tasks import BATCH_BYTES, map_partitions, text_or_empty
from lendmart.operators.rows import union_all
from lendmart.sources import files
from lendmart.sources.tables import ParquetTable

RECORD_SCHEMA = "header binary, payload binary"

# Constants defined by the WARC 1.1 format.
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The header field that identifies a record's source page.
PAGE_ID = "Page-ID"

FILE_BYTES = 256 * 1024 * 1024

# This encoding maps each byte to one character, so headers round-trip through string functions unchanged.
_HEADER_ENCODING = "ISO-8859-1"
_MANIFEST = "manifest"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def _warc_fields(header: Column) -> Column:
    return F.substring_index(F.decode(header, _HEADER_ENCODING), "\r\n\r\n", 1)


def field(name: str, header: Column | str = "header") -> Column:
    """Return the value of a WARC field by case-insensitive name, or null if it is missing."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(_warc_fields(header), F.lit(pattern)), 0)


def _format_header_lines(fields: dict[str, Column | str]) -> Column:
    """Format ``fields`` as header lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _sanitise_uri(url: Column) -> Column:
    """Percent-encode ``url`` to printable ASCII to prevent malformed headers and header injection."""
    unsafe_pattern = r"[^\x21-\x7E]"

    def percent_encode(char):
        return F.when(
            char.rlike(unsafe_pattern), F.regexp_replace(F.hex(char), "..", "%$0")
        ).otherwise(char)

    chars = F.regexp_extract_all(url, F.lit("(?s)."), 0)
    return F.when(
        url.rlike(unsafe_pattern), F.array_join(F.transform(chars, percent_encode), "")
    ).otherwise(url)


def response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record for each row of ``page_id, url, html``, with the UTF-8 encoded HTML as its payload.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null id is omitted from
    the header. Record ids are deterministic, so duplicate rows produce identical records.
    """
    page_id = F.col("page_id").cast("string")
    payload = text_or_empty("html").cast("binary")
    uri = F.coalesce(
        F.nullif(_sanitise_uri(text_or_empty("url")), F.lit("")), F.lit("about:blank")
    )
    df = pages.select(
        page_id,
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_hash = F.md5(F.concat_ws(" ", "page_id", "uri", "sha1", F.lit(date)))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    http_header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), _format_header_lines(http_fields), F.lit("\r\n")
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        PAGE_ID: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length("payload"),
    }
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _format_header_lines(fields), F.lit("\r\n"), http_header
    )
    return df.select(header.cast("binary").alias("header"), "payload")


def revisit_header(header: Column, original_header: Column) -> Column:
    """Rewrite a response header as a revisit header that refers to the original record instead of a payload."""
    http_header = F.substr(
        F.decode(header, _HEADER_ENCODING),
        F.length(_warc_fields(header)) + len(RECORD_END) + 1,
    )
    base_header = F.regexp_replace(
        _warc_fields(header),
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*",
        "",
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": field("WARC-Record-ID", original_header),
        "WARC-Refers-To-Target-URI": field("WARC-Target-URI", original_header),
        "WARC-Refers-To-Date": field("WARC-Date", original_header),
        "Content-Length": F.length(http_header),
    }
    return F.encode(
        F.concat(
            base_header,
            F.lit("\r\n"),
            _format_header_lines(fields),
            F.lit("\r\n"),
            http_header,
        ),
        _HEADER_ENCODING,
    )


def write_files(
    records: DataFrame | Sequence[DataFrame],
    directory: str,
    file_bytes: int = FILE_BYTES,
    level: int = 4,
) -> None:
    """Write ``.warc.gz`` files of about ``file_bytes``, one gzip member per record, to a directory without WARC files.

    Each task attempt writes its own files, and Spark commits a manifest of the successful attempts. Orphaned files
    from a lost executor are not in the manifest, so :func:`read_files` ignores them.

    If ``records`` is a sequence of DataFrames, they are written sequentially.
    """
    dfs = [records] if isinstance(records, DataFrame) else records
    directory = files.qualify_path(dfs[0].sparkSession, directory)

    def write_partition(tables):
        rows = chain.from_iterable(
            zip(table["header"].to_pylist(), table["payload"].to_pylist())
            for table in tables
        )
        members = (
            zlib.compress(header + payload + RECORD_END, level, zlib.MAX_WBITS | 16)
            for header, payload in rows
        )
        for first_member in members:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            filesystem, path = resolve_filesystem(files.join(directory, filename))
            with filesystem.open_output_stream(
                f"{path}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                bytes_written = stream.write(first_member)
                while bytes_written < file_bytes and (member := next(members, None)):
                    bytes_written += stream.write(member)
            filesystem.move(f"{path}.open", path)
            yield {"name": [filename]}

    manifest_dfs = []
    for df in dfs:
        filled_df = df.select(
            "header", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        manifest_dfs.append(
            store(map_partitions(filled_df, write_partition, "name string", "payload"))
        )
    write_large_rows(union_all(manifest_dfs), files.join(directory, _MANIFEST))


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(header, payload)`` for each record of an uncompressed stream. Raise ValueError on malformed records."""
    while version := stream.readline():
        lines = [version]
        while lines[-1].rstrip(b"\r\n"):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(fields)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {fields[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"a record does not end where it says: {fields[:200]!r}")
        payload_start = 0
        if _HTTP_CONTENT_TYPE.search(fields):
            payload_start = (
                separator.end()
                if (separator := _BLANK_LINE.search(block))
                else len(block)
            )
        yield fields + block[:payload_start], block[payload_start:]


def _list_warc_files(spark: SparkSession, directory: str) -> DataFrame:
    manifest = ParquetTable(spark, files.join(directory, _MANIFEST))
    if files.exists(spark, manifest.path):
        return manifest.read().select(
            F.concat(F.lit(f"{files.qualify_path(spark, directory)}/"), "name").alias(
                "path"
            )
        )
    return store(
        spark.read.format("binaryFile")
        .load(directory, pathGlobFilter="*.{warc,warc.gz}")
        .select("path")
    )


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read records from the files in a directory's manifest, or all ``.warc`` and ``.warc.gz`` files if it has none.

    Each file is streamed by a single task, so files can be of any size.
    """

    def read_partition(tables):
        for path in chain.from_iterable(table["path"].to_pylist() for table in tables):
            filesystem, source_path = resolve_filesystem(path)
            with filesystem.open_input_stream(source_path, compression=None) as raw:
                stream = io.BufferedReader(
                    gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 20
                )
                headers, payloads, pending_bytes = [], [], 0
                for header, payload in parse_records(stream):
                    headers.append(header)
                    payloads.append(payload)
                    pending_bytes += len(header) + len(payload)
                    if pending_bytes >= BATCH_BYTES:
                        yield {"header": headers, "payload": payloads}
                        headers, payloads, pending_bytes = [], [], 0
                yield {"header": headers, "payload": payloads}

    paths = _list_warc_files(spark, directory)
    return map_partitions(
        paths.repartitionByRange(max(1, paths.count()), "path"),
        read_partition,
        RECORD_SCHEMA,
        "path",
    )
