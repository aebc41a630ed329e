"""Tests for WARC I/O and the content archive. All pages and records are synthetic."""

import gzip
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendmart.llm import content_archive, warc
from lendmart.llm.content_archive import ContentArchive
from lendmart.runtime import create_small_df
from tests.support import rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:%d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


EXTERNAL_RECORDS = [
    record(b"WARC-Type: warcinfo\r\n", b"software: none\r\n\r\n"),
    record(b"X-Odd:  \xff\xfe\r\n folded\r\n", b""),
    record(
        b"Content-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nA: \xe9\n\n\x00\r\n\r\nWARC/1.0\r\n",
    ),
    *[
        record(
            b"warc-type: response\r\nContent-Type: application/http\r\n",
            b"HTTP/1.1 200 OK\r\n\r\nsame",
        )
    ]
    * 2,
]


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "in/with blank.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    archive = ContentArchive.create(
        warc.read_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert archive.payloads.read().count() == 4
    assert sorted(
        b"".join(row) + warc.RECORD_END for row in archive.records().collect()
    ) == sorted(EXTERNAL_RECORDS * 2)


def test_output_files_roll_over_and_orphaned_task_files_are_ignored(spark, tmp_path):
    pages = [
        (1, "http://a.example/é x\r\nWARC-Type: fake", "ü\r\n\r\n"),
        (None, None, None),
        (3, "", "x" * 3_000_000),
    ]
    records_df = warc.response_records(
        create_small_df(spark, pages * 2, PAGES_SCHEMA).withColumn("payload", F.lit(1)),
        NOON,
    )
    warc.write_files(records_df.coalesce(1), str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 6
    (tmp_path / "abandoned.warc.gz").write_bytes(gzip.compress(EXTERNAL_RECORDS[0]))
    loaded_df = warc.read_files(spark, str(tmp_path))
    assert rows_of(loaded_df) == rows_of(records_df)
    fields_df = loaded_df.select(
        *map(warc.field, (warc.PAGE_ID, "warc-type", "WARC-Target-URI"))
    ).distinct()
    assert rows_of(fields_df) == [
        ("1", "response", "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20fake"),
        ("3", "response", "about:blank"),
        (None, "response", "about:blank"),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        EXTERNAL_RECORDS[0][:-9],
        EXTERNAL_RECORDS[0][:20],
        b"junk\r\n\r\n",
        EXTERNAL_RECORDS[0].replace(b":18", b":11"),
    ],
)
def test_rejects_corrupt_streams(damaged):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(damaged)))


def test_detects_tampered_payload(spark, tmp_path):
    archive = ContentArchive.create(
        create_small_df(spark, [(b"h", b"true"), (None, b"x")], warc.RECORD_SCHEMA),
        str(tmp_path),
    )
    ((digest, _),) = rows_of(archive.payloads.read())
    archive.payloads.replace(
        create_small_df(spark, [(digest, b"forged")], "digest binary, payload binary")
    )
    with pytest.raises(PySparkException, match="no intact payload"):
        archive.records().collect()


def test_rejects_digest_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        content_archive, "digest_of", lambda payload: F.substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="different payloads"):
        ContentArchive.create(
            create_small_df(spark, [(b"h", b"ab"), (b"h", b"ac")], warc.RECORD_SCHEMA),
            str(tmp_path),
        )
    assert not ContentArchive(spark, str(tmp_path)).headers.exists()
