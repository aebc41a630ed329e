"""A content-addressed archive of WARC records that stores each payload once, keyed by its SHA-256 digest.

``payloads`` has the columns ``digest, payload``. ``headers`` has one row per record, with its exact ``header``
bytes and its payload's ``digest`` and ``payload_bytes``. Joining the two reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import warc
from lendmart.llm.scratch import store, write_large_rows
from lendmart.operators.skew import salted_join
from lendmart.sources import files
from lendmart.sources.tables import ParquetTable


def digest_of(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _join_payloads(headers_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Join headers to their payloads. A missing payload or digest mismatch fails the job."""
    verified_df = payloads_df.filter(digest_of("payload") == F.col("digest"))
    joined_df = salted_join(
        headers_df.select("header", "digest"), verified_df, "digest", ["header"], "left"
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("the archive has no intact payload "), F.lower(F.hex("digest")))
    )
    return joined_df.select(
        "header", F.coalesce("payload", integrity_error).alias("payload")
    )


@dataclass(frozen=True)
class ContentArchive:
    spark: SparkSession
    folder: str

    @property
    def headers(self) -> ParquetTable:
        return ParquetTable(self.spark, files.join(self.folder, "headers"))

    @property
    def payloads(self) -> ParquetTable:
        return ParquetTable(self.spark, files.join(self.folder, "payloads"))

    @classmethod
    def create(cls, records_df: DataFrame, folder: str) -> "ContentArchive":
        """Write ``header, payload`` rows to ``folder``, which must not already contain an archive.

        Payloads are deduplicated by content, and a digest collision raises a ValueError. Headers are written
        last, so a readable archive is always complete. Null payloads are treated as empty, rows with a null header
        are dropped, and duplicate records are preserved.
        """
        archive = cls(records_df.sparkSession, folder)
        valid_df = records_df.filter("header IS NOT NULL").select(
            "header", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        valid_df = valid_df.withColumn("digest", digest_of("payload"))
        write_large_rows(
            valid_df.select("digest", "payload").distinct(), archive.payloads.path
        )
        if (
            collision := archive.payloads.read()
            .groupBy("digest")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"different payloads have the digest {collision.digest.hex()}"
            )
        headers_df = valid_df.select(
            "header", "digest", F.octet_length("payload").alias("payload_bytes")
        )
        write_large_rows(headers_df, archive.headers.path)
        return archive

    def records(self) -> DataFrame:
        """Return the original records, verifying each payload against its digest."""
        return _join_payloads(self.headers.read(), self.payloads.read())

    def export(
        self, folder: str, min_bytes: int, priority: Column, num_passes: int = 2
    ) -> None:
        """Write the records as WARC files, replacing duplicate responses with revisit records as a crawler would.

        Among responses that share a payload of at least ``min_bytes``, the one whose header has the highest
        ``priority`` keeps the payload, and the others become revisits of it. Ties go to the greatest header.
        Payloads are joined in ``num_passes`` batches so that only one batch uses shuffle space at a time.
        """
        headers_df = self.headers.read()
        is_eligible = warc.field("WARC-Type").eqNullSafe("response") & (
            F.col("payload_bytes") >= min_bytes
        )
        canonical_header = F.max(F.struct(priority.alias("priority"), "header"))[
            "header"
        ]
        groups_df = (
            headers_df.filter(is_eligible)
            .groupBy("digest")
            .agg(canonical_header.alias("original"), F.count("*").alias("records"))
        )
        joined_df = salted_join(
            headers_df, groups_df.filter("records > 1"), "digest", ["header"], "left"
        )
        is_revisit = is_eligible & F.coalesce(
            F.col("header") != F.col("original"), F.lit(False)
        )
        header = F.when(
            is_revisit, warc.revisit_header(F.col("header"), F.col("original"))
        ).otherwise(F.col("header"))
        rewritten_df = store(
            joined_df.select(
                header.alias("header"), "digest", is_revisit.alias("revisits")
            )
        )
        non_revisit_df = rewritten_df.filter("NOT revisits")
        payloads_df = self.payloads.read()
        batch_filters = (
            F.crc32("digest") % num_passes == pass_index
            for pass_index in range(num_passes)
        )
        batch_dfs = [
            _join_payloads(
                non_revisit_df.filter(in_batch), payloads_df.filter(in_batch)
            )
            for in_batch in batch_filters
        ]
        warc.write_files(
            [
                *batch_dfs,
                rewritten_df.filter("revisits").withColumn("payload", F.lit(b"")),
            ],
            folder,
        )
