"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.rows import join_on_id, keep_representatives
from lendmart.llm.scratch import interim_tables, store
from lendmart.llm.tasks import select_id_and_text
from lendmart.operators.skew import (
    broadcast_if_small,
    explode_salts,
    compute_salt,
    salted_join,
)

Keep = Literal["smallest", "largest"]

# Target number of duplicate rows per salt. Each salt is joined against its own replica of the text.
COPIES_PER_SALT = 64


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _copies(
    texts_df: DataFrame, keep: Keep, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc_id, text_key, keep_id, group_size`` for documents whose text occurs in more than one row."""
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    hashed_df = texts_df.withColumn("hash", content_hash(F.col("text")))
    with interim_tables(texts_df.sparkSession) as materialize:
        id_hashes_df = materialize(hashed_df.select("doc_id", "hash"))
        duplicate_hashes_df = (
            id_hashes_df.groupBy("hash").count().filter(F.col("count") > 1)
        )
        salt_counts_df = duplicate_hashes_df.select(
            "hash", F.ceil(F.col("count") / COPIES_PER_SALT).alias("lanes")
        )
        candidate_ids_df = materialize(
            salted_join(
                id_hashes_df, salt_counts_df, "hash", ["doc_id"], "inner"
            ).distinct()
        )

        # Shuffle only texts with a duplicate hash. The text is part of the key, so hash collisions stay separate.
        candidates_df = materialize(
            join_on_id(
                hashed_df, broadcast_if_small(candidate_ids_df), "inner", also=["hash"]
            )
        )
        groups_df = candidates_df.groupBy("hash", "text", "lanes").agg(
            keep_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        replicas_df = groups_df.filter(F.col("group_size") > 1).withColumn(
            "lane", explode_salts(F.col("lanes"))
        )
        members_df = candidates_df.withColumn(
            "lane", compute_salt(["doc_id"], "lanes")
        ).join(replicas_df, ["hash", "lane", "text"])
        return store(
            members_df.select(
                "doc_id", F.xxhash64("text").alias("text_key"), "keep_id", "group_size"
            ).distinct()
        )


def find_duplicate_groups(
    docs: DataFrame,
    keep: Keep = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return every row with its duplicate group, as ``doc_id, text, keep_id, group_size, kept``.

    ``keep_id`` is the id retained among all rows with byte-identical text. Text is not normalised, and null texts
    equal empty ones. Hash collisions never merge different texts. Each occurrence of a repeated row counts towards
    ``group_size`` and gets the same result. A null id is retained only if its group has no other id.
    """
    texts_df = select_id_and_text(docs)
    duplicates_df = broadcast_if_small(_copies(texts_df, keep, content_hash))
    joined_df = join_on_id(
        texts_df.withColumn("text_key", F.xxhash64("text")),
        duplicates_df,
        "left",
        also=["text_key"],
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined_df.select(
        "doc_id",
        "text",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Return exactly one row of ``docs`` per distinct text, with all its columns, even if that row is repeated."""
    duplicates_df = _copies(select_id_and_text(docs), keep, md5_bytes)
    is_representative = F.col("keep_id").eqNullSafe(F.col("doc_id"))
    return keep_representatives(
        docs,
        duplicates_df.select("doc_id", "text_key", is_representative.alias("stays")),
    )
