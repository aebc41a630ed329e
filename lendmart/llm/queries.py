"""Queries that apply each operator to a whole table in ``data_dir``, reducing large outputs to counts and digests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_model,
    packing,
    quality,
    repeated_spans,
    secret_scan,
    toxicity,
    warc,
)
from lendmart.llm.content_archive import ContentArchive
from lendmart.llm.scratch import store
from lendmart.llm.vocabulary import Vocabulary, tokenizer_file
from lendmart.operators.skew import salted_join
from lendmart.runtime import create_scratch_dir
from lendmart.sources import files

END_OF_DOCUMENT_ID = 1
MIN_REVISIT_BYTES = 1000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _sha256(content: Column | str) -> Column:
    return F.sha2(content, 256)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one seventh of them held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, 7)
    model, scores = language_model.train_and_score(
        docs, ~held_out, create_scratch_dir(spark)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_tiktoken(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        "ids",
    )
    return (
        byte_bpe.decode(encoded, vocabulary)
        .withColumn("decoded_sha256", _sha256("decoded"))
        .drop("decoded")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it links to."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, data_dir))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes, returning per-document counts and a digest of the remaining text."""
    return repeated_spans.remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of those matching known patterns."""
    docs = read_table(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan(
        docs, secret_scan.train(secret_scan.bootstrap_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        _sha256(format_spans(filter_spans(*pattern_kinds))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and keep flag."""
    return quality.assess_quality(read_table(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack chunks of ``docs`` into 2048-token sequences using the standard vocabulary."""
    return packing.pack_sequences(
        docs,
        Vocabulary.from_tokenizer_json(tokenizer_file("byte_bpe_50k.json")),
        END_OF_DOCUMENT_ID,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained with one fifth of the labels held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages by content, export them as WARC files with revisit records, and summarise those files."""
    records = warc.response_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archive = ContentArchive.create(records, create_scratch_dir(spark))
    export_dir = create_scratch_dir(spark)
    page_id = warc.field(warc.PAGE_ID).cast("long")
    archive.export(export_dir, MIN_REVISIT_BYTES, priority=page_id)

    summaries = warc.read_files(spark, export_dir).select(
        page_id.alias("page_id"),
        warc.field("WARC-Type").alias("record_type"),
        F.coalesce(warc.field("WARC-Refers-To"), warc.field("WARC-Record-ID")).alias(
            "holder"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    summaries = store(summaries)
    is_revisit = F.col("record_type") == "revisit"
    responses = summaries.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["holder"])
    )
    revisits = summaries.filter(is_revisit).select("page_id", "record_type", "holder")
    resolved = salted_join(revisits, originals, "holder", ["page_id"], "left")
    all_records = responses.unionByName(resolved, allowMissingColumns=True)
    return all_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    groups = exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir), keep="largest"
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", _sha256("text").alias("text_sha256")
    )
