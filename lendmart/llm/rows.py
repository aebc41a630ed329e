"""Apply an operator's results to the full input rows, regardless of their other column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.tasks import text_or_empty
from lendmart.operators.skew import broadcast_if_small


def join_on_id(
    rows: DataFrame, table: DataFrame, how: str, also: Sequence[str] = ()
) -> DataFrame:
    """Join on ``doc_id`` and the columns in ``also`` using null-safe equality."""
    join_keys = ["doc_id", *also]
    right = table.select(
        F.struct(*join_keys).alias("_key"),
        *(name for name in table.columns if name not in join_keys)
    )
    return rows.join(
        right, F.struct(*(rows[name] for name in join_keys)) == right["_key"], how
    ).drop(right["_key"])


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that belong to no group, plus one row for each retained group member.

    ``members`` is a materialized table of ``doc_id``, ``text_key`` (the text's ``xxhash64``) and the flag ``stays``.
    Rows with the same id and text are deduplicated deterministically, regardless of input order.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        F.struct("*").alias("row"),
    )
    members = broadcast_if_small(members)
    ungrouped = join_on_id(keyed, members, "left_anti", also=["text_key"])
    retained = join_on_id(
        keyed, members.filter("stays"), "left_semi", also=["text_key"]
    )
    representatives = retained.groupBy("doc_id", "text_key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return ungrouped.select("row.*").union(representatives.select("row.*"))
