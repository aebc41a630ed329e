"""Small synthetic corpora for the tests."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.arrays import Ragged
from lendmart.llm.blocks import TaskSizing
from lendmart.runtime import create_small_df

# Small enough that a few kilobytes span many blocks and shards, and messages need several shuffle hops.
TINY_SIZING = TaskSizing(block_bytes=8000, shard_items=400, fan_out=4)

# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "hash",
    "kept",
    "count",
    "words",
    "ids",
    "start",
    "text_key",
    "lanes",
    "_lane",
    "score",
    "a.b",
)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Two words",
    "ÄÖ äö İ \U0001f600 漢字 no break next\u0085line end nul\x00byte",
    "it's  they'RE 'll   x\n\n y \n",
    "a" * 3000,
    "ab " * 700,
    "same line\nsame line\n\n \n\nsame line\r\nsame line",
    random_text(1, 30_000),
    random_text(2, 80),
    random_text(2, 80),
]
EDGE_CASE_ROWS = [
    (doc_id * 7 - 20, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
] + [(2**62, random_text(2, 80))]

# A duplicate row, two different texts sharing an id, and a row with a null id.
INVALID_ID_ROWS = [
    (1, random_text(5, 60)),
    (1, random_text(5, 60)),
    (2, random_text(6, 60)),
    (2, random_text(7, 60)),
    (None, random_text(6, 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that expose name collisions."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_ragged_bytes(texts: Iterable[str | bytes]) -> Ragged:
    return Ragged.from_binary(pa.array(list(texts), pa.binary()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
