"""Detect credentials in text using known patterns and a randomness score.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long run of token characters is flagged as a secret if it is much more likely under the first model.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendmart.llm.arrays import Ragged, run_bounds
from lendmart.llm.tasks import (
    select_id_and_text,
    map_partitions,
    map_tables,
    ship_library,
    text_or_empty,
)

# The token alphabet, known secret patterns, and span kinds in tie-breaking order.
TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Alphabets commonly used by key and password generators.
RANDOM_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Symbol 0 represents both the start of a string and any character outside the alphabet.
_SYMBOLS = len(TOKEN_CHARACTERS) + 1
_SYMBOL_OF_BYTE = np.array(
    [TOKEN_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_SHAPE_OF_SYMBOL = np.array(
    [0, *(1 + c.isalnum() + c.isalpha() + c.islower() for c in TOKEN_CHARACTERS)]
)


def _transition_ids(strings: Ragged) -> np.ndarray:
    """Encode each character and its predecessor as a single transition id."""
    symbols = _SYMBOL_OF_BYTE[strings.values].astype(np.int64)
    previous = np.roll(symbols, 1)
    previous[strings.offsets[:-1][strings.lengths > 0]] = 0
    return previous * _SYMBOLS + symbols


def _transition_probabilities(counts: np.ndarray, shape_weight: float) -> np.ndarray:
    """Estimate the symbol transition matrix.

    It is interpolated with a coarser model over character shapes (lowercase, uppercase, digit, punctuation), so that
    words from unseen languages or jargon are not scored as random just because of their letter sequences.
    """
    one_hot = np.eye(_SHAPE_OF_SYMBOL.max() + 1)[_SHAPE_OF_SYMBOL]
    shape_counts = one_hot.T @ counts @ one_hot + 1
    shape_probs = (
        one_hot
        @ (shape_counts / shape_counts.sum(axis=1, keepdims=True) / one_hot.sum(axis=0))
        @ one_hot.T
    )
    symbol_probs = (counts + shape_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - shape_weight) * symbol_probs + shape_weight * shape_probs


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log-likelihood ratios (random vs. ordinary, in bits) and the detection thresholds."""

    log_ratios: np.ndarray
    min_length: int = 16
    min_bits: float = 12.0
    min_bits_per_character: float = 0.5

    def bits(self, strings: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each string. Positive values favour the random model."""
        encoded = Ragged.from_binary(pa.array(strings, pa.string()))
        return np.bincount(
            encoded.owners, self.log_ratios[_transition_ids(encoded)], len(strings)
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return the secrets in ``text`` as ``(kind, start, end)``, ordered by start and kind."""
        candidates = [
            ("assign", *m.span())
            for m in ASSIGNMENT.finditer(text)
            if len(m[2]) >= MIN_ASSIGNED_LENGTH
        ]
        for start, end in _token_runs(text, min(self.min_length, 20)):
            candidates += [
                ("access", *match.span())
                for match in ACCESS_KEY.finditer(text, start, end)
            ]
            candidates += [
                ("hex", *match.span())
                for match in HEX_STRING.finditer(text, start, end)
            ]
            threshold = max(self.min_bits, self.min_bits_per_character * (end - start))
            if (
                end - start >= self.min_length
                and self.bits([text[start:end]])[0] >= threshold
            ):
                candidates.append(("random", start, end))
        spans, max_end = [], 0
        for kind, start, end in sorted(
            candidates, key=lambda span: (span[1], KINDS.index(span[0]))
        ):
            if kind != "random" or end > max_end:
                spans.append((kind, start, end))
                max_end = max(max_end, end)
        return spans


def _token_runs(text: str, min_length: int) -> Iterator[tuple[int, int]]:
    """Find runs of at least ``min_length`` token characters. Each code point becomes one byte, preserving offsets."""
    is_token_char = (
        _SYMBOL_OF_BYTE.take(np.frombuffer(text.encode("ascii", "replace"), np.uint8))
        > 0
    )
    bounds = run_bounds(is_token_char)
    long_runs = np.flatnonzero(
        (np.diff(bounds) >= min_length) & is_token_char[bounds[:-1]]
    )
    return zip(bounds[long_runs].tolist(), bounds[long_runs + 1].tolist())


def train(samples: DataFrame, shape_weight: float = 0.4) -> SecretModel:
    """Fit both Markov models on all rows of ``text, is_secret``. Unlabelled rows are ignored.

    If either class has no samples, all log ratios are zero and only the known patterns detect secrets.
    """

    def count_transitions(tables):
        counts = np.zeros(2 * _SYMBOLS**2, np.int64)
        for table in tables:
            strings = Ragged.from_binary(table["text"])
            labels = table["is_secret"].to_numpy()[strings.owners]
            counts += np.bincount(
                _transition_ids(strings) + labels * _SYMBOLS**2, minlength=len(counts)
            )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    labelled = samples.select(
        text_or_empty().alias("text"), F.col("is_secret").cast("boolean")
    ).dropna()
    totals = (
        map_partitions(labelled, count_transitions, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), 2 * _SYMBOLS**2)
    ordinary, secret = counts.reshape(2, _SYMBOLS, _SYMBOLS)
    if not (ordinary.any() and secret.any()):
        return SecretModel(np.zeros(_SYMBOLS**2))
    return SecretModel(
        np.log2(
            _transition_probabilities(secret, shape_weight)
            / _transition_probabilities(ordinary, shape_weight)
        ).ravel()
    )


def _generate_identifier(words: Sequence[str], rng: random.Random) -> str:
    """Generate a synthetic identifier from ``words``, styled like a variable name, URL path or form value."""
    parts = rng.choices(words, k=rng.randint(1, 4))
    case_func = rng.choice(
        (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
    )
    parts = [case_func(part) for part in parts]
    if case_func is str.capitalize and rng.random() < 0.5:
        parts[0] = parts[0].lower()
    numbers = [
        str(rng.randrange(10 ** rng.choice((1, 2, 4, 8, 16))))
        for _ in range(rng.choice((0, 0, 1, 2)))
    ]
    parts = numbers if numbers and rng.random() < 0.3 else parts + numbers
    return (rng.choice(("", "_", "-", "/", "=")) * rng.choice((1, 1, 1, 2, 5))).join(
        parts
    )


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 1000, per_document: int = 40
) -> DataFrame:
    """Generate labelled samples for :func:`train` from an unlabelled corpus.

    Ordinary identifiers are built from the words of up to ``max_documents`` documents, sampled by text hash. An
    equal number of secrets is drawn at random from common alphabets. The output is deterministic for a given corpus.
    """

    def generate_samples(table):
        texts, labels = [], []
        for seed, words in zip(table["seed"].to_pylist(), table["text"].to_pylist()):
            rng = random.Random(seed)
            words = re.findall("[A-Za-z]{2,20}", words)
            for _ in range(per_document if words else 0):
                secret = "".join(
                    rng.choices(rng.choice(RANDOM_ALPHABETS), k=rng.randint(16, 48))
                )
                texts += [_generate_identifier(words, rng), secret]
                labels += [False, True]
        return {"text": texts, "is_secret": labels}

    seeded = (
        select_id_and_text(docs)
        .where(F.col("text").rlike("[A-Za-z]{2}"))
        .withColumn("seed", F.xxhash64("text"))
    )
    max_seed = (
        seeded.select("seed")
        .distinct()
        .orderBy("seed")
        .limit(max_documents)
        .agg(F.max("seed"))
        .scalar()
    )
    sampled = seeded.where(F.col("seed") <= max_seed).select("seed", "text").distinct()
    return map_tables(sampled, generate_samples, "text string, is_secret boolean")


def scan(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id, spans`` for each row. A span has a ``kind``, ``start`` and exclusive ``end`` in code points.

    - ``assign``: a keyword such as ``password`` and its assigned value of at least 6 characters;
    - ``access``: ``AKIA`` followed by at least 16 uppercase letters or digits;
    - ``hex``: at least 24 lowercase hexadecimal digits;
    - ``random``: a string that the model classifies as random, unless a span of another kind already covers it.

    Spans of different kinds may overlap. Null and empty texts have no spans. Rows are scanned independently, so
    null ids and duplicate rows are processed like any other row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def scan_batch(table):
        spans = pa.array(
            [model.spans(text) for text in table["text"].to_pylist()], arrow_type
        )
        return {"doc_id": table["doc_id"], "spans": spans}

    return map_tables(
        select_id_and_text(docs), scan_batch, f"doc_id long, spans {SPANS_TYPE}"
    )


def redact(docs: DataFrame, model: SecretModel, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the spans that :func:`scan` reports with ``mask``, merging overlaps. Null texts stay null."""
    ship_library(docs.sparkSession)

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for _, start, end in model.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (text.as_py() and redact_text(text.as_py()) for text in texts),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn("text", redact_udf(F.col("text").cast("string")))
