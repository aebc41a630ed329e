"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import queries, secret_scan
from lendmart.runtime import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, INVALID_ID_ROWS, documents
from tests.support import rows_of

HIGH_ENTROPY_KEY = "q7ZkR2xV9mTb4LwJ8cYh3NpD"
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
FRAGMENTS = [
    "ToKen",
    "api_key",
    "paſswd",
    "=",
    ": ",
    "'",
    " ",
    "é\U0001f600",
    "AKIA",
    "0123456789",
    "abcdef",
    "Z",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(corpus):
    return secret_scan.train(secret_scan.bootstrap_samples(corpus))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_detects_known_patterns_at_code_point_offsets(model, text):
    assert [
        span for span in model.spans(text) if span[0] != "random"
    ] == reference_spans(text)


def test_corpus_scan_matches_reference_with_few_false_positives(
    spark, data_dir, corpus_rows
):
    results = rows_of(queries.secret_spans(spark, data_dir))
    for (doc_id, text), result in zip(corpus_rows, results, strict=True):
        spans = reference_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert result[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(result[5].split(","))
    assert sum("random" in result[5] for result in results) <= 2


def test_distinguishes_unseen_random_strings_from_identifiers(model):
    rng = random.Random(7)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_letters,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    assert sum(bool(model.spans(key)) for key in keys) >= 0.97 * len(keys)
    identifiers = (
        "getElementsByClassName AbstractSingletonProxyFactoryBean max_partition_bytes_per_task internationalization "
        "Donaudampfschifffahrtsgesellschaft DEFAULT_CONNECTION_TIMEOUT_MS /usr/local/share/applications "
        "content-security-policy-report-only 4111111111111111 2024-01-01/2024-12-31 ------------------------------"
    )
    assert model.spans(identifiers) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    secrets = [
        (100, f"ü token = '{'ab12' * 8}' and {HIGH_ENTROPY_KEY}."),
        (101, "AKIA" + "MADEUP00" * 2),
    ]
    clean = [
        row
        for row in EDGE_CASE_ROWS + INVALID_ID_ROWS
        if not reference_spans(row[1] or "")
    ]
    expected = [*clean, (100, "ü [REDACTED]' and [REDACTED]."), (101, "[REDACTED]")]
    assert rows_of(
        secret_scan.redact(documents(spark, clean + secrets), model)
    ) == rows_of(documents(spark, expected))
    scanned_df = secret_scan.scan(documents(spark, clean + secrets), model)
    assert scanned_df.count() == len(expected)
    assert rows_of(scanned_df.filter("size(spans) > 0"), "spans.kind") == [
        (["access"],),
        (["assign", "hex", "random"],),
    ]


def test_falls_back_to_patterns_when_a_training_class_is_missing(spark):
    labelled_rows = [(HIGH_ENTROPY_KEY, True), (None, False), ("word", None)]
    single_class_df = create_small_df(
        spark, labelled_rows, "text string, is_secret boolean"
    )
    for samples_df in (
        single_class_df,
        secret_scan.bootstrap_samples(documents(spark, [])),
    ):
        model = secret_scan.train(samples_df)
        assert model.spans(f"{HIGH_ENTROPY_KEY} secret=hunter2") == [("assign", 25, 39)]
    assert secret_scan.scan(documents(spark, []), model).count() == 0
