import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendmart.llm import queries
from lendmart.llm.repeated_spans import SpanRules, remove_repeats
from lendmart.llm.run_index import RunIndex, suffix_array
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    TINY_SIZING,
    INVALID_ID_ROWS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import rows_of

TEXT_STRATEGY = st.binary(min_size=1, max_size=40) | st.text(
    "ab\x00", min_size=1, max_size=200
).map(str.encode)


def reference_span_dedup(rows, min_length=100):
    """Remove repeated spans in one pass over the sorted documents and return ``(doc_id, n_bytes, removed, kept)`` rows."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_run_index_returns_predecessor_and_lcp_for_each_suffix(data):
    text = np.frombuffer(data, np.uint8)
    suffix_order = sorted(range(len(data) + 1), key=lambda start: data[start:])
    assert suffix_array(text).tolist() == suffix_order
    expected = [
        (pos, prev_pos, len(commonprefix([data[pos:], data[prev_pos:]])))
        for prev_pos, pos in zip(suffix_order, suffix_order[1:])
    ]
    assert [
        row
        for batch in RunIndex.build(text).matching_statistics(text)
        for row in zip(*batch)
    ] == sorted(expected)


def test_bwt_of_repeated_text_adds_few_runs_and_is_invertible():
    data = random_text(1, 300).encode()
    single_index, repeated_index = (
        RunIndex.build(np.frombuffer(data * num_copies, np.uint8))
        for num_copies in (1, 20)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 4
    bwt = np.repeat(repeated_index.symbols, repeated_index.lengths)
    lf_mapping = np.argsort(np.argsort(bwt, kind="stable"))
    row = 0
    reversed_bytes = []
    while bwt[row] >= 0:
        reversed_bytes.append(bwt[row])
        row = lf_mapping[row]
    assert bytes(reversed(reversed_bytes)) == data * 20


def test_corpus_span_dedup_matches_reference(spark, data_dir, corpus_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_span_dedup(corpus_rows)
    ]
    assert rows_of(queries.repeat_removal(spark, data_dir)) == expected


@pytest.mark.parametrize("length, lane_occurrences", [(100, 8), (23, 64)])
def test_frequent_spans_and_boundary_cases_across_many_partitions(
    spark, length, lane_occurrences
):
    frequent_passage = random_text(3, 60)
    boundary_text = "é" * 20 + random_text(4, 60)
    texts = [
        f"{random_text(100 + seed, 20)} {frequent_passage[seed % 9 :]} {random_text(200 + seed % 40, 10)}"
        for seed in range(90)
    ]
    texts += [replace_random_words(random_text(5, 300), seed, 3) for seed in range(6)]
    texts += [boundary_text, boundary_text[:70], boundary_text[70:]]
    texts += [
        f"<{size}>{boundary_text[20 : 20 + size]}<{size}>"
        for size in (length - 1, length)
    ]
    rows = (
        list(zip(random.Random(0).sample(range(100, 9000), len(texts)), texts))
        + EDGE_CASE_ROWS
    )
    rules = SpanRules(length, home_bytes=256, lane_occurrences=lane_occurrences)
    assert rows_of(
        remove_repeats(documents(spark, rows), rules, TINY_SIZING)
    ) == reference_span_dedup(rows, length)


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    result_df = remove_repeats(
        documents(spark, [*INVALID_ID_ROWS, (3, INVALID_ID_ROWS[0][1])])
    )
    removed_span_counts = [
        (doc_id, len(removed))
        for doc_id, removed in rows_of(result_df, "doc_id", "removed")
    ]
    assert removed_span_counts == [(1, 0), (1, 0), (2, 0), (2, 0), (3, 1), (None, 0)]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
