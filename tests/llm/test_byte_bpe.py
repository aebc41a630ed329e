import base64
import hashlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lendmart.llm import byte_bpe, queries
from lendmart.llm.pretokens import PRETOKEN_PATTERN, pretoken_bounds
from lendmart.llm.vocabulary import Vocabulary, tokenizer_file
from lendmart.runtime import create_small_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    INVALID_ID_ROWS,
    to_ragged_bytes,
    documents,
)
from tests.support import get_physical_plan, rows_of

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("'''   \n\t\x1c\x85 　strevmldS0٣½é漢́.!\U0001f600\U00020000", max_size=30)
)


@pytest.fixture(scope="module")
def encoding():
    lines = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(texts, vocabulary):
    block = pa.table({"text": pa.array(texts, pa.string())})
    return [
        row
        for _, ids in byte_bpe.encode_block(block, vocabulary)
        for row in ids.to_list().to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_pretokenization_matches_regex(texts):
    data = "".join(texts).encode()
    bounds = pretoken_bounds(to_ragged_bytes(texts))
    pretokens = [data[start:stop].decode() for start, stop in zip(bounds, bounds[1:])]
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(PRETOKEN_PATTERN, text)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaa.-0 =e", max_size=200), min_size=1))
def test_overlapping_merges_match_tiktoken(vocabulary, encoding, texts):
    assert encode_texts(texts, vocabulary) == encoding.encode_ordinary_batch(
        texts, num_threads=1
    )


def test_merges_are_batched_into_few_steps(vocabulary, encoding, monkeypatch):
    # Synthetic texts: each vocabulary token concatenated with the next.
    tokens = [
        bytes(vocabulary.tokens[token_id]).decode(errors="ignore")
        for token_id in range(len(vocabulary))
    ]
    texts = [first + second.strip() for first, second in pairwise(tokens)]
    add_calls = []
    original_add = byte_bpe._PairIndex.add
    monkeypatch.setattr(
        byte_bpe._PairIndex, "add", lambda *args: add_calls.append(original_add(*args))
    )
    assert encode_texts(texts, vocabulary) == list(map(encoding.encode_ordinary, texts))
    assert len(add_calls) < 500


def test_code_point_encodings_match_tiktoken(vocabulary, encoding):
    code_points = [
        code_point
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    mismatches = [
        text
        for text, ids in zip(texts, encode_texts(texts, vocabulary))
        if ids != encoding.encode_ordinary(text)
    ]
    assert [hex(ord(text[0])) for text in mismatches] == []


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, data_dir, corpus_rows, encoding
):
    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    result_df = queries.bpe_round_trip(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert rows_of(result_df) == [
        (doc_id, *compute_count_and_digests(text)) for doc_id, text in corpus_rows
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, encoding):
    rows = EDGE_CASE_ROWS + INVALID_ID_ROWS
    encoded_df = byte_bpe.encode(documents(spark, rows), vocabulary, block_bytes=500)
    actual = byte_bpe.decode(
        encoded_df.withColumn("copy", encoded_df.ids), vocabulary
    ).collect()
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(spark, vocabulary):
    assert rows_of(
        byte_bpe.decode(create_small_df(spark, [(None,)], "ids array<int>"), vocabulary)
    ) == [(b"",)]
    with pytest.raises(PythonException, match="ids must lie between"):
        byte_bpe.decode(
            create_small_df(spark, [([5, 99_999],)], "ids array<int>"), vocabulary
        ).collect()


def test_both_file_formats_load_identical_merges(vocabulary):
    json_vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_file("byte_bpe_50k.json")
    )
    assert json_vocabulary.merges.tolist() == vocabulary.merges.tolist()
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(tokenizer_file("word_bpe_49k.json"))
