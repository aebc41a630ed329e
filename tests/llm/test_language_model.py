import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendmart.llm import language_model, queries
from lendmart.llm.elias_fano import EliasFano
from lendmart.llm.language_model import LanguageModel
from lendmart.llm.ngram_trie import Quantiser
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    TINY_SIZING,
    INVALID_ID_ROWS,
    documents,
    split_lowercase_words,
    random_text,
)
from tests.support import rows_of

START, END = object(), object()


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order=3, discount=0.9, bits=8):
        self.order = order
        self.discount = discount
        self.quantiser = Quantiser(bits)
        self.counts = Counter()
        self.totals = Counter()
        self.successors = Counter()
        for text in texts:
            for ngrams in self.grams(text):
                self.counts.update(ngrams)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.successors[ngram[:-1]] += 1
        self.rounded = {}

    def grams(self, text):
        tokens = (START, *split_lowercase_words(text), END)
        return [
            [tokens[end - size : end] for size in range(1, min(self.order, end) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    def stored(self, prob):
        if prob not in self.rounded:
            self.rounded[prob] = self.quantiser.decode(
                self.quantiser.encode(np.array([prob]))
            )[0]
        return self.rounded[prob]

    def score(self, text):
        num_known, base_score, score = 0, 0.0, 0.0
        for unigram, *higher_order_ngrams in (token_ngrams := self.grams(text)):
            prob = (self.counts[unigram] + 1) / (
                self.totals[()] + self.successors[()] + 1
            )
            num_known = num_known + (unigram in self.counts)
            base_score = base_score + math.log10(prob)
            for ngram in higher_order_ngrams:
                if context_count := self.totals[ngram[:-1]]:
                    backoff = self.stored(
                        self.discount * self.successors[ngram[:-1]] / context_count
                    )
                    prob = (
                        self.stored(
                            max(self.counts[ngram] - self.discount, 0) / context_count
                        )
                        + backoff * prob
                    )
            score += math.log10(min(prob, 1))
        return len(token_ngrams), num_known, base_score, score


def assert_scores(actual, rows, reference_model):
    expected = sorted(
        ((doc_id, *reference_model.score(text)) for doc_id, text in rows),
        key=lambda row: (row[0] is None, row),
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9, abs=1e-9) for row in expected
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**61)),
    st.lists(st.integers(0, 50) | st.integers(0, 2**62)),
)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    encoded = EliasFano.encode(values)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert encoded.successor(targets).tolist() == values.searchsorted(targets).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 256, 100_000))
    assert 64 * len(EliasFano.encode(values).words) <= 10.1 * len(values)


@pytest.mark.parametrize("bits, decades", [(8, 0.056), (16, 0.0003)])
def test_quantisation_error_is_within_tolerance(bits, decades):
    quantiser = Quantiser(bits)
    probs = np.logspace(-14, 0, 5000)
    assert (
        np.abs(np.log10(quantiser.decode(quantiser.encode(probs)) / probs)).max()
        < decades
    )
    assert quantiser.decode(quantiser.encode(np.array([0.0, 1.0]))).tolist() == [
        0.0,
        1.0,
    ]


def test_corpus_scores_match_reference_and_beat_unigrams_on_held_out_texts(
    spark, data_dir, corpus_rows
):
    reference_model = ReferenceModel(
        text
        for doc_id, text in corpus_rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    scores_df = queries.lm_scores(spark, data_dir)
    assert_scores(
        rows_of(scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score"),
        corpus_rows,
        reference_model,
    )
    assert rows_of(scores_df.select("train_tokens").distinct()) == [
        (reference_model.totals[()],)
    ]
    base_score, score = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > base_score


@pytest.mark.parametrize("order", [2, 4])
def test_scores_edge_case_rows_and_contexts_split_across_shards(spark, tmp_path, order):
    skewed_rows = [
        (1000 + seed, f"of the {random_text(seed, 40, 30)} always follows " * 3)
        for seed in range(30)
    ]
    training_rows = (
        [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 5000]
        + INVALID_ID_ROWS
        + skewed_rows
    )
    language_model.train(
        documents(spark, training_rows),
        str(tmp_path),
        order,
        bits=12,
        sizing=TINY_SIZING,
    )
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.trie_shards > TINY_SIZING.fan_out
    scoring_rows = [
        *training_rows,
        (5000, "of the unseen always never of of the the"),
        (5001, random_text(9, 14_000, 60)),
    ]
    actual = rows_of(
        language_model.score(documents(spark, scoring_rows), model, sizing=TINY_SIZING)
    )
    assert_scores(
        actual,
        scoring_rows,
        ReferenceModel((text for _, text in training_rows), order, bits=12),
    )


@pytest.mark.parametrize("first_unseen", [0, 1010])
def test_held_out_rows_are_excluded_from_training_even_when_they_fill_blocks(
    spark, tmp_path, first_unseen
):
    rows = [
        (1, None),
        (2, ""),
        (None, "never learnt"),
        *((1000 + seed, random_text(seed, 150, 40)) for seed in range(30)),
    ]
    is_training_row = F.col("doc_id") < first_unseen
    model, scores_df = language_model.train_and_score(
        documents(spark, rows), is_training_row, str(tmp_path), sizing=TINY_SIZING
    )
    reference_model = ReferenceModel(
        text for doc_id, text in rows if doc_id is not None and doc_id < first_unseen
    )
    assert (model.tokens, model.distinct_tokens) == (
        reference_model.totals[()],
        reference_model.successors[()],
    )
    assert_scores(rows_of(scores_df), rows, reference_model)


def test_empty_corpus_trains_empty_model(spark, tmp_path):
    model = language_model.train(documents(spark, []), str(tmp_path))
    assert rows_of(language_model.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert language_model.score(documents(spark, []), model).count() == 0
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, []), str(tmp_path))
