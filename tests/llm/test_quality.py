import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart import runtime
from lendmart.llm import quality, queries
from lendmart.runtime import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, INVALID_ID_ROWS, documents, split_words
from tests.support import get_physical_plan, rows_of

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(corpus):
    return quality.fit_references(corpus)


def test_corpus_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, data_dir, corpus_rows
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(verdicts_df))
    assert rows_of(verdicts_df, *BASE_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in corpus_rows
    ]
    labelled_df = verdicts_df.where("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_edge_case_metrics_match_reference(spark):
    half_repeated_text = " ".join(
        f"w{i}" for i in [*range(15), *range(100, 130), *range(15)]
    )
    rows = [
        *EDGE_CASE_ROWS,
        *INVALID_ID_ROWS,
        (500, half_repeated_text),
        (501, half_repeated_text.replace("w100 ", "")),
        (502, "a a a a <#|>"),
    ]
    actual = rows_of(quality.assess_quality(documents(spark, rows)), *BASE_COLUMNS)
    assert Counter(actual) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_js_distance_matches_bias_corrected_jensen_shannon(spark):
    counts = np.array([700, 0, 300, 0])
    reference_probs = np.array([0.5, 0.25, 0.0, 0.25])
    entropy = lambda p: -(p[p > 0] * np.log2(p[p > 0])).sum()
    divergence = (
        entropy((counts / 1000 + reference_probs) / 2)
        - (entropy(counts / 1000) + entropy(reference_probs)) / 2
    )
    distance = quality.js_distance(
        F.lit(counts.tolist()), F.lit(1000), F.lit(reference_probs.tolist())
    )
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        math.sqrt(divergence - 3 / (8000 * math.log(2)))
    )


def test_references_contain_most_common_words_per_language(corpus, references):
    references = references.collect()
    assert {reference.lang for reference in references} == {"de", "en", "es", "fr"}
    german = next(reference for reference in references if reference.lang == "de")
    counts = Counter(
        word
        for (text,) in rows_of(corpus.where("lang = 'de'"), "text")
        for word in split_words(text)
    )
    assert (
        german.common_words
        == sorted(counts, key=lambda word: (-counts[word], word))[
            : len(german.common_words)
        ]
    )
    assert german.word_shares[0] == max(counts.values()) / counts.total()


def test_keeps_prose_with_any_language_label_and_drops_low_quality_text(
    spark, corpus, references
):
    kept_ids_df = (
        quality.assess_quality(corpus.where("lang = 'de'"), references)
        .where("kept AND n_words > 300")
        .select("doc_id")
    )
    clean_text = corpus.join(kept_ids_df, "doc_id").orderBy("doc_id").first().text
    # Deliberately low-quality samples: all-caps text, a list of numbers, and a list of rare words.
    numeric_text = " ".join(map(str, random.Random(0).sample(range(10**6), 300)))
    low_quality_texts = [
        clean_text.upper(),
        numeric_text,
        " ".join(word for word in clean_text.split() if len(word) > 6),
    ]
    docs_df = documents(
        spark,
        enumerate([clean_text, clean_text, clean_text, clean_text, *low_quality_texts]),
    )
    docs_df = docs_df.withColumn(
        "lang", F.get(F.lit(["de", "en", "unheard of"]), F.col("doc_id").cast("int"))
    )
    assert rows_of(quality.drop_low_quality(docs_df, references)) == rows_of(
        docs_df.where("doc_id < 4")
    )


def test_falls_back_to_base_rules_without_references(spark):
    verdicts_df = quality.assess_quality(
        documents(spark, [INVALID_ID_ROWS[0], (2, "short")])
    )
    assert rows_of(verdicts_df, "doc_id", "kept", "word_distance") == [
        (1, True, None),
        (2, False, None),
    ]
    assert quality.drop_low_quality(documents(spark, [])).count() == 0


def make_synthetic_text(seed, suffix, num_words=300):
    """Generate clean text in a synthetic language whose words all end in ``suffix``."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprt" for vowel in "aeiou"]
    ranks = (int(2499 ** rng.random()) for _ in range(num_words))
    return " ".join(
        syllables[rank // 50] + syllables[rank % 50] + suffix for rank in ranks
    )


def test_keeps_clean_prose_in_rare_languages(spark):
    rows = [(seed, make_synthetic_text(seed, "x"), "rare") for seed in range(4)] + [
        (4, make_synthetic_text(4, "q"), "tiny")
    ]
    common_lang_df = spark.range(5, 5005).select(
        "id", F.lit(make_synthetic_text(5, "s")), F.lit("usual")
    )
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, lang string"
    ).union(common_lang_df)
    verdicts = rows_of(
        quality.assess_quality(docs_df).where("doc_id < 6"),
        "doc_id",
        "kept",
        "reference_lang",
    )
    assert verdicts == [
        (doc_id, True, lang)
        for doc_id, lang in enumerate(["rare"] * 4 + [None, "usual"])
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.MAX_BROADCAST_BYTES, 0])
def test_joined_and_inlined_references_give_same_verdicts(
    corpus, references, monkeypatch, broadcast_bytes
):
    lang_labels = F.array("lang", "lang", F.lit("en"), F.lit("unheard of"), F.lit(None))
    docs_df = corpus.where("doc_id < 300").withColumn(
        "lang", F.get(lang_labels, (F.col("doc_id") % 5).cast("int"))
    )
    docs_df = docs_df.union(docs_df.where("doc_id < 20"))
    inlined_verdicts = rows_of(quality.assess_quality(docs_df, references))
    monkeypatch.setattr(quality, "INLINED_REFERENCES", 2)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert rows_of(quality.assess_quality(docs_df, references)) == inlined_verdicts
