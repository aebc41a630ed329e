import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendmart.llm import queries, toxicity
from lendmart.runtime import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, INVALID_ID_ROWS, documents, random_text
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, toxic int"


def test_features_are_distinct_character_ngrams_per_text():
    texts = ["", "a", "Abab\nABAB", "ÜÇ\U0001f600 x"]
    hashes = toxicity.ngram_hashes(pa.chunked_array([texts]))
    for index, text in enumerate(texts):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngrams = {
            padded[start : start + size]
            for size in range(3, 9)
            for start in range(len(padded) - size + 1)
        }
        assert len(hashes[index]) == len(ngrams)
        assert (
            hashes[index].tolist()
            == toxicity.ngram_hashes(pa.chunked_array([[text]])).values.tolist()
        )


def test_predicts_held_out_corpus_labels(spark, large_data_dir):
    scores_df = queries.toxicity_scores(spark, large_data_dir)
    labels_df = queries.read_table(spark, large_data_dir, "labels")
    # Exclude low-quality documents: they were corrupted after labelling and may have lost their toxic content.
    eval_df = scores_df.filter("held_out").join(
        labels_df.filter("quality = 1"), "doc_id"
    )
    positive_rates = dict(eval_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_detects_insult_at_end_of_long_text_regardless_of_partitioning(spark):
    # "Blorft" is a synthetic insult.
    rows = [
        (seed, random_text(seed, 50) + (" Blorft" if seed % 5 == 0 else ""))
        for seed in range(1000, 1400)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1001, None),
        (1000, 0),
        (9999, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS + INVALID_ID_ROWS)
    labels_df = create_small_df(spark, label_rows, LABELS_SCHEMA)
    model, repartitioned_model = (
        toxicity.train(docs_df.repartition(partitions), labels_df, max_fit_rows=300)
        for partitions in (1, 7)
    )
    assert model.weights.tolist() == repartitioned_model.weights.tolist()
    unseen_rows = [
        *EDGE_CASE_ROWS,
        *INVALID_ID_ROWS,
        (5000, random_text(1, 30_000) + " bLORFT"),
    ]
    scores = rows_of(toxicity.score(documents(spark, unseen_rows), model))
    assert len(scores) == len(unseen_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [5000]


@pytest.mark.parametrize(
    "marks, share", [([], 1 / 3), ([(1, 0)], 1 / 4), ([(1, 1), (2, 1)], 3 / 5)]
)
def test_score_is_constant_when_a_training_class_is_missing(spark, marks, share):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = toxicity.train(docs_df, create_small_df(spark, marks, LABELS_SCHEMA))
    assert rows_of(toxicity.score(docs_df, model)) == [
        (1, pytest.approx(share)),
        (2, pytest.approx(share)),
    ]
    assert toxicity.score(documents(spark, []), model).count() == 0
