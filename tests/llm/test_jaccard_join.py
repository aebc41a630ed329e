import random
from itertools import combinations

import numpy as np
import pytest

from lendmart.llm import queries
from lendmart.llm.count_tree import CountTree, count_vectors, is_similar
from lendmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    shingle_sets,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    TINY_SIZING,
    INVALID_ID_ROWS,
    to_ragged_bytes,
    documents,
    replace_random_words,
    split_lowercase_words,
    random_text,
)
from tests.support import rows_of


def brute_force_components(rows, shingle_size=5, threshold_percent=80):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` rows by comparing every pair of documents."""
    shingles = {}
    for doc_id, text in rows:
        tokens = split_lowercase_words(text)
        shingles[doc_id] = {
            " ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (left_id, smaller), (right_id, larger) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if smaller and 100 * len(smaller) >= threshold_percent * len(larger):
            overlap = len(smaller & larger)
            if 100 * overlap >= threshold_percent * (
                len(smaller) + len(larger) - overlap
            ):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                components |= dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_rows():
    """Build near duplicates around the threshold, a transitive chain, pairs at and just below the threshold, and exact duplicates."""
    unique_words = [f"n{i}" for i in range(600)]
    texts = [
        replace_random_words(random_text(1, 150), seed, seed % 5) for seed in range(160)
    ]
    texts += [
        " ".join(unique_words[start : start + 104]) for start in range(0, 200, 10)
    ]
    texts += [
        " ".join(unique_words[start:stop])
        for start, stop in ((310, 414), (310, 394), (450, 554), (450, 533))
    ]
    texts += ["The same short text"] * 150 + [
        random_text(seed, 12, 3) for seed in range(60)
    ]
    return (
        list(zip(random.Random(0).sample(range(100, 9000), len(texts)), texts))
        + EDGE_CASE_ROWS
    )


def test_count_tree_candidates_match_similarity_bound():
    texts = [
        replace_random_words(random_text(seed % 40, 50 + 9 * (seed % 40)), seed, 2)
        for seed in range(300)
    ]
    shingles = shingle_sets(to_ragged_bytes(texts), 5)
    vectors = count_vectors(shingles)
    sizes = shingles.lengths
    passes_bound = is_similar(
        np.minimum(vectors[:, None], vectors).sum(axis=2, dtype=int),
        sizes[:, None],
        sizes,
        80,
    )
    candidate_pairs = [
        pair
        for batch in CountTree(vectors, sizes).candidates(vectors, sizes, 80)
        for pair in zip(*batch)
    ]
    assert sorted(candidate_pairs) == list(zip(*np.nonzero(passes_bound)))
    assert len(candidate_pairs) < 0.05 * len(texts) ** 2


def test_corpus_clusters_match_brute_force(spark, data_dir, corpus_rows):
    assert rows_of(queries.jaccard_classes(spark, data_dir)) == brute_force_components(
        corpus_rows
    )


@pytest.mark.parametrize(
    "words, percent, count_links", [(5, 80, True), (5, 80, False), (2, 55, True)]
)
def test_dense_clusters_chains_and_threshold_pairs_across_many_tiles(
    spark, words, percent, count_links
):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(words, percent, chunk_sets=20)
    expected = [
        row if count_links else row[:3]
        for row in brute_force_components(rows, words, percent)
    ]
    assert (
        rows_of(
            cluster_near_duplicates(
                documents(spark, rows), config, count_links, TINY_SIZING
            )
        )
        == expected
    )


def test_clusters_duplicate_rows_and_keeps_one_full_row_per_cluster(spark):
    extra_rows = [
        (8, random_text(9, 200)),
        (7, replace_random_words(random_text(9, 200), 1, 1)),
        (10, None),
        (11, ""),
    ]
    docs_df = documents(spark, INVALID_ID_ROWS + extra_rows)
    clusters = rows_of(
        cluster_near_duplicates(docs_df), "doc_id", "component_id", "n_links"
    )
    assert clusters == [
        (1, 1, 1),
        (1, 1, 1),
        (2, 2, 0),
        (2, 2, 0),
        (7, 7, 1),
        (8, 7, 1),
        (10, 10, 0),
        (11, 11, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (7,),
        (10,),
        (11,),
        (None,),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
