import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendmart.llm import corpus_index, packing, queries
from lendmart.llm.arrays import Ragged, lengths_to_offsets
from lendmart.llm.bm25 import Bm25, ShardIndex, inverse_document_frequencies
from lendmart.llm.mapped import map_arrays
from lendmart.llm.vocabulary import tokenizer_file
from tests.llm.samples import EDGE_CASE_ROWS, INVALID_ID_ROWS, documents
from tests.support import rows_of


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sum_contiguous_tokens(pieces, group_column, offset_column):
    """Return the token count per document or sequence, asserting that its pieces are contiguous from offset 0."""
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == totals[piece[group_column]] and piece.length > 0
        totals[piece[group_column]] += piece.length
    return totals


def test_index_ranks_unused_documents_by_bm25():
    rng = random.Random(0)
    docs = [
        [int(50 ** rng.random()) for _ in range(rng.randint(1, 40))] for _ in range(60)
    ]
    doc_frequencies = np.bincount(
        [term for doc in docs for term in set(doc)], minlength=50
    )
    idf = inverse_document_frequencies(doc_frequencies, len(docs))
    avg_doc_length = np.mean([len(doc) for doc in docs])
    index = ShardIndex(
        Ragged(np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])),
        Bm25(idf, avg_doc_length),
    )

    def score(doc):
        norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length)
        return sum(
            idf[term] * doc.count(term) * 2.2 / (doc.count(term) + norm)
            for term in set(docs[0])
        )

    index.unused[:10] = False
    neighbour_scores = [
        score(docs[neighbour]) for neighbour in index.take_neighbours(0)
    ]
    assert neighbour_scores == pytest.approx(
        sorted(map(score, docs[10:]), reverse=True), rel=1e-5
    )
    assert not index.unused.any()


def test_packs_every_corpus_token_once_with_minimal_padding(
    spark, data_dir, corpus_rows, ids_of
):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in corpus_rows}
    assert sum_contiguous_tokens(pieces, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    sequence_lengths = sorted(
        sum_contiguous_tokens(pieces, "sequence_id", "offset").values()
    )
    assert set(sequence_lengths[1:]) == {2048}


def test_packs_same_topic_documents_together(spark, vocabulary):
    topics = [
        words.split()
        for words in ("cat dog horse cow", "red blue green pink", "oak pine elm ash")
    ]
    rows = [
        (doc_id, " ".join(random.Random(doc_id).choices(topics[doc_id % 3], k=30)))
        for doc_id in range(150)
    ]
    sequences_df = packing.assemble_sequences(
        packing.pack_sequences(documents(spark, rows), vocabulary, 1, window=128),
        window=128,
    )
    has_mixed_topics = [
        len({doc_id % 3 for doc_id in doc_ids}) > 1
        for (doc_ids,) in rows_of(sequences_df, "doc_ids")
    ]
    assert sum(has_mixed_topics) <= 2 < len(has_mixed_topics) / 10


@pytest.mark.parametrize("prefetched", [1, corpus_index.PREFETCHED_HITS])
def test_seed_neighbours_are_independent_of_shard_count(
    corpus, vocabulary, monkeypatch, prefetched
):
    monkeypatch.setattr(corpus_index, "PREFETCHED_HITS", prefetched)
    single_shard_df, multi_shard_df = (
        packing.pack_sequences(corpus.repartition(3), vocabulary, 1, shard_tokens=size)
        for size in (10**9, 20_000)
    )
    assert (
        set(rows_of(multi_shard_df)) == set(rows_of(single_shard_df))
        and multi_shard_df.count() == single_shard_df.count()
    )


def test_parallel_refresh_of_exhausted_hits_does_not_change_packing(
    spark, vocabulary, monkeypatch
):
    # Synthetic texts; the last 40 are identical.
    words = "cat dog horse cow red blue green pink oak pine elm ash".split()
    rows = [
        (n, " ".join(random.Random(min(n, 300)).choices(words, k=5 + min(n, 300) % 40)))
        for n in range(340)
    ]
    remaining_counts = []

    def spy_search_unused(spark, index, outlines, read_unused, remaining, directory):
        remaining_counts.append(remaining)
        return corpus_index.search_unused(
            spark, index, outlines, read_unused, remaining, directory
        )

    monkeypatch.setattr(corpus_index, "PREFETCHED_HITS", 16)
    monkeypatch.setattr(packing, "search_unused", spy_search_unused)
    monkeypatch.setattr(packing, "search_price", lambda *_: lambda remaining: 10)
    single_shard_df, multi_shard_df = (
        packing.pack_sequences(documents(spark, rows), vocabulary, 1, 64, size)
        for size in (10**9, 1000)
    )
    assert rows_of(multi_shard_df) == rows_of(single_shard_df)
    assert len(remaining_counts) > 1 and remaining_counts == sorted(
        set(remaining_counts), reverse=True
    )


def test_prefetching_only_likely_seeds_does_not_change_packing(
    spark, vocabulary, ids_of, monkeypatch
):
    # Synthetic texts of common and rare numbers. Every tenth is long, and the last 60 are duplicates of a short one.
    def make_text(seed):
        rng = random.Random(seed)
        return " ".join(
            str(int(2000 ** rng.random())) for _ in range(3 if seed % 10 else 70)
        )

    rows = [(doc_id, make_text(min(doc_id, 601))) for doc_id in range(661)]
    prefetched_docs = []

    def spy_search_unused(*args):
        paths = corpus_index.search_unused(*args)
        prefetched_docs.extend(
            document
            for path in paths
            for document in map_arrays(path)["documents"].tolist()
        )
        return paths

    monkeypatch.setattr(packing, "search_unused", spy_search_unused)
    single_shard_df, multi_shard_df = (
        packing.pack_sequences(documents(spark, rows), vocabulary, 1, 64, size)
        for size in (10**9, 1000)
    )
    assert rows_of(multi_shard_df) == rows_of(single_shard_df)
    assert set(prefetched_docs) == {
        doc_id for doc_id, text in rows if len(ids_of(text)) > 64
    }


def test_index_pruning_keeps_prefetched_hits_and_does_not_change_packing(
    spark, vocabulary, ids_of, monkeypatch
):
    # Synthetic texts of common and rare numbers, with lengths ranging up to about two context windows.
    def make_text(seed):
        rng = random.Random(seed)
        return " ".join(str(int(2000 ** rng.random())) for _ in range(seed % 70))

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    prefetched_docs = []
    index_sizes = []

    def spy_search_unused(*args):
        paths = corpus_index.search_unused(*args)
        prefetched_docs.extend(
            document
            for path in paths
            for document in map_arrays(path)["documents"].tolist()
        )
        return paths

    def spy_narrow_index(spark, index, read_unused, directory):
        index_sizes.append(int(read_unused().sum()))
        return corpus_index.narrow_index(spark, index, read_unused, directory)

    monkeypatch.setattr(packing, "BOUNDS_PER_TURN", 0)
    monkeypatch.setattr(packing, "search_unused", spy_search_unused)
    monkeypatch.setattr(packing, "narrow_index", spy_narrow_index)
    single_shard_df, multi_shard_df = (
        packing.pack_sequences(documents(spark, rows), vocabulary, 1, 64, size)
        for size in (10**9, 1000)
    )
    assert rows_of(multi_shard_df) == rows_of(single_shard_df)
    min_prefetch_tokens = 3 * 64 / spark.sparkContext.defaultParallelism
    assert sorted(prefetched_docs) == [
        doc_id for doc_id, text in rows if len(ids_of(text)) >= min_prefetch_tokens
    ]
    assert len(index_sizes) > 1 and all(
        after <= 0.75 * before
        for before, after in zip([len(rows), *index_sizes], index_sizes)
    )


def test_tied_neighbours_beyond_prefetch_limit_are_packed_in_order(spark, vocabulary):
    # Synthetic texts: two large, interleaved groups of duplicates.
    rows = [
        (doc_id, ("cat dog", "red blue green")[doc_id % 2])
        for doc_id in range(5 * corpus_index.PREFETCHED_HITS)
    ]
    single_shard_df, multi_shard_df = (
        packing.pack_sequences(documents(spark, rows), vocabulary, 1, 64, size)
        for size in (10**9, 1000)
    )
    assert rows_of(multi_shard_df) == rows_of(single_shard_df)


def test_sharded_packing_of_edge_case_rows_is_independent_of_partitioning(
    spark, vocabulary, ids_of
):
    rows = [*EDGE_CASE_ROWS, *INVALID_ID_ROWS, (900, "before<|endoftext|>after")]
    single_partition_df, multi_partition_df = (
        packing.pack_sequences(
            documents(spark, rows).repartition(num_partitions),
            vocabulary,
            1,
            window=64,
            shard_tokens=20_000,
        )
        for num_partitions in (1, 5)
    )
    assert rows_of(single_partition_df) == rows_of(multi_partition_df)
    assert (
        max(
            sum_contiguous_tokens(
                single_partition_df.collect(), "sequence_id", "offset"
            ).values()
        )
        == 64
    )
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(
            single_partition_df, window=64, pad_id=70_000
        ).collect()
    ]
    assert {len(ids) for ids in sequences} == {64}
    packed = np.concatenate(sequences)
    expected = np.concatenate([ids_of(text) for _, text in rows])
    assert Counter(packed[packed != 70_000].tolist()) == Counter(expected.tolist())


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert packing.pack_sequences(documents(spark, []), vocabulary, 1).count() == 0
