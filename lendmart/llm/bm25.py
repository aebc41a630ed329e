"""A BM25 inverted index over one shard of tokenised documents, supporting retrieval without replacement."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendmart.llm.arrays import Ragged, unique_counts, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Bm25:
    """Corpus-wide BM25 weighting. A query consists of a document's top ``query_terms`` terms by weight."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75
    query_terms: int = 32

    def saturate(self, ids: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return each document's distinct terms and their saturated term frequencies, before ``idf`` weighting."""
        terms, counts = term_counts(ids, len(self.idf))
        counts = counts.astype(np.float32)
        length_norms = self.k1 * (1 - self.b + self.b * ids.lengths / self.mean_length)
        return terms, counts * (self.k1 + 1) / (
            counts + np.repeat(length_norms.astype(np.float32), terms.lengths)
        )

    def weigh(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return each document's distinct terms and their BM25 weights."""
        terms, saturated_tf = self.saturate(ids)
        return terms, Ragged(self.idf[terms.values] * saturated_tf, terms.offsets)

    def query(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return terms.take((-weights).argsort(kind="stable")[: self.query_terms])


def inverse_document_frequencies(
    document_frequencies: np.ndarray, num_docs: int
) -> np.ndarray:
    return np.log1p(
        (num_docs - document_frequencies + 0.5) / (document_frequencies + 0.5)
    ).astype(np.float32)


def term_counts(ids: Ragged, vocabulary_size: int) -> tuple[Ragged, np.ndarray]:
    """Return each document's distinct terms in ascending order and their term frequencies."""
    key_dtype = np.min_scalar_type((len(ids) + 1) * vocabulary_size)
    base_keys = np.arange(len(ids) + 1, dtype=key_dtype) * key_dtype.type(
        vocabulary_size
    )
    keys, counts = unique_counts(
        np.repeat(base_keys[:-1], ids.lengths) + ids.values.astype(key_dtype)
    )
    return (
        Ragged(
            (keys % vocabulary_size).astype(ids.values.dtype),
            keys.searchsorted(base_keys),
        ),
        counts,
    )


def take_top_unused(scores: np.ndarray, unused_mask: np.ndarray) -> Iterator[int]:
    """Yield unused document indices by descending score and mark them used. Ties go to the lowest index."""
    scores = np.where(unused_mask, scores, -1.0)
    while scores[best_index := int(scores.argmax())] >= 0:
        unused_mask[best_index], scores[best_index] = False, -1.0
        yield best_index


class ShardIndex:
    """An inverted index of all terms in a shard's documents. Each document is retrieved at most once."""

    def __init__(self, ids: Ragged, bm25: Bm25):
        self._terms, self._weights = bm25.weigh(ids)
        self._weighting = bm25

        term_order = np.argsort(self._terms.values, kind="stable")
        self._posting_sizes = np.bincount(self._terms.values, minlength=len(bm25.idf))
        self._posting_starts = lengths_to_offsets(self._posting_sizes)
        self._posted_documents, self._posted_weights = (
            self._terms.owners[term_order],
            self._weights.values[term_order],
        )
        self.unused = np.ones(len(ids), bool)

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard for the query built from ``seed_doc``."""
        query = self._weighting.query(self._terms[seed_doc], self._weights[seed_doc])
        postings = concat_ranges(
            self._posting_starts[query], self._posting_sizes[query]
        )
        return np.bincount(
            self._posted_documents[postings],
            self._posted_weights[postings],
            len(self.unused),
        )

    def take_first(self) -> int:
        """Return the index of the first unused document and mark it used."""
        self.unused[first_unused := int(self.unused.argmax())] = False
        return first_unused

    def take_neighbours(self, seed_doc: int):
        """Yield unused documents by descending score for ``seed_doc`` and mark them used. Ties go to the lowest index."""
        yield from take_top_unused(self.scores(seed_doc), self.unused)
