"""Exact BM25 search over a whole corpus, using an inverted index in memory-mapped shards partitioned by term range.

Documents are numbered from 0. A search sums one-byte upper bounds of the term weights and computes exact scores only
for the documents with the highest sums. Hits for likely seeds are prefetched in parallel. A seed whose prefetched hits
are missing or exhausted searches the index directly, so prefetching affects only the runtime. The runtime is quadratic
in the corpus size, since each search computes a bound for every unused document.
"""

import heapq
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.arrays import Ragged, lengths_to_offsets
from lendmart.llm.bm25 import Bm25
from lendmart.llm.mapped import map_arrays, write_arrays
from lendmart.llm.parcels import MESSAGE_SCHEMA, Columns, ShuffleRouter, select
from lendmart.llm.scratch import shuffles_released
from lendmart.llm.tasks import arrow_schema, map_tables
from lendmart.sources import files

PREFETCHED_HITS = 256

# Once a term occurs in one of this many documents, adding a dense byte row is faster than traversing postings.
_DENSE_THRESHOLD = 64

# Maximum quantized weight of a dense term, so that several such terms can be summed within one byte.
_MAX_LEVEL = 127

# Low-weight terms use a finer quantization step, so that they still have about this many levels.
_MIN_LEVELS = 16

# Documents per strip, chosen so that the partial sums fit in a core's cache.
_STRIP_SIZE = 1 << 17

# Top-k selection first looks at the maxima of groups of this many columns.
_SET_COLUMNS = 32

_CACHE_LINE_BYTES = 64

_FILES_PER_TASK = 32

# A direct search starts with this many hits and fetches more only if they do not fill the seed's sequence.
_INITIAL_HITS = 32

# Minimum and maximum batch size for exact scoring.
_FEWEST_SCORED, _MOST_SCORED = 4, 512

# Overhead of launching one round's Spark jobs, as the number of bounds that could be summed in that time.
BOUNDS_PER_TURN = 500_000_000

# A narrowed index keeps at most this fraction of the previous index's columns, which limits the number of rebuilds.
_NARROWED_SHARE = 0.75


@dataclass(frozen=True)
class CorpusIndex:
    """Location of the index shards and the term-to-shard mapping. Shard columns are the indexed documents, in order.

    A level is a quantized weight, rounded up to a multiple of ``2 ** exponent`` for its term. Frequent terms store a
    dense row with one level per column, and rare terms store sparse (column, level) postings. A whole query's sum
    fits in 16 bits even at the finest quantization step. Only the shards listed in ``filled`` have a file.
    """

    folder: str
    documents: int
    shards: np.ndarray
    filled: list[int]
    exponents: np.ndarray
    weighting: Bm25

    def path(self, shard: int) -> str:
        return files.join(self.folder, f"postings-{shard}")

    def query(self, segment: Columns, row: int) -> np.ndarray:
        """Build the query for the document at ``row`` of a forward index segment."""
        span = slice(*segment["term_offsets"][row : row + 2].tolist())
        terms = segment["terms"][span]
        return self.weighting.query(
            terms, self.weighting.idf.take(terms) * segment["saturated"][span]
        )


@dataclass(frozen=True)
class ForwardIndex:
    """Segment files holding each document's length, terms and saturated term frequencies.

    Hits are prefetched for documents of at least ``seed_length`` tokens.
    """

    paths: list[str]
    seed_length: float


class Hits(NamedTuple):
    """Documents in descending order of score upper bound. One extra trailing bound covers all other documents."""

    documents: np.ndarray
    bounds: np.ndarray


class _TermPostings(NamedTuple):
    """A term's ``levels``, either dense (all columns, with their maximum) or sparse (only the given ``columns``)."""

    exponent: int
    highest: int
    levels: np.ndarray
    columns: np.ndarray | None = None


def _map_items(
    spark: SparkSession,
    items: list,
    work: Callable[[list], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Distribute files or shards across Spark tasks. ``work`` yields dictionaries of output columns."""
    cores = spark.sparkContext.defaultParallelism
    output_schema = arrow_schema(schema)
    num_tasks = min(cores * math.ceil(len(items) / cores / _FILES_PER_TASK), len(items))

    def process_partition(batches):
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            for columns in work(items[task_id::num_tasks]):
                yield from pa.table(columns, schema=output_schema).to_batches()

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        process_partition, schema
    )


def write_forward_index(
    numbered_df: DataFrame, id_type: np.dtype, weighting: Bm25, window: int, folder: str
) -> ForwardIndex:
    """Write a forward index of ``document, ids`` rows to be packed into sequences of ``window`` tokens.

    IDF is not applied at this stage.
    """

    def write_segment(table):
        ids = Ragged.from_binary(table["ids"], id_type)
        terms, saturated = weighting.saturate(ids)
        arrays = {
            "documents": table["document"].to_numpy(),
            "lengths": ids.lengths,
            "terms": terms.values,
            "saturated": saturated,
            "term_offsets": terms.offsets,
        }
        write_arrays(path := files.join(folder, f"outlines-{uuid.uuid4().hex}"), arrays)
        return {"path": [path]}

    spark = numbered_df.sparkSession
    with shuffles_released(spark):
        paths = [
            row.path
            for row in map_tables(
                numbered_df, write_segment, "path string", "ids"
            ).collect()
        ]
    # A document is split, and so becomes a seed, with probability length / window. Prefetching then saves about a
    # third of a search, since the corpus shrinks and hits get consumed, and it occupies only one of many cores.
    return ForwardIndex(
        paths, window * min(3 / spark.sparkContext.defaultParallelism, 1)
    )


def document_frequencies(
    spark: SparkSession, outlines: ForwardIndex, terms: int
) -> np.ndarray:
    """Count the documents that contain each term. Collects one row per term to the driver."""

    def count_documents(paths):
        doc_counts = sum(
            np.bincount(segment["terms"], minlength=terms)
            for segment in map(map_arrays, paths)
        )
        seen_terms = np.flatnonzero(doc_counts)
        yield {"term": seen_terms, "documents": doc_counts[seen_terms]}

    partial_counts_df = _map_items(
        spark, outlines.paths, count_documents, "term long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(terms, np.int64)
    frequencies[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return frequencies


def build_index(
    spark: SparkSession,
    outlines: ForwardIndex,
    weighting: Bm25,
    frequencies: np.ndarray,
    documents: int,
    shard_postings: int,
    folder: str,
) -> CorpusIndex:
    """Build the inverted index. A shard holds about ``shard_postings`` postings, or more if one term exceeds that."""
    shards = (lengths_to_offsets(frequencies)[:-1] // shard_postings).astype(np.int32)
    max_weights = weighting.idf * (weighting.k1 + 1)
    min_exponent = math.frexp(max_weights.max() * weighting.query_terms / 2**15)[1]
    router = ShuffleRouter(int(shards[-1]) + 1)
    is_dense_term = frequencies * _DENSE_THRESHOLD >= documents
    # All but the lowest-weight terms share one exponent, so that their levels can be summed without shifting.
    shared_exponent = max(
        math.frexp(max_weights[is_dense_term].max() / _MAX_LEVEL)[1], min_exponent
    )
    exponents = (
        np.frexp(max_weights / (2 * _MIN_LEVELS))[1]
        .clip(min_exponent, shared_exponent)
        .astype(np.int8)
    )
    index = CorpusIndex(
        folder,
        documents,
        shards,
        np.unique(shards[frequencies > 0]).tolist(),
        exponents,
        weighting,
    )

    def emit_postings(paths):
        scaled_idf = np.ldexp(weighting.idf, -exponents)
        for segment in map(map_arrays, paths):
            doc_ids = segment["documents"].astype(np.min_scalar_type(documents))
            columns = np.repeat(doc_ids, np.diff(segment["term_offsets"]))
            levels = np.ceil(
                segment["saturated"] * scaled_idf.take(segment["terms"])
            ).astype(np.uint16)
            items = {"term": segment["terms"], "column": columns, "level": levels}
            items = select(items, np.argsort(items["term"], kind="stable"))
            yield router.send(0, shards[items["term"]], items)

    def write_shard(shard, items):
        items = {name: items[name] for name in ("term", "column", "level")}
        is_dense = is_dense_term[items["term"]]
        dense_terms = np.flatnonzero(is_dense_term & (shards == shard))
        dense = select(items, is_dense)
        sparse = select(items, ~is_dense)
        levels = np.zeros((len(dense_terms), documents), np.uint8)
        levels[dense_terms.searchsorted(dense["term"]), dense["column"]] = dense[
            "level"
        ]
        dense_arrays = {
            "dense_terms": dense_terms,
            "levels": levels.ravel(),
            "highest": levels.max(axis=1),
        }
        sparse = select(sparse, np.argsort(sparse["term"], kind="stable"))
        yield {"bytes": [write_arrays(index.path(shard), dense_arrays | sparse)]}

    with shuffles_released(spark):
        router.receive(
            _map_items(spark, outlines.paths, emit_postings, MESSAGE_SCHEMA),
            write_shard,
            "bytes long",
        ).collect()
    return index


def narrow_index(
    spark: SparkSession,
    index: CorpusIndex,
    read_unused: Callable[[], np.ndarray],
    folder: str,
) -> CorpusIndex:
    """Copy the full-corpus ``index`` to ``folder``, keeping only the unused documents."""
    narrowed = replace(index, folder=folder)

    def filter_shards(shard_ids):
        unused = read_unused()
        unused_columns = np.flatnonzero(unused)
        column_map = unused.cumsum() - 1
        for shard_id in shard_ids:
            shard = map_arrays(index.path(shard_id))
            levels = (
                shard.pop("levels")
                .reshape(-1, len(unused))
                .take(unused_columns, axis=1)
            )
            dense_arrays = {
                "dense_terms": shard.pop("dense_terms"),
                "levels": levels.ravel(),
                "highest": shard.pop("highest"),
            }
            sparse = select(shard, unused[shard["column"]])
            sparse["column"] = column_map[sparse["column"]].astype(
                sparse["column"].dtype
            )
            yield {
                "bytes": [write_arrays(narrowed.path(shard_id), dense_arrays | sparse)]
            }

    _map_items(spark, index.filled, filter_shards, "bytes long").collect()
    return narrowed


def _group_terms_for_byte_sums(
    dense_terms: list[_TermPostings], min_exponent: int
) -> list[tuple[int, list[np.ndarray]]]:
    """Bin-pack dense term rows into groups whose sums fit in one byte.

    Returns ``(shift, rows)`` pairs, where ``shift`` is the drop to the next group's exponent, or to ``min_exponent``
    for the last group.
    """
    exponents, capacities, group_rows = [], [], []
    for exponent, max_level, row, _ in sorted(
        dense_terms, key=itemgetter(0, 1), reverse=True
    ):
        for group, capacity in enumerate(capacities):
            if max_level <= capacity and exponents[group] == exponent:
                capacities[group] -= max_level
                group_rows[group].append(row)
                break
        else:
            exponents.append(exponent)
            capacities.append(255 - max_level)
            group_rows.append([row])
    return [
        (higher - lower, rows)
        for (higher, lower), rows in zip(
            pairwise([*exponents, min_exponent]), group_rows
        )
    ]


def _aligned_zeros(size: int, kind: type) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, so that no vector store straddles two lines."""
    itemsize = np.dtype(kind).itemsize
    padded = np.zeros(size + _CACHE_LINE_BYTES // itemsize, kind)
    return padded[-padded.ctypes.data % _CACHE_LINE_BYTES // itemsize :][:size]


class Searcher:
    """Computes score upper bounds. ``indexed_mask`` marks the documents that have a column in ``index``."""

    def __init__(self, index: CorpusIndex, indexed_mask: np.ndarray):
        self._index = index
        self._documents = np.flatnonzero(indexed_mask).astype(np.uint32)
        self._shard, self._term = cache(
            lambda shard: map_arrays(index.path(shard))
        ), cache(self._read_term)
        padded = _aligned_zeros(
            math.ceil(len(self._documents) / _SET_COLUMNS) * _SET_COLUMNS, np.uint16
        )
        self._totals = padded[: len(self._documents)]
        self._sets = padded.reshape(_SET_COLUMNS, -1)
        self._sums = _aligned_zeros(_STRIP_SIZE, np.uint8)

    def _read_term(self, term: int) -> _TermPostings:
        shard = self._shard(int(self._index.shards[term]))
        exponent = int(self._index.exponents[term])
        if len(rows := np.flatnonzero(shard["dense_terms"] == term)):
            levels = shard["levels"].reshape(-1, len(self._documents))[rows[0]]
            return _TermPostings(exponent, int(shard["highest"][rows[0]]), levels)
        key = shard["term"].dtype.type(term)
        span = slice(
            shard["term"].searchsorted(key), shard["term"].searchsorted(key, "right")
        )
        return _TermPostings(exponent, 0, shard["level"][span], shard["column"][span])

    def bounds(self, query: Iterable[int]) -> tuple[np.ndarray, float]:
        """Return each column's score upper bound in quantization steps, and the step size.

        A bound is 0 only if the score is 0. Each call overwrites the array returned by the previous one.
        """
        terms = list(map(self._term, query))
        totals = self._totals
        min_exponent = min(term.exponent for term in terms)
        if not (
            groups := _group_terms_for_byte_sums(
                [term for term in terms if term.columns is None], min_exponent
            )
        ):
            totals.fill(0)
        for start in range(0, len(totals), _STRIP_SIZE):
            strip_totals = totals[(strip := slice(start, start + _STRIP_SIZE))]
            buffer = self._sums[: len(strip_totals)]
            for group_idx, (shift, rows) in enumerate(groups):
                sums = rows[0][strip]
                for row in rows[1:]:
                    sums = np.add(sums, row[strip], buffer)
                if group_idx:
                    strip_totals += sums
                else:
                    strip_totals[:] = sums
                if shift:
                    strip_totals *= 1 << shift
        if sparse := [term for term in terms if term.columns is not None]:
            steps = [
                levels << exp - min_exponent if exp > min_exponent else levels
                for exp, _, levels, _ in sparse
            ]
            np.add.at(
                totals,
                np.concatenate([term.columns for term in sparse], dtype=np.intp),
                np.concatenate(steps),
            )
        return totals, 2.0**min_exponent

    def highest(self, count: int) -> Hits:
        """Return up to ``count`` documents with the highest nonzero bounds from the last :meth:`bounds` call."""
        # The group maxima give a lower bound on the top-k cutoff and identify the few groups that can contain a hit.
        group_maxima = self._sets.max(axis=0)
        cutoff = np.uint16(
            np.partition(group_maxima.astype(np.int32), -count - 1)[-count - 1]
            if count < len(group_maxima)
            else 0
        )
        groups = (group_maxima > cutoff).nonzero()[0]
        rows, positions = np.divmod(
            np.flatnonzero(self._sets.take(groups, axis=1) > cutoff), len(groups)
        )
        columns = rows * len(group_maxima) + groups.take(positions)
        columns = columns.take(
            (~self._totals.take(columns)).argsort(kind="stable")[: count + 1]
        )
        return Hits(
            self._documents.take(columns[:count]),
            np.append(self._totals.take(columns), cutoff)[: count + 1],
        )


def search_unused(
    spark: SparkSession,
    index: CorpusIndex,
    outlines: ForwardIndex,
    read_unused: Callable[[], np.ndarray],
    remaining: int,
    folder: str,
) -> list[str]:
    """Prefetch hits for likely seeds from an ``index`` of the ``remaining`` unused documents; return the file paths."""
    count = min(PREFETCHED_HITS, remaining)

    def prefetch_hits(paths):
        unused = read_unused()
        searcher = Searcher(index, unused)

        def search(query):
            _, step = searcher.bounds(query.tolist())
            return *searcher.highest(count), step

        for segment in map(map_arrays, paths):
            rows = np.flatnonzero(
                unused[segment["documents"]]
                & (segment["lengths"] >= outlines.seed_length)
            )
            if not len(rows):
                continue
            hits, bounds, steps = zip(
                *(search(index.query(segment, row)) for row in rows)
            )
            results = {
                "documents": segment["documents"][rows],
                "hits": np.concatenate(hits),
                "offsets": lengths_to_offsets([len(seed_hits) for seed_hits in hits]),
                "bounds": np.concatenate(bounds),
                "steps": np.array(steps),
            }
            write_arrays(
                path := files.join(folder, f"hits-{uuid.uuid4().hex}"), results
            )
            yield {"path": [path]}

    return [
        row.path
        for row in _map_items(
            spark, outlines.paths, prefetch_hits, "path string"
        ).collect()
    ]


class _DocumentLocator:
    """Maps each document to its file index (-1 if absent), its row, and the start and end offsets of its list."""

    def __init__(self, paths: list[str], offsets: str, documents: int):
        self.files = [map_arrays(path) for path in paths]
        self.places = np.full((documents, 4), -1, np.int32)
        for file_idx, arrays in enumerate(self.files):
            doc_ids = arrays["documents"]
            boundaries = arrays[offsets]
            self.places[doc_ids] = np.column_stack(
                [
                    np.full(len(doc_ids), file_idx),
                    np.arange(len(doc_ids)),
                    boundaries[:-1],
                    boundaries[1:],
                ]
            )


class CorpusNeighbours:
    """Returns each ``unused`` document once, using their ``index`` and the hits written by :func:`search_unused`."""

    def __init__(
        self,
        index: CorpusIndex,
        outlines: ForwardIndex,
        hit_paths: list[str],
        unused: np.ndarray,
    ):
        self._index = index
        self._outlines = _DocumentLocator(
            outlines.paths, "term_offsets", index.documents
        )
        self._found = _DocumentLocator(hit_paths, "offsets", index.documents)
        self._terms = [memoryview(segment["terms"]) for segment in self._outlines.files]
        self._saturated = [
            memoryview(segment["saturated"]) for segment in self._outlines.files
        ]
        self._searcher = Searcher(index, unused)
        self._asked = np.zeros(len(index.shards), bool)
        self._remaining = int(unused.sum())
        self._query = None
        self._ranking = iter(())
        self._used_up = self._wasted = 0
        self._columns, self._open = unused.cumsum(dtype=np.int32) - 1, np.ones(
            self._remaining, np.uint16
        )
        self.unused = unused.copy()
        self.lengths = np.zeros(index.documents, np.int32)
        for segment in self._outlines.files:
            self.lengths[segment["documents"]] = segment["lengths"]

    def _scores(self, query: np.ndarray, documents: np.ndarray) -> np.ndarray:
        locations = self._outlines.places.take(documents, axis=0)
        spans = locations.tolist()
        terms = np.frombuffer(
            b"".join([self._terms[file][start:end] for file, _, start, end in spans]),
            query.dtype,
        )
        saturated = b"".join(
            [self._saturated[file][start:end] for file, _, start, end in spans]
        )
        self._asked[query] = True
        matches = self._asked.take(terms).nonzero()[0]
        self._asked[query] = False
        doc_indices = (
            (locations[:, 3] - locations[:, 2]).cumsum().searchsorted(matches, "right")
        )
        idf = self._index.weighting.idf.take(terms.take(matches))
        return np.bincount(
            doc_indices,
            idf * np.frombuffer(saturated, np.float32).take(matches),
            len(documents),
        )

    def _certain(self, query: np.ndarray, hits: Hits, step: float) -> Iterator[int]:
        """Yield unused hits by descending exact score, stopping once a document outside ``hits`` could tie or win."""
        unused_positions = self.unused.take(hits.documents).nonzero()[0]
        documents = hits.documents.take(unused_positions)
        bounds = hits.bounds.take(unused_positions)
        num_scored, heap = 0, []
        while num_scored < len(documents):
            num_candidates = (
                np.count_nonzero(bounds >= math.ceil(-heap[0][0] / step)) if heap else 0
            )
            batch = documents[num_scored:][
                : min(max(num_candidates - num_scored, _FEWEST_SCORED), _MOST_SCORED)
            ]
            for entry in zip((-self._scores(query, batch)).tolist(), batch.tolist()):
                heapq.heappush(heap, entry)
            num_scored += len(batch)
            unscored_bound = step * int(
                bounds[num_scored] if num_scored < len(documents) else hits.bounds[-1]
            )
            while heap and -heap[0][0] > unscored_bound:
                yield heapq.heappop(heap)[1]

    def _prefetched(self, seed: int, query: np.ndarray) -> Iterator[int]:
        file, row, start, end = self._found.places[seed].tolist()
        if file >= 0:
            results = self._found.files[file]
            hits = Hits(
                results["hits"][start:end],
                results["bounds"][start + row : end + row + 1],
            )
            yield from self._certain(query, hits, float(results["steps"][row]))
            self._used_up += 1

    def _searched(self, query: np.ndarray) -> Iterator[int]:
        bounds, step = self._searcher.bounds(query.tolist())
        self._wasted += len(bounds) - self._remaining
        count, remaining_bound = _INITIAL_HITS, math.inf
        while remaining_bound:
            bounds *= self._open
            hits = self._searcher.highest(count)
            yield from self._certain(query, hits, step)
            count = 8 * count
            remaining_bound = hits.bounds[-1]
        # The remaining documents share no terms with the query.
        while self.unused[first := int(self.unused.argmax())]:
            yield first

    def _take(self, document: int) -> None:
        self.unused[document], self._open[self._columns[document]] = False, 0
        self._remaining -= 1

    def take_first(self) -> int:
        """Return the first unused document and mark it as used."""
        self._take(first := int(self.unused.argmax()))
        return first

    def take_neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents by descending score for ``seed`` and mark them as used. Ties keep document order."""
        file, row, _, _ = self._outlines.places[seed].tolist()
        query = np.sort(self._index.query(self._outlines.files[file], row))
        # Duplicate texts become consecutive seeds with the same query, so they resume the same ranking.
        if query.tobytes() != self._query:
            self._query, self._ranking = query.tobytes(), chain(
                self._prefetched(seed, query), self._searched(query)
            )
        for document in self._ranking:
            if self.unused[document]:
                self._take(document)
                yield document

    def is_stale(self, refresh_cost: Callable[[int], float]) -> bool:
        """Return whether exhausted hit lists have cost this task more than prefetching for all remaining documents."""
        return self._remaining > 0 and self._used_up > refresh_cost(self._remaining)

    def is_too_wide(self, max_wasted: int) -> bool:
        """Return whether used documents fill much of the index and have cost this task over ``max_wasted`` bounds."""
        return (
            self._wasted > max_wasted
            and 0 < self._remaining <= _NARROWED_SHARE * len(self._open)
        )


def search_price(spark: SparkSession, documents: int) -> Callable[[int], float]:
    """Return a function from a document count to the worst-case :func:`search_unused` cost, in single-seed searches."""
    cores = spark.sparkContext.defaultParallelism
    return lambda remaining: remaining / cores + BOUNDS_PER_TURN / documents
