"""Exact substring deduplication: remove long strings that occur earlier in the corpus, using run-length indexes.

An index of the whole corpus would not fit on one machine, so it is partitioned to put equal strings in the same shard:

1. Each window of ``min_bytes`` bytes is assigned an anchor, a substring chosen by content alone. Equal windows have
   equal anchors, so a window whose anchor is unique in the corpus is also unique and can be pruned.
2. The remaining windows are shuffled by their anchor's canonical (minimum) location. Adjacent windows usually share
   that location and are shuffled as one passage. The resulting shards are highly repetitive, which suits the index.
3. Each shard indexes its distinct passages, streams their matching statistics and marks the long matches.
4. Hot anchors are salted across buckets (lanes). The first occurrence of a window in each bucket enters another
   round, with the whole window as its anchor, until all equal windows have been compared.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import (
    Ragged,
    combine_hashes,
    uint64_windows,
    hash_integers,
    lengths_to_offsets,
    is_run_start,
    run_bounds,
    hash_to_bucket,
    gather_slices,
)
from lendmart.llm.blocks import (
    Blocks,
    DuplicateHashes,
    TaskSizing,
    Store,
    table_to_block,
    get_block_texts,
    map_with_duplicate_hashes,
)
from lendmart.llm.parcels import Columns
from lendmart.llm.run_index import has_earlier_occurrence
from lendmart.llm.scratch import interim_tables, store
from lendmart.llm.tasks import select_id_and_text, map_groups, map_tables
from lendmart.operators.rows import union_all
from lendmart.operators.skew import broadcast_if_small

# A piece is a chunk of a document beginning at byte offset ``start``. A match row with null text is a repeated span.
_PIECE_SCHEMA = "doc_id long, text_key long, start long, text binary"
_PASSAGE_SCHEMA = f"shard int, in_lane boolean, {_PIECE_SCHEMA}"
_MATCH_SCHEMA = f"{_PIECE_SCHEMA}, end long"

_ORDER_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpanRules:
    """``min_bytes`` is the minimum repeat length. The other settings control partitioning and do not affect results.

    Anchor locations are grouped into ranges of ``home_bytes`` within a document. ``lane_occurrences`` is the target
    number of occurrences of an anchor per salt bucket (lane).
    """

    min_bytes: int = 100
    home_bytes: int = 2048
    lane_occurrences: int = 512

    def __post_init__(self):
        if self.min_bytes < 8 or self.lane_occurrences < 4:
            raise ValueError(
                "a repeat needs at least 8 bytes, and a lane at least 4 occurrences"
            )


@dataclass(frozen=True)
class _Segments:
    """Runs of windows that share an anchor: row index, first window, window count, anchor hash and anchor location."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


def _is_window_start(texts: Ragged, window_bytes: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``window_bytes`` fits within the same text."""
    window_counts = np.maximum(texts.lengths - window_bytes + 1, 0)
    return np.repeat(
        np.tile([True, False], len(texts)),
        np.column_stack([window_counts, texts.lengths - window_counts]).ravel(),
    )


def _find_segments(block: Columns, anchor_bytes: int, rules: SpanRules) -> _Segments:
    texts = get_block_texts(block)
    packed_bytes = uint64_windows(texts.values)
    # The anchor is the minimiser: the position whose next bytes hash lowest. A key's low 32 bits store the position.
    keys = packed_bytes[:-1] * _ORDER_MULTIPLIER
    keys.view("<u4")[::2] = np.arange(len(keys), dtype=np.uint32)
    covered = 1
    num_candidates = rules.min_bytes - anchor_bytes + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        np.minimum(keys[:-step], keys[step:], out=keys[:-step])
        covered += step
    anchor_positions = np.where(
        _is_window_start(texts, rules.min_bytes), keys.view("<i4")[::2], np.int32(-1)
    )
    bounds = run_bounds(anchor_positions)
    runs = np.flatnonzero(anchor_positions[bounds[:-1]] >= 0)
    starts = bounds[runs]
    anchors = anchor_positions[starts]
    rows = texts.offsets.searchsorted(starts, "right") - 1

    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes = hash_integers(
            hashes ^ packed_bytes[anchors + min(offset, anchor_bytes - 8)]
        )
    doc_offsets = block["start"][rows] + anchors - texts.offsets[rows]
    locations = (
        block["doc_id"][rows] << 10 ^ block["doc_id"][rows] >> 54
    ) + doc_offsets // rules.home_bytes
    return _Segments(rows, starts, bounds[runs + 1] - starts, hashes, locations)


def _candidate_passages(
    block: Columns,
    duplicate_hashes: DuplicateHashes,
    segments: _Segments,
    rules: SpanRules,
    num_shards: int,
):
    """Yield runs of windows with duplicated anchors, each assigned a shard by canonical location and salt bucket."""
    candidates, counts, min_locations = duplicate_hashes.of(segments.hashes)
    # Round up to a power of two so that anchors with similar frequencies stay in one passage.
    num_salts = np.exp2(
        np.ceil(np.log2(np.maximum(counts / rules.lane_occurrences, 1)))
    ).astype(np.int64)
    shard_keys = combine_hashes(
        hash_integers(min_locations),
        hash_integers(num_salts),
        hash_integers(
            hash_to_bucket(hash_integers(segments.places[candidates]), num_salts)
        ),
    )
    starts = segments.firsts[candidates]
    ends = starts + segments.counts[candidates]
    bounds = run_bounds(
        shard_keys,
        num_salts,
        starts - lengths_to_offsets(segments.counts[candidates])[:-1],
    )
    first_segments = bounds[:-1]
    last_segments = bounds[1:] - 1
    texts = get_block_texts(block)
    rows = segments.rows[candidates[first_segments]]
    lengths = ends[last_segments] - starts[first_segments] + rules.min_bytes - 1
    yield {
        "shard": hash_to_bucket(shard_keys[first_segments], num_shards),
        "in_lane": num_salts[first_segments] > 1,
        "doc_id": block["doc_id"][rows],
        "text_key": block["text_key"][rows],
        "start": block["start"][rows] + starts[first_segments] - texts.offsets[rows],
        "text": gather_slices(
            texts.values, starts[first_segments], lengths
        ).to_binary(),
    }


def _find_shard_repeats(passages: pa.Table, window_bytes: int):
    """Yield a shard's repeated spans, plus pieces for the windows that may have a duplicate in another salt bucket."""
    sort_keys = ("doc_id", "text_key", "start")
    passages = passages.sort_by([(name, "ascending") for name in sort_keys])
    passages = passages.filter(
        is_run_start(*(passages[name].to_numpy() for name in sort_keys))
    )
    encoded = passages["text"].combine_chunks().dictionary_encode()
    is_first = is_run_start(np.maximum.accumulate(encoded.indices.to_numpy()))

    def build_matches(rows: pa.Table, offsets, lengths, text) -> dict:
        doc_keys = {name: rows[name] for name in sort_keys[:2]}
        doc_offsets = rows["start"].to_numpy() + offsets
        return doc_keys | {
            "start": doc_offsets,
            "text": text,
            "end": doc_offsets + lengths,
        }

    # A duplicate passage is repeated in full, so only the first occurrence is indexed.
    duplicates = passages.filter(~is_first)
    yield build_matches(
        duplicates,
        0,
        pc.binary_length(duplicates["text"]).to_numpy(),
        pa.nulls(len(duplicates)),
    )

    indexed = passages.drop_columns("text").filter(is_first)
    texts = Ragged.from_binary(encoded.dictionary)
    window_mask = _is_window_start(texts, window_bytes)
    is_repeated = has_earlier_occurrence(texts.values, window_mask, window_bytes)
    is_unresolved = (
        window_mask
        & ~is_repeated
        & np.repeat(indexed["in_lane"].to_numpy(), texts.lengths)
    )
    for mask in (is_repeated, is_unresolved):
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        rows, lengths = (
            texts.offsets.searchsorted(starts, "right") - 1,
            ends - starts + window_bytes - 1,
        )
        text = (
            gather_slices(texts.values, starts, lengths).to_binary()
            if mask is is_unresolved
            else pa.nulls(len(rows))
        )
        yield build_matches(
            indexed.take(rows), starts - texts.offsets[rows], lengths, text
        )


def _run_matching_round(
    pieces: DataFrame,
    anchor_bytes: int,
    rules: SpanRules,
    sizing: TaskSizing,
    store_result: Store,
) -> DataFrame:
    density = 2 / (rules.min_bytes - anchor_bytes + 2)
    index_bytes = sizing.block_bytes // 2
    sizing = replace(
        sizing, block_bytes=min(index_bytes, math.ceil(sizing.shard_items / density))
    )

    def prepare_block(table):
        block = table_to_block(table)
        return block, math.ceil(density * len(block["text"]))

    def extract_anchors(block):
        segments = _find_segments(block, anchor_bytes, rules)
        return segments.hashes, segments.places

    with interim_tables(pieces.sparkSession) as store_interim:
        blocks = Blocks.cut(pieces, prepare_block, store_interim, sizing)
        num_shards = max(1, math.ceil(blocks.items / density / index_bytes))

        def extract_passages(block, duplicate_hashes):
            return _candidate_passages(
                block,
                duplicate_hashes,
                _find_segments(block, anchor_bytes, rules),
                rules,
                num_shards,
            )

        passages = map_with_duplicate_hashes(
            blocks, extract_anchors, extract_passages, _PASSAGE_SCHEMA, sizing
        )
        return store_result(
            map_groups(
                passages,
                "shard",
                lambda _, rows: _find_shard_repeats(rows, rules.min_bytes),
                _MATCH_SCHEMA,
            )
        )


def _find_repeated_spans(
    texts: DataFrame, rules: SpanRules, sizing: TaskSizing
) -> DataFrame:
    """Return ``doc_id, text_key, marked`` for documents with repeats. The spans are sorted and may overlap."""
    # Split long texts into pieces that overlap by one window, so that no block exceeds its size limit.
    stride = max(1, sizing.block_bytes // 16)
    last_window_start = F.octet_length("text").cast("long") - rules.min_bytes
    exploded = texts.filter(
        F.col("doc_id").isNotNull() & (last_window_start >= 0)
    ).select(
        "*",
        F.explode(F.sequence(F.lit(0), last_window_start, F.lit(stride))).alias(
            "start"
        ),
    )
    pieces = exploded.withColumn(
        "text",
        F.substring(
            "text", F.col("start").cast("int") + 1, stride + rules.min_bytes - 1
        ),
    )

    with interim_tables(texts.sparkSession) as store_interim:
        rounds = [
            _run_matching_round(
                pieces, max(8, 2 * rules.min_bytes // 5), rules, sizing, store_interim
            )
        ]
        while not (
            pieces := rounds[-1].filter("text IS NOT NULL").drop("end")
        ).isEmpty():
            rounds.append(
                _run_matching_round(
                    pieces, rules.min_bytes, rules, sizing, store_interim
                )
            )
        spans = union_all(rounds).filter("text IS NULL").groupBy("doc_id", "text_key")
        return store(
            spans.agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("marked")
            )
        )


def _remove_spans(table: pa.Table) -> dict:
    """Merge each document's overlapping or adjacent marked spans and remove their bytes."""
    texts = Ragged.from_binary(table["text"])
    marked = table["marked"].combine_chunks()
    rows = pc.list_parent_indices(marked).to_numpy()
    starts, ends = (
        field.to_numpy() + texts.offsets[rows] for field in marked.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_span_start = is_run_start(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    removed_bytes = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    return {
        "doc_id": table["doc_id"],
        "n_bytes": texts.lengths,
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": Ragged(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - removed_bytes)
        ).to_binary(),
    }


def remove_repeats(
    docs: DataFrame, rules: SpanRules = SpanRules(), sizing: TaskSizing = TaskSizing()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` (the merged spans) and ``kept`` (the remaining bytes) for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also starts earlier: in a document
    with a smaller id, or earlier in the same one. Occurrences may overlap, but never span documents. ``kept`` is
    binary, since a span boundary can fall inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document, and each gets an output
    row. Different texts with the same id are ordered by hash. Rows with a null id cannot be ordered and are left intact.
    """
    texts = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(_find_repeated_spans(texts, rules, sizing)),
        ["doc_id", "text_key"],
        "left",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_tables(texts_with_spans, _remove_spans, schema)
