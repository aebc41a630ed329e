"""Pack lexically related documents into training sequences.

Each sequence starts with a seed document and is filled with its top BM25 matches among all unused documents in the
corpus. A document that overflows is split, and its remainder seeds the next sequence, so only the last sequence needs
padding. Indexing, slicing and speculative searches for likely seeds run in parallel. Each placement depends on all
earlier ones, so a single task computes them and searches on demand for seeds without precomputed hits. That task
periodically checkpoints so that the index can be pruned to the unused documents. If too many precomputed hits have
been consumed, the parallel search is also rerun.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.arrays import Ragged, lengths_to_offsets, gather_slices
from lendmart.llm.blocks import Store
from lendmart.llm.bm25 import (
    Bm25,
    ShardIndex,
    inverse_document_frequencies,
    term_counts,
)
from lendmart.llm.byte_bpe import BLOCK_BYTES, encode_block
from lendmart.llm.corpus_index import (
    BOUNDS_PER_TURN,
    CorpusIndex,
    CorpusNeighbours,
    ForwardIndex,
    build_index,
    document_frequencies,
    narrow_index,
    search_price,
    search_unused,
    write_forward_index,
)
from lendmart.llm.mapped import map_arrays, write_arrays
from lendmart.llm.scratch import interim_tables, store
from lendmart.llm.tasks import (
    select_id_and_text,
    map_groups,
    map_partitions,
    map_tables,
    ship_library,
)
from lendmart.llm.vocabulary import Vocabulary
from lendmart.operators.rows import union_all
from lendmart.operators.skew import broadcast_if_small
from lendmart.runtime import get_shared_dir
from lendmart.sources import files

SHARD_TOKENS = 2_000_000

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_PLACEMENT_COLUMNS = ("document", "start", "length", "sequence_id", "offset")
_PLACEMENT_BATCH_SIZE = 65_536

# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def fill_windows(
    index: ShardIndex | CorpusNeighbours,
    lengths: Sequence[int],
    window: int,
    resume_after: Sequence[int] | None = None,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack the indexed documents, yielding each piece as ``(document, start, length, sequence_id, offset)``.

    ``resume_after`` is the last piece consumed from an earlier call, and must be the final piece of its sequence.
    """
    sequence_id, document, start = 0, None, 0
    if resume_after is not None:
        last_document, last_start, length, last_sequence_id, _ = resume_after
        sequence_id = last_sequence_id + 1
        if last_start + length < lengths[last_document]:
            document = last_document
            start = last_start + length
    while document is not None or index.unused.any():
        if document is None:
            document = index.take_first()
        neighbours = index.take_neighbours(document)
        offset = 0
        while document is not None and offset < window:
            length = min(lengths[document] - start, window - offset)
            yield document, start, length, sequence_id, offset
            start, offset = start + length, offset + length
            if start == lengths[document]:
                document = next(neighbours, None) if offset < window else None
                start = 0
        sequence_id += 1


def _tokenise_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    ship_library(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenise_partition(blocks):
        for block in blocks:
            for batch, ids in encode_block(block, broadcast_vocabulary.value):
                ids_with_eos = np.insert(
                    ids.values.astype(id_dtype), ids.offsets[1:], eos_id
                )
                offsets = ids.offsets + np.arange(len(ids) + 1)
                yield {
                    "doc_id": batch["doc_id"],
                    "ids": Ragged(ids_with_eos, offsets).to_binary(),
                }

    return map_partitions(
        select_id_and_text(docs),
        tokenise_partition,
        "doc_id long, ids binary",
        limit=BLOCK_BYTES,
    )


def _assign_document_numbers(tokenised: DataFrame, interim: Store) -> DataFrame:
    """Assign each ``row`` a consecutive, zero-based ``document`` number, ordered by ``doc_id`` and ``digest``."""
    ordered = tokenised.select("row", "doc_id", "digest").orderBy(
        F.asc_nulls_last("doc_id"), "digest"
    )
    positions = interim(
        ordered.select("row", F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    partition_sizes = dict(positions.groupBy(partition_id).count().collect())
    offsets = F.lit(
        lengths_to_offsets(
            [partition_sizes.get(i, 0) for i in range(max(partition_sizes))]
        ).tolist()
    )
    return positions.select(
        "row", (offsets[partition_id] + F.col("place") % 2**_ROW_BITS).alias("document")
    )


def _load_unused_mask(index: CorpusIndex, progress: str | None) -> np.ndarray:
    return (
        map_arrays(progress)["unused"].view(bool)
        if progress
        else np.ones(index.documents, bool)
    )


def _fill_until_stale(
    neighbours: CorpusNeighbours,
    window: int,
    search_cost: Callable[[int], float],
    prune_threshold: int,
    progress: str | None,
    checkpoint_path: str,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield pieces, resuming from the checkpoint file ``progress`` if one is given.

    When the hits are stale or the index needs pruning, write a new checkpoint to ``checkpoint_path`` and stop.
    """
    resume_after = map_arrays(progress)["piece"].tolist() if progress else None
    for piece in fill_windows(
        neighbours, memoryview(neighbours.lengths), window, resume_after
    ):
        yield piece
        _, _, length, _, offset = piece
        if offset + length == window and (
            neighbours.is_stale(search_cost) or neighbours.is_too_wide(prune_threshold)
        ):
            write_arrays(
                checkpoint_path,
                {
                    "unused": neighbours.unused.view(np.uint8),
                    "piece": np.array(piece, np.int64),
                },
            )
            return


def _compute_placements(
    spark: SparkSession,
    index: CorpusIndex,
    outlines: ForwardIndex,
    window: int,
    interim: Store,
) -> DataFrame:
    """Compute the pieces of :func:`fill_windows` in rounds of parallel search and sequential packing."""
    search_cost = search_price(spark, index.documents)
    prune_threshold = BOUNDS_PER_TURN
    schema = ", ".join(
        [*(f"{name} long" for name in _PLACEMENT_COLUMNS), "stale boolean"]
    )

    def run_round(current_index, hits, progress, checkpoint_path):
        def emit_placements(_):
            neighbours = CorpusNeighbours(
                current_index, outlines, hits, _load_unused_mask(index, progress)
            )
            pieces = _fill_until_stale(
                neighbours,
                window,
                search_cost,
                prune_threshold,
                progress,
                checkpoint_path,
            )
            while batch := list(islice(pieces, _PLACEMENT_BATCH_SIZE)):
                columns = dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        np.ascontiguousarray(np.array(batch, np.int64).T),
                    )
                )
                yield pa.record_batch(
                    columns
                    | {"stale": np.full(len(batch), neighbours.is_stale(search_cost))}
                )

        return interim(
            spark.range(1, numPartitions=1).mapInArrow(emit_placements, schema)
        )

    rounds, progress, remaining, stale = [], None, index.documents, True
    with ExitStack() as hits_stack:
        while remaining:
            checkpoint_path = files.join(index.folder, f"progress-{len(rounds)}")
            with files.short_lived_folder(spark, get_shared_dir(spark)) as folder:
                read_unused = partial(_load_unused_mask, index, progress)
                current_index = (
                    narrow_index(spark, index, read_unused, folder)
                    if progress
                    else index
                )
                if stale:
                    hits_stack.close()
                    hits_folder = hits_stack.enter_context(
                        files.short_lived_folder(spark, get_shared_dir(spark))
                    )
                    hits = search_unused(
                        spark,
                        current_index,
                        outlines,
                        read_unused,
                        remaining,
                        hits_folder,
                    )
                rounds.append(run_round(current_index, hits, progress, checkpoint_path))
            n_placed, stale = (
                rounds[-1].selectExpr("count_if(start = 0)", "any(stale)").first()
            )
            progress, remaining = checkpoint_path, remaining - n_placed
    return union_all(rounds).drop("stale")


def _slice_pieces(
    tokenised: DataFrame, placements: DataFrame, id_dtype: np.dtype
) -> DataFrame:
    def cast_ids_to_uint32(table):
        ids = Ragged.from_binary(table["ids"], id_dtype)
        uint32_ids = Ragged(ids.values.astype("<u4"), ids.offsets)
        return dict(zip(table.column_names, table.columns)) | {
            "ids": uint32_ids.to_binary()
        }

    width = id_dtype.itemsize
    doc_tokens = (F.length("ids") / width).cast("long").alias("doc_tokens")
    piece_ids = F.col("ids").substr(
        (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int")
    )
    joined = tokenised.join(broadcast_if_small(placements), "row")
    pieces = joined.select(
        "doc_id",
        "start",
        "length",
        doc_tokens,
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )
    return map_tables(pieces, cast_ids_to_uint32, PIECE_SCHEMA, "ids")


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Every token is in exactly one piece.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece holds ``length``
    tokens from position ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset`` in the sequence
    ``sequence_id``. Sequences have no gaps and at most ``window`` tokens. The index uses token ids as terms, with
    corpus-wide weights. A corpus larger than ``shard_tokens`` is indexed in shards, which does not affect the result
    because every seed is searched against all shards.

    A null or empty text is encoded as just ``eos_id``. Null ids and duplicate rows get no special handling.
    Ties between neighbours are broken by smallest id, so the result does not depend on how ``docs`` is partitioned.
    """
    n_terms = max(len(vocabulary), eos_id + 1)
    id_dtype = np.min_scalar_type(n_terms)
    metadata_columns = {
        "row": F.monotonically_increasing_id(),
        "digest": F.xxhash64("ids"),
        "bytes": F.length("ids"),
    }
    tokenised = store(
        _tokenise_documents(docs, vocabulary, eos_id, id_dtype).withColumns(
            metadata_columns
        )
    )
    n_docs, total_bytes = tokenised.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    n_tokens = total_bytes // id_dtype.itemsize

    def build_bm25(frequencies):
        return Bm25(
            inverse_document_frequencies(frequencies, n_docs), n_tokens / max(n_docs, 1)
        )

    def pack_in_memory(_, table):
        table = table.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        ids = Ragged.from_binary(table["ids"], id_dtype)
        index = ShardIndex(
            ids,
            build_bm25(
                np.bincount(term_counts(ids, n_terms)[0].values, minlength=n_terms)
            ),
        )
        pieces = np.array(list(fill_windows(index, ids.lengths.tolist(), window)))
        document, start, length, sequence_id, offset = np.ascontiguousarray(pieces.T)
        yield {
            "doc_id": table["doc_id"].take(document),
            "start": start,
            "length": length,
            "doc_tokens": ids.lengths[document],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": gather_slices(
                ids.values.astype("<u4"), ids.offsets[document] + start, length
            ).to_binary(),
        }

    if n_tokens <= shard_tokens:
        return map_groups(
            tokenised.withColumn("shard", F.lit("all")),
            "shard",
            pack_in_memory,
            PIECE_SCHEMA,
        )

    spark = docs.sparkSession
    with interim_tables(spark) as interim, files.short_lived_folder(
        spark, get_shared_dir(spark)
    ) as folder:
        doc_numbers = broadcast_if_small(_assign_document_numbers(tokenised, interim))
        numbered_docs = tokenised.join(doc_numbers, "row").select("document", "ids")
        forward_index = write_forward_index(
            numbered_docs, id_dtype, build_bm25(np.zeros(n_terms)), window, folder
        )
        frequencies = document_frequencies(spark, forward_index, n_terms)
        index = build_index(
            spark,
            forward_index,
            build_bm25(frequencies),
            frequencies,
            n_docs,
            shard_tokens,
            folder,
        )
        doc_placements = _compute_placements(
            spark, index, forward_index, window, interim
        )
        placements = store(
            doc_placements.join(doc_numbers, "document").drop("document")
        )
    return _slice_pieces(tokenised, placements, id_dtype)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id, n_tokens, doc_ids, ids``, padding ``ids`` to ``window`` tokens."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        padded.alias("ids"),
    )
