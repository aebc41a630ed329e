"""Byte-level BPE encoding with vectorised merges.

The distinct words in a corpus block are flattened into one array of byte tokens. An inverted index maps each
token pair to its positions. Merges are applied to all words in a single pass, in rank order wherever order
matters, and only the pairs adjacent to a merged position are reindexed.
Blocks are independent, so encoding needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.names import quoted
from lendmart.llm.arrays import Ragged, lengths_to_offsets, run_bounds
from lendmart.llm.merge_waves import MergeWaves
from lendmart.llm.pretokens import pretoken_bounds
from lendmart.llm.tasks import (
    select_id_and_text,
    map_partitions,
    ship_library,
    rebatch_by_size,
)
from lendmart.llm.vocabulary import Vocabulary

# Bytes of text encoded per block. Larger blocks re-encode fewer repeated words but use more memory.
BLOCK_BYTES = 8 * 1024 * 1024

# Number of bytes to pre-tokenise, or token IDs to decode, at a time.
_CHUNK_SIZE = 1 << 19

# Pairs per batch, sized so that the working arrays fit in a CPU core's cache.
_PAIR_BATCH_SIZE = 1 << 15

_POSITION_BITS = 32


class _PairIndex:
    """An index of the positions of mergeable adjacent pairs, grouped by merge wave. Entries may be stale.

    A token's ID is stored at its first and last byte. A pair's position is the start offset of its second token.
    """

    def __init__(self, tokens: np.ndarray, waves: MergeWaves):
        self._tokens, self._waves = tokens, waves
        self._firsts = waves.bounds << _POSITION_BITS
        self._entries: list[list[np.ndarray]] = [[] for _ in range(len(waves))]

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self._waves.key(
            self._tokens.take(positions - 1), self._tokens.take(positions)
        )

    def add(self, positions: np.ndarray) -> None:
        match_indices, entries = self._waves.find(self._keys(positions))
        entries <<= _POSITION_BITS
        entries |= positions.take(match_indices)
        entries.sort()
        bounds = entries.searchsorted(self._firsts)
        nonempty_waves = np.flatnonzero(bounds[1:] > bounds[:-1])
        for wave, start, stop in zip(
            nonempty_waves.tolist(),
            bounds[nonempty_waves].tolist(),
            bounds[nonempty_waves + 1].tolist(),
        ):
            self._entries[wave].append(entries[start:stop])

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and merges of each wave's still-valid pairs, including those added during iteration."""
        for chunks in filter(None, self._entries):
            entries = np.concatenate(chunks)
            chunks.clear()
            positions = entries & (1 << _POSITION_BITS) - 1
            merges = entries >> _POSITION_BITS
            valid_indices = (
                self._keys(positions) == self._waves.keys.take(merges)
            ).nonzero()[0]
            if len(valid_indices):
                yield positions.take(valid_indices), merges.take(valid_indices)


def _select_non_overlapping_pairs(
    positions: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return the indices of every other pair, left to right, since adjacent pairs overlap in a run of equal tokens."""
    positions, first_indices = np.unique(positions, return_index=True)
    indices = np.arange(len(positions))
    overlaps_previous = np.append(
        False, np.diff(positions) == widths[first_indices[:-1]]
    )
    return first_indices[
        (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))) % 2
        == 0
    ]


def apply_merges(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply the BPE merges and return the token IDs of each word."""
    waves = vocabulary.waves
    # Insert a separator before and after each word so that no pair crosses a word boundary.
    tokens = np.insert(
        vocabulary.byte_ids.astype(waves.merged.dtype)[words.values],
        words.offsets,
        waves.gap,
    )
    is_token_start = tokens != waves.gap
    pair_index = _PairIndex(tokens, waves)
    is_pair = is_token_start[:-1] & is_token_start[1:]
    for start in range(0, len(is_pair), _PAIR_BATCH_SIZE):
        pair_index.add(
            np.flatnonzero(is_pair[start : start + _PAIR_BATCH_SIZE]) + (start + 1)
        )

    for positions, merges in pair_index.drain():
        if (is_self_pair := waves.doubles.take(merges)).any():
            non_overlapping = _select_non_overlapping_pairs(
                positions[is_self_pair], waves.right_bytes[merges[is_self_pair]]
            )
            selected_indices = np.concatenate(
                [
                    np.flatnonzero(~is_self_pair),
                    np.flatnonzero(is_self_pair)[non_overlapping],
                ]
            )
            positions = positions.take(selected_indices)
            merges = merges.take(selected_indices)
        starts = positions - waves.left_bytes.take(merges)
        ends = positions + waves.right_bytes.take(merges)
        tokens[starts] = tokens[ends - 1] = waves.merged.take(merges)
        is_token_start[positions] = False
        pair_index.add(np.concatenate([starts, ends]))

    ids = Ragged(tokens, words.offsets + np.arange(len(words) + 1)).keep(is_token_start)
    return Ragged(ids.values.astype(np.int32), ids.offsets)


def encode_block(block: pa.Table, vocabulary: Vocabulary):
    """Encode a table's ``text`` column, yielding each chunk of rows with its token IDs."""
    chunks = list(rebatch_by_size(block.to_batches(), "text", _CHUNK_SIZE))
    pretokens = []
    pretoken_offsets = []
    for chunk in chunks:
        texts = Ragged.from_binary(chunk["text"])
        bounds = pretoken_bounds(texts)
        pretokens.append(Ragged(texts.values, bounds).to_binary())
        pretoken_offsets.append(bounds.searchsorted(texts.offsets))
    dict_encoded = pa.concat_arrays(pretokens).dictionary_encode()
    encoded_words = apply_merges(
        Ragged.from_binary(dict_encoded.dictionary), vocabulary
    )
    word_indices = Ragged(
        dict_encoded.indices.to_numpy(),
        lengths_to_offsets(np.array([len(chunk) for chunk in pretokens])),
    )
    for chunk_index, (chunk, offsets) in enumerate(zip(chunks, pretoken_offsets)):
        ids = encoded_words.take(word_indices[chunk_index])
        yield chunk, Ragged(ids.values, ids.offsets[offsets])


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise each row into ``doc_id, ids``, without special tokens.

    Null or empty text produces an empty list. Token IDs depend only on the text, so duplicate rows and rows with
    a null ``doc_id`` are encoded like any others, and ``block_bytes`` does not affect the result.
    """
    ship_library(docs_df.sparkSession)
    broadcast_vocabulary = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(blocks):
        for block in blocks:
            for chunk, ids in encode_block(block, broadcast_vocabulary.value):
                yield {"doc_id": chunk["doc_id"], "ids": ids.to_list()}

    return map_partitions(
        select_id_and_text(docs_df),
        encode_partition,
        "doc_id long, ids array<int>",
        limit=block_bytes,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column of the corresponding bytes. Other columns pass through.

    The result is binary because a partial token sequence may end in the middle of a character. A null list decodes
    to empty bytes. A null or unknown token ID fails the job.
    """
    ship_library(encoded_df.sparkSession)
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    passthrough_cols = [
        quoted(name) for name in encoded_df.columns if name not in ("ids", "decoded")
    ]
    input_df = encoded_df.select(
        *passthrough_cols,
        F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids"),
    )

    def decode_partition(batches):
        tokens = broadcast_tokens.value
        for batch in batches:
            ends = pc.list_value_length(batch["ids"]).to_numpy().cumsum()
            bounds = run_bounds(ends // _CHUNK_SIZE)
            for chunk in map(batch.slice, bounds, np.diff(bounds)):
                ids = chunk["ids"].flatten().fill_null(-1).to_numpy()
                if len(ids) and not (0 <= ids.min() and ids.max() < len(tokens)):
                    raise ValueError(f"ids must lie between 0 and {len(tokens) - 1}")
                token_bytes = tokens.take(ids)
                texts = Ragged(
                    token_bytes.values,
                    token_bytes.offsets[
                        lengths_to_offsets(
                            pc.list_value_length(chunk["ids"]).to_numpy()
                        )
                    ],
                )
                yield chunk.drop_columns("ids").append_column(
                    "decoded", texts.to_binary().cast(pa.binary())
                )

    return input_df.mapInArrow(
        decode_partition,
        input_df.select(
            *passthrough_cols, F.lit(None).cast("binary").alias("decoded")
        ).schema,
    )
