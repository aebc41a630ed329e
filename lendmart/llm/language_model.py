"""A distributed n-gram language model, stored as a sharded Elias-Fano trie.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each document. Words are
identified by a 64-bit hash. The model uses interpolated absolute discounting over add-one smoothed unigrams::

    P(w | context) = max(count(context w) - D, 0) / count(context) + backoff(context) * P(w | shorter context)
    P(w) = (count(w) + 1) / (tokens + distinct tokens + 1)

The model is neither pruned nor broadcast. Each block of text sends lookup requests for its distinct words and
n-grams to the shards, which serve them from memory-mapped files.
"""

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart.llm import ngram_shards
from lendmart.llm.arrays import Ragged, ranked, hash_to_bucket, sum_by_group, hash_words
from lendmart.llm.blocks import Blocks, TaskSizing, Store
from lendmart.llm.mapped import map_arrays, write_arrays
from lendmart.llm.ngram_trie import Quantiser, mmap_trie, write_trie
from lendmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ShuffleRouter,
    serialise_columns,
    deserialise_and_concat,
)
from lendmart.llm.scratch import interim_tables, shuffles_released, store
from lendmart.llm.tasks import map_groups, text_or_empty
from lendmart.operators.rows import union_all
from lendmart.sources import files

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

# Reserved hashes for the start and end tokens. They sort before all other word hashes in a block.
_START, _END = 0, 1

# Reserved ids for out-of-vocabulary words and the start token. Vocabulary ids begin at _FIRST_ID.
_UNKNOWN_ID, _START_ID, _FIRST_ID = 0, 1, 2

# A context is salted across shards when its words are frequent enough to fill 1 / _LANES_PER_SHARD of a shard.
_LANES_PER_SHARD = 8


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a trained model: location, smoothing parameters, corpus statistics and shard layout."""

    folder: str
    order: int
    discount: float
    bits: int
    texts: int
    tokens: int
    distinct_tokens: int
    word_shards: int
    trie_shards: int
    lane_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model metadata. It is written last, so a partially trained model cannot be loaded."""
        metadata = json.loads(files.read_text(spark, files.join(folder, "model.json")))
        return cls(**metadata | {"folder": files.qualify_path(spark, folder)})

    def paths_of(self, block: Columns) -> ngram_shards.NgramPaths:
        salt_counts = -(-block["counts"] // self.lane_tokens)
        salt_counts[_END] = 0
        return ngram_shards.paths_of(
            block["ids"], salt_counts, block["tokens"], self.order, self.trie_shards
        )


def _shard_path(folder: str, kind: str, shard: int) -> str:
    return files.join(folder, kind, f"{shard // 1000:05d}", f"{shard:08d}.arrow")


def _tokenise_block(table: pa.Table) -> tuple[Columns, int]:
    """Tokenise a block into sorted ``words`` hashes and ``tokens`` that index them, adding start and end tokens."""
    words = hash_words(Ragged.from_binary(table["text"]))
    bounds = np.column_stack([words.offsets[:-1], words.offsets[1:]]).ravel()
    hashes, tokens = ranked(
        np.insert(
            words.values,
            bounds,
            np.tile(np.array([_START, _END], np.uint64), len(words)),
        )
    )
    block = {
        "doc_id": table["doc_id"].fill_null(0).to_numpy(),
        "lacks_id": table["doc_id"].is_null().to_numpy(),
        "learnt": table["learnt"].to_numpy(),
        "words": hashes,
        "tokens": tokens.astype(np.int32),
    }
    return block, len(tokens)


def _build_token_blocks(
    docs: DataFrame, train_filter: Column, materialise: Store, sizing: TaskSizing
) -> Blocks:
    rows = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), train_filter.eqNullSafe(True)
    )
    return Blocks.cut(
        rows.toDF("doc_id", "text", "learnt"), _tokenise_block, materialise, sizing
    )


def _training_tokens(block: Columns) -> np.ndarray:
    """Return the tokens of the block's training documents."""
    tokens = block["tokens"]
    return tokens[
        np.repeat(
            block["learnt"],
            np.diff(np.flatnonzero(tokens == _START), append=len(tokens)),
        )
    ]


def _pad_missing_shards(
    messages: DataFrame, router: ShuffleRouter, empty_columns: Columns
) -> DataFrame:
    """Route the messages and add an empty one per shard, so that every shard writes a file."""
    placeholders = messages.sparkSession.range(router.receivers).select(
        "id", F.lit(serialise_columns(empty_columns))
    )
    return router.deliver(messages).union(placeholders)


def _write_vocabulary(
    blocks: Blocks, router: ShuffleRouter, folder: str
) -> tuple[int, int, int]:
    """Write the vocabulary, with low ids for frequent tokens. Return the document, token and distinct token counts."""

    def emit_word_counts(block_id, block):
        counts = np.bincount(_training_tokens(block))
        observed = _END + np.flatnonzero(counts[_END:])
        words = block["words"][observed]
        yield router.send(
            block_id,
            hash_to_bucket(words, router.receivers),
            {"word": words, "count": counts[observed]},
        )

    def write_shard(shard, messages):
        items = deserialise_and_concat(messages)
        words, ranks = ranked(items["word"])
        counts = sum_by_group(ranks, items["count"], len(words))
        ids = np.empty(len(words), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            _FIRST_ID + np.arange(len(words)) * router.receivers + shard
        )
        write_arrays(
            _shard_path(folder, "words", shard),
            {"words": words, "ids": ids, "counts": counts},
        )
        yield {
            "texts": [counts[words == _END].sum()],
            "tokens": [counts.sum()],
            "words": [len(words)],
        }

    empty_columns = {"word": np.empty(0, np.uint64), "count": np.empty(0, np.int64)}
    messages = _pad_missing_shards(blocks.map(emit_word_counts), router, empty_columns)
    return tuple(
        map_groups(
            messages, "address", write_shard, "texts long, tokens long, words long"
        )
        .groupBy()
        .sum()
        .first()
    )


def _encode_blocks(blocks: Blocks, model: LanguageModel, materialise: Store) -> Blocks:
    """Replace each block's word hashes with their ``ids`` and ``counts`` from the model's vocabulary."""
    router = ShuffleRouter(model.word_shards, blocks.route.fan_out)
    reply_router = blocks.route

    def request_words(block_id, block):
        words = block["words"]
        yield router.send(
            block_id,
            hash_to_bucket(words, router.receivers),
            {"word": words, "place": np.arange(len(words))},
        )

    def look_up(shard, requests):
        vocab = map_arrays(_shard_path(model.folder, "words", shard))
        rows = vocab["words"].searchsorted(requests["word"])
        matched = np.flatnonzero(rows < len(vocab["words"]))
        matched = matched[vocab["words"][rows[matched]] == requests["word"][matched]]
        rows = rows[matched]
        replies = {
            "place": requests["place"][matched],
            "id": vocab["ids"][rows],
            "count": vocab["counts"][rows],
        }
        yield reply_router.send(shard, requests["sender"][matched], replies)

    def encode(block_id, block, replies):
        n_words = len(block.pop("words"))
        ids = np.full(n_words, _UNKNOWN_ID)
        counts = np.zeros(n_words, np.int64)
        if replies:
            ids[replies["place"]], counts[replies["place"]] = (
                replies["id"],
                replies["count"],
            )
        ids[_START], counts[_START] = _START_ID, model.texts
        # Sort by id so that frequent words get small indices, which compress better.
        sort_order = np.append([_START, _END], _END + 1 + np.argsort(ids[_END + 1 :]))
        tokens = np.argsort(sort_order).astype(np.int32)[block["tokens"]]
        block |= {
            "ids": ids[sort_order],
            "counts": counts[sort_order],
            "tokens": tokens,
        }
        yield {"address": [block_id], "parcel": [serialise_columns(block)]}

    encoded = materialise(
        blocks.with_replies(
            router.receive(blocks.map(request_words), look_up, MESSAGE_SCHEMA),
            encode,
            MESSAGE_SCHEMA,
        )
    )
    return replace(blocks, table=encoded)


def _write_trie(blocks: Blocks, model: LanguageModel) -> None:
    router = ShuffleRouter(model.trie_shards, blocks.route.fan_out)

    def emit_path_counts(block_id, block):
        paths = model.paths_of(block | {"tokens": _training_tokens(block)})
        yield router.send(
            block_id,
            paths.shards,
            paths.items | {"count": ngram_shards.count_path_occurrences(paths)},
        )

    def compute_partial_totals(shard, messages):
        return ngram_shards.split_totals(
            shard, deserialise_and_concat(messages), model.order
        )

    def write_shard(key, messages, totals):
        quantiser = Quantiser(model.bits)
        levels = ngram_shards.build_levels(
            deserialise_and_concat(messages),
            totals,
            model.order,
            model.discount,
            quantiser,
        )
        return pa.table(
            {
                "bytes": [
                    write_trie(
                        _shard_path(model.folder, "trie", key[0].as_py()), levels
                    )
                ]
            }
        )

    columns = (
        "first",
        "depth",
        "split",
        "count",
        *(f"word{depth}" for depth in range(model.order)),
    )
    messages = _pad_missing_shards(
        blocks.map(emit_path_counts),
        router,
        dict.fromkeys(columns, np.empty(0, np.uint8)),
    )
    # A context has at most one row per shard. Both consumers of the messages reuse the same shuffle.
    context_window = Window.partitionBy("context")
    partial_totals = map_groups(
        messages, "address", compute_partial_totals, ngram_shards.SPLIT_TOTALS_SCHEMA
    )
    totals = partial_totals.withColumns(
        {name: F.sum(name).over(context_window) for name in ("total", "successors")}
    )
    shard_sizes = (
        messages.groupBy("address")
        .cogroup(totals.groupBy("address"))
        .applyInArrow(write_shard, "bytes long")
    )
    shard_sizes.agg(F.sum("bytes")).collect()


def _train_model(
    docs: DataFrame,
    train_filter: Column,
    folder: str,
    params: tuple[int, float, int],
    sizing: TaskSizing,
    materialise: Store,
) -> tuple[LanguageModel, Blocks]:
    """Train and write a model with ``params`` (order, discount, bits). Return it and all rows as encoded blocks."""
    spark, (order, discount, bits) = docs.sparkSession, params
    if not (order >= 2 and 0 < discount < 1 and 2 <= bits <= 16):
        raise ValueError(
            "the order must be at least 2, the discount between 0 and 1, and the bits from 2 to 16"
        )
    folder, metadata_path = files.qualify_path(spark, folder), files.join(
        folder, "model.json"
    )
    if files.exists(spark, metadata_path):
        raise FileExistsError(metadata_path)

    with shuffles_released(spark):
        with interim_tables(spark) as materialise_tokenised:
            blocks = _build_token_blocks(
                docs, train_filter, materialise_tokenised, sizing
            )
            # Words are deduplicated per block, so fewer are shuffled than there are tokens.
            word_router = sizing.route(blocks.items / 3)
            corpus_stats = _write_vocabulary(blocks, word_router, folder)
            lane_tokens = max(1, sizing.shard_items // _LANES_PER_SHARD)
            layout = (
                word_router.receivers,
                sizing.route(blocks.items).receivers,
                lane_tokens,
            )
            model = LanguageModel(folder, order, discount, bits, *corpus_stats, *layout)
            blocks = _encode_blocks(blocks, model, materialise)
        _write_trie(blocks, model)
    files.write_bytes(spark, json.dumps(asdict(model)).encode(), metadata_path)
    return model, blocks


def train(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.9,
    bits: int = 8,
    sizing: TaskSizing = TaskSizing(),
) -> LanguageModel:
    """Train a model on all n-grams up to length ``order`` and write it to ``folder``, which must not contain a model.

    Null and empty texts count as a single end token, duplicate rows are all counted, and document ids are ignored.
    Empty input produces a model with an empty vocabulary that assigns probability 1 to every token.
    """
    with interim_tables(docs.sparkSession) as materialise:
        return _train_model(
            docs, F.lit(True), folder, (order, discount, bits), sizing, materialise
        )[0]


def _scores(blocks: Blocks, model: LanguageModel) -> DataFrame:
    router = ShuffleRouter(model.trie_shards, blocks.route.fan_out)
    reply_router = blocks.route
    quantiser = Quantiser(model.bits)

    def request_ngrams(block_id, block):
        paths = model.paths_of(block)
        word_columns = {
            name: values
            for name, values in paths.items.items()
            if name.startswith("word")
        }
        yield router.send(
            block_id,
            paths.shards,
            word_columns | {"path": np.arange(len(paths.shards), dtype=np.int32)},
        )

    def look_up(shard, requests):
        codes = ngram_shards.look_up_ngrams(
            mmap_trie(_shard_path(model.folder, "trie", shard)), requests, quantiser
        )
        yield reply_router.send(
            shard, requests["sender"], codes | {"path": requests["path"]}
        )

    def score_block(_, block, replies):
        counts = block["counts"][block["tokens"]]
        unigram_probs = (counts + 1) / (model.tokens + model.distinct_tokens + 1)
        probs = unigram_probs.copy()
        if replies:
            path_at = model.paths_of(block).path_at
            rows = np.empty(len(replies["path"]), np.int64)
            rows[replies["path"]] = np.arange(len(rows))
            for length in range(2, model.order + 1):
                starts = np.flatnonzero(path_at[length - 1] >= 0)
                discounted_probs = quantiser.decode(
                    replies[f"probability{length}"][rows[path_at[length - 1][starts]]]
                )
                backoff = quantiser.decode(
                    replies[f"backoff{length - 1}"][rows[path_at[length - 2][starts]]]
                )
                probs[starts + length - 1] = (
                    discounted_probs + backoff * probs[starts + length - 1]
                )
        # Start tokens only provide context and are not scored. Probabilities are capped at 1 in case of rounding error.
        doc_starts = np.flatnonzero(block["tokens"] == _START)
        unigram_probs[doc_starts], probs[doc_starts], counts[doc_starts] = 1.0, 1.0, 0
        yield {
            "doc_id": pa.array(block["doc_id"], mask=block["lacks_id"]),
            "n_tokens": np.diff(doc_starts, append=len(counts)) - 1,
            "n_known": np.add.reduceat(counts > 0, doc_starts),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(np.minimum(probs, 1.0)), doc_starts),
        }

    return blocks.with_replies(
        router.receive(blocks.map(request_ngrams), look_up, MESSAGE_SCHEMA),
        score_block,
        SCORE_SCHEMA,
    )


def _split_into_passes(blocks: Blocks, passes: int, sizing: TaskSizing) -> list[Blocks]:
    """Split the blocks into up to ``passes`` batches. A pass only justifies its extra stages if it uses every core."""
    cores = blocks.table.sparkSession.sparkContext.defaultParallelism
    return blocks.portions(
        max(1, min(passes, sizing.route(blocks.items).receivers // (4 * cores)))
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    passes: int = 3,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for every row. Scores are log10 probabilities.

    The corpus is scored in up to ``passes`` batches, so that only one batch uses shuffle storage at a time.
    Null and empty texts are scored as a single end token. Null ids and duplicate rows get no special handling.
    """
    spark, results = docs.sparkSession, []
    with interim_tables(spark) as materialise:
        for batch in _split_into_passes(
            _build_token_blocks(docs, F.lit(False), materialise, sizing), passes, sizing
        ):
            with interim_tables(spark) as materialise_batch:
                results.append(
                    store(
                        _scores(_encode_blocks(batch, model, materialise_batch), model)
                    )
                )
    return union_all(results)


def train_and_score(
    docs: DataFrame,
    train_filter: Column,
    folder: str,
    order: int = 3,
    discount: float = 0.9,
    bits: int = 8,
    passes: int = 3,
    sizing: TaskSizing = TaskSizing(),
) -> tuple[LanguageModel, DataFrame]:
    """:func:`train` a model on the rows matching ``train_filter``, then :func:`score` all rows with it.

    Equivalent to the two separate calls, but the corpus is read, tokenised and looked up in the vocabulary only once.
    """
    with interim_tables(docs.sparkSession) as materialise:
        model, blocks = _train_model(
            docs, train_filter, folder, (order, discount, bits), sizing, materialise
        )
        return model, union_all(
            [
                store(_scores(batch, model))
                for batch in _split_into_passes(blocks, passes, sizing)
            ]
        )
