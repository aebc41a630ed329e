"""Split a corpus into numbered blocks that support corpus-wide key lookups.

Each block pre-aggregates its keys before the shuffle to limit skew: even a word or passage that makes up a third
of the corpus contributes at most one item per block.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import (
    Ragged,
    min_by_group,
    ranked,
    hash_to_bucket,
    sum_by_group,
)
from lendmart.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Columns,
    ShuffleRouter,
    serialise_columns,
    deserialise_columns,
    deserialise_and_concat,
)
from lendmart.llm.tasks import arrow_schema, map_partitions, table_from_dicts

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TaskSizing:
    """Per-task size limits. These bound memory use and never affect results."""

    block_bytes: int = 4 * 1024 * 1024
    shard_items: int = 800_000
    fan_out: int = FAN_OUT

    def route(self, num_items: float) -> ShuffleRouter:
        """Return a shuffle router with enough shards for ``num_items``."""
        return ShuffleRouter(
            max(1, math.ceil(num_items / self.shard_items)), self.fan_out
        )


@dataclass(frozen=True)
class Blocks:
    """A stored table with one serialised block per row, a router to those blocks, and their total item count."""

    table: DataFrame
    route: ShuffleRouter
    items: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        prepare_fn: Callable[[pa.Table], tuple[Columns, int]],
        store: Store,
        sizing: TaskSizing,
    ):
        """Split ``df`` into blocks by ``text`` size. ``prepare_fn`` returns a block's columns and item count."""

        def serialise_blocks(tables):
            for block_index, table in enumerate(tables):
                columns, num_items = prepare_fn(table)
                partition_id = TaskContext.get().partitionId()
                yield {
                    "task": [partition_id],
                    "place": [block_index],
                    "items": [num_items],
                    "parcel": [serialise_columns(columns)],
                }

        schema = "task long, place long, items long, parcel binary"
        stored_df = store(
            map_partitions(df, serialise_blocks, schema, limit=sizing.block_bytes)
        )
        num_tasks, blocks_per_task, total_items = stored_df.agg(
            F.max("task") + 1, F.max("place") + 1, F.sum("items")
        ).first()
        num_tasks = num_tasks or 1
        blocks_per_task = blocks_per_task or 1
        table = stored_df.select(
            (F.col("task") * blocks_per_task + F.col("place")).alias("address"),
            "parcel",
        )
        return cls(
            table,
            ShuffleRouter(num_tasks * blocks_per_task, sizing.fan_out),
            total_items or 0,
        )

    def portions(self, num_splits: int) -> list["Blocks"]:
        """Split the blocks into at most ``num_splits`` subsets of similar size."""
        num_splits = min(num_splits, self.route.receivers)
        return [
            replace(self, table=self.table.filter(F.col("address") % num_splits == i))
            for i in range(num_splits)
        ]

    def map(
        self,
        func: Callable[[int, Columns], Iterable[dict]],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Call ``func`` with each block's ID and columns."""

        def process_partition(tables):
            for table in tables:
                for block_id, payload in zip(table["address"], table["parcel"]):
                    yield from func(
                        block_id.as_py(), deserialise_columns(payload.as_py())
                    )

        return map_partitions(self.table, process_partition, schema, "parcel")

    def with_replies(
        self,
        replies_df: DataFrame,
        func: Callable[[int, Columns, Columns], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the items sent to the block through ``route``."""
        output_schema = arrow_schema(schema)

        def process_cogroup(key, block, messages):
            return table_from_dicts(
                func(
                    key[0].as_py(),
                    deserialise_columns(block["parcel"][0].as_py()),
                    deserialise_and_concat(messages),
                ),
                output_schema,
            )

        grouped_replies = self.route.deliver(replies_df).groupBy("address")
        return (
            self.table.groupBy("address")
            .cogroup(grouped_replies)
            .applyInArrow(process_cogroup, schema)
        )


def table_to_block(table: pa.Table) -> Columns:
    """Convert a table of ``text`` and integer columns to a block. No column may contain nulls."""
    texts = Ragged.from_binary(table["text"])
    int_columns = {
        name: table[name].to_numpy() for name in table.column_names if name != "text"
    }
    return {**int_columns, "text": texts.values, "offsets": texts.offsets}


def get_block_texts(block: Columns) -> Ragged:
    return Ragged(block["text"], block["offsets"])


@dataclass(frozen=True)
class DuplicateHashes:
    """A lookup of the hashes in a block that occur more than once in the corpus.

    Only hash prefixes are shuffled, so about one hash in five thousand collides with another and shares its
    count. This can cause false positives but never false negatives.
    """

    shift: int
    replies: Columns

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, count and minimum origin (``home``) of each duplicate hash."""
        if not self.replies:
            return (np.empty(0, np.int64),) * 3
        reply_indices = (
            pc.index_in(hashes >> np.uint64(self.shift), pa.array(self.replies["key"]))
            .fill_null(-1)
            .to_numpy()
        )
        duplicate_indices = np.flatnonzero(reply_indices >= 0)
        return (
            duplicate_indices,
            self.replies["count"][reply_indices[duplicate_indices]],
            self.replies["home"][reply_indices[duplicate_indices]],
        )


def map_with_duplicate_hashes(
    blocks: Blocks,
    extract_hashes: Callable[[Columns], tuple[np.ndarray, np.ndarray]],
    func: Callable[[Columns, DuplicateHashes], Iterable[dict]],
    schema: str,
    sizing: TaskSizing,
) -> DataFrame:
    """Aggregate ``(hashes, origins)`` across blocks, then call ``func`` with each block and its duplicate hashes."""
    shard_router = sizing.route(blocks.items)
    block_router = blocks.route
    shift = 32 - shard_router.receivers.bit_length()

    def aggregate_block(block_id, block):
        hashes, origins = extract_hashes(block)
        keys, ranks = ranked(hashes >> np.uint64(shift))
        partials = {
            "key": keys,
            "count": np.bincount(ranks),
            "home": min_by_group(ranks, origins, len(keys)),
        }
        yield shard_router.send(
            block_id,
            hash_to_bucket(keys << np.uint64(shift), shard_router.receivers),
            partials,
        )

    def aggregate_shard(shard_id, partials):
        keys, ranks = ranked(partials["key"])
        counts = sum_by_group(ranks, partials["count"], len(keys))
        min_origins = min_by_group(ranks, partials["home"], len(keys))
        is_duplicate = counts[ranks] > 1
        ranks = ranks[is_duplicate]
        replies = {
            "key": keys[ranks],
            "count": counts[ranks],
            "home": min_origins[ranks],
        }
        yield block_router.send(shard_id, partials["sender"][is_duplicate], replies)

    replies_df = shard_router.receive(
        blocks.map(aggregate_block), aggregate_shard, MESSAGE_SCHEMA
    )
    return blocks.with_replies(
        replies_df,
        lambda _, block, replies: func(block, DuplicateHashes(shift, replies)),
        schema,
    )
