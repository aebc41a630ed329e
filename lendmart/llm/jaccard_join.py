"""Exact Jaccard similarity self-join over word shingles, and the resulting near-duplicate clusters.

1. Count shingles across the corpus. A shingle unique to one document contributes to no overlap, so most documents
   can be pruned for having too few shared shingles to match any other.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles, and therefore its bucket key
   (``home``), the smallest id of a document containing it. Sets are compared within those buckets. Identical sets
   are collapsed into one row with a copy count.
3. Split large buckets into chunks, so that each pair of chunks forms a tile of bounded size. Within a tile, an
   R-tree over count vectors generates candidate pairs, which are verified by computing their exact overlap.
4. For each tile, emit a spanning forest and each set's link count, never the pairs themselves.

Shingles are identified by a 64-bit hash.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import (
    Ragged,
    combine_hashes,
    hash_integers,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    hash_words,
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
from lendmart.llm.components import connected_components, find_local_roots
from lendmart.llm.count_tree import BitSets, CountTree, count_vectors, is_similar
from lendmart.llm.parcels import Columns
from lendmart.llm.rows import keep_representatives
from lendmart.llm.scratch import interim_tables, store
from lendmart.llm.tasks import select_id_and_text, map_groups
from lendmart.operators.skew import explode_salts, compute_salt, salted_join

_PROFILE_SCHEMA = "doc_id long, text_key long, n_shingles long, set_key binary, shared binary, homes array<long>"
_NODE_TYPE = "struct<doc_id: long, set_key: binary>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when their sets of ``words``-word shingles have at least ``percent`` Jaccard similarity.

    A chunk holds about ``chunk_sets`` sets or ``chunk_shingles`` shingles. Neither setting affects the results.
    """

    words: int = 5
    percent: int = 80
    chunk_sets: int = 500
    chunk_shingles: int = 200_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )


def shingle_sets(texts: Ragged, words: int) -> Ragged:
    """Return the sorted hashes of each text's distinct shingles. A text shorter than a shingle forms one shingle."""
    tokens = hash_words(texts)
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], words), 0)
    windows = combine_hashes(
        *(padded[offset : len(padded) - words + 1 + offset] for offset in range(words))
    )
    counts = np.maximum(tokens.lengths - words + 1, tokens.lengths > 0)
    shingles = Ragged(
        windows[
            concat_ranges(tokens.offsets[:-1] + words * np.arange(len(tokens)), counts)
        ],
        lengths_to_offsets(counts),
    )
    for row in np.flatnonzero(counts > 1):
        shingles[row].sort()
    return shingles.keep(is_run_start(shingles.values, shingles.owners))


def _profile_block(
    block: Columns, duplicate_hashes: DuplicateHashes, similarity: SimilarityConfig
):
    """Yield each document's shingle count and, if it can match at all, its shared shingles and prefix bucket keys."""
    sets = shingle_sets(get_block_texts(block), similarity.words)
    positions, counts, buckets = duplicate_hashes.of(sets.values)
    set_ids = sets.owners[positions]
    min_overlap = (similarity.percent * sets.lengths + 99) // 100
    slack = np.bincount(set_ids, minlength=len(sets)) - min_overlap
    eligible = slack[set_ids] >= 0
    positions = positions[eligible]
    counts = counts[eligible]
    buckets = buckets[eligible]
    set_ids = set_ids[eligible]
    shared = Ragged(sets.values[positions], positions.searchsorted(sets.offsets))
    can_link = shared.lengths > 0

    # The sort is stable, so frequency ties stay in hash order, which is consistent across all documents.
    prefix = np.lexsort((counts, set_ids))[
        concat_ranges(shared.offsets[:-1], (slack + 1) * can_link)
    ]
    prefix = prefix[np.lexsort((buckets[prefix], set_ids[prefix]))]
    prefix = prefix[is_run_start(set_ids[prefix], buckets[prefix])]

    # Build each set's 128-bit key from two sums over all of its shingles.
    full_sets = sets.take(np.flatnonzero(can_link))
    keys = np.column_stack(
        [
            np.add.reduceat(hashes, full_sets.offsets[:-1])
            for hashes in (full_sets.values, hash_integers(full_sets.values))
        ]
    )
    yield {
        "doc_id": block["doc_id"],
        "text_key": block["text_key"],
        "n_shingles": sets.lengths,
        "set_key": pc.if_else(
            can_link,
            Ragged(keys.ravel(), lengths_to_offsets(2 * can_link)).to_binary(),
            None,
        ),
        "shared": shared.to_binary(),
        "homes": Ragged(
            buckets[prefix],
            lengths_to_offsets(np.bincount(set_ids[prefix], minlength=len(sets))),
        ).to_list(),
    }


def _profile_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    sizing: TaskSizing,
    materialize: Store,
) -> DataFrame:
    def prepare_block(table):
        block = table_to_block(table)
        return block, np.count_nonzero(block["text"] <= ord(" ")) + len(table)

    def extract_shingles(block):
        sets = shingle_sets(get_block_texts(block), similarity.words)
        return sets.values, np.repeat(block["doc_id"], sets.lengths)

    def build_profiles(block, duplicate_hashes):
        return _profile_block(block, duplicate_hashes, similarity)

    texts_df = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_key", F.xxhash64("text"))
    )
    with interim_tables(docs.sparkSession) as materialize_temp:
        blocks = Blocks.cut(texts_df, prepare_block, materialize_temp, sizing)
        return materialize(
            map_with_duplicate_hashes(
                blocks, extract_shingles, build_profiles, _PROFILE_SCHEMA, sizing
            )
        )


def _join_tile(tile: dict, members: pa.Table, percent: int, each_pair_once: bool):
    """Yield the local component root and link count (including copies) of each set with a match in this tile."""
    chunks = members["chunk"].to_numpy()
    queries = np.flatnonzero(chunks == tile["low"])
    indexed = np.flatnonzero(chunks == tile["high"])
    if not (len(queries) and len(indexed)):
        return
    sizes = members["n_shingles"].to_numpy()
    copies = members["copies"].to_numpy()
    shingles = Ragged.from_binary(members["shared"], np.uint64)
    buckets = Ragged.from_list(members["homes"])
    points = count_vectors(shingles)
    shingle_bitsets = BitSets(shingles)
    earlier_buckets = BitSets(
        buckets.keep((buckets.values < tile["home"]) & each_pair_once)
    )

    link_counts = np.zeros(len(sizes))
    roots = np.arange(len(sizes))
    for left, right in CountTree(points[indexed], sizes[indexed]).candidates(
        points[queries], sizes[queries], percent
    ):
        left, right = queries[left], indexed[right]
        if tile["low"] == tile["high"]:
            left, right = left[left < right], right[left < right]
        is_first_shared_bucket = earlier_buckets.overlaps(left, right) == 0
        left = left[is_first_shared_bucket]
        right = right[is_first_shared_bucket]
        is_match = is_similar(
            shingle_bitsets.overlaps(left, right), sizes[left], sizes[right], percent
        )
        left, right = left[is_match], right[is_match]
        link_counts += np.bincount(left, copies[right], len(sizes)) + np.bincount(
            right, copies[left], len(sizes)
        )
        roots = find_local_roots(roots[left], roots[right], len(sizes))[roots]
    rows = np.flatnonzero(link_counts)
    nodes = members["node"]
    yield {
        "node": nodes.take(rows),
        "root": nodes.take(roots[rows]),
        "links": link_counts[rows].astype(np.int64),
    }


def _join_tiles(
    sets_df: DataFrame, assignments_df: DataFrame, percent: int, each_pair_once: bool
) -> DataFrame:
    """Run the similarity join within each tile.

    ``assignments_df`` maps each ``node`` to a ``chunk`` of a ``home`` bucket and a ``partner`` chunk to compare with.
    """
    low = F.least("chunk", "partner").alias("low")
    high = F.greatest("chunk", "partner").alias("high")
    members_df = assignments_df.select(
        "node", "chunk", F.struct("home", low, high).alias("tile")
    ).join(sets_df, "node")
    schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    return map_groups(
        members_df,
        "tile",
        lambda tile, rows: _join_tile(tile, rows, percent, each_pair_once),
        schema,
    )


def _chunk_count(weight: Column) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / F.first("capacity"))


def _precluster_skewed_buckets(
    sets_df: DataFrame, members_df: DataFrame, percent: int, materialize: Store
) -> tuple[DataFrame, DataFrame | None]:
    """Mark the largest cluster that a cheap probe join finds in each skewed bucket as ``settled``.

    Returns the updated bucket members and the edges found, or ``None`` for the edges if no bucket is skewed.

    Settled sets need not be compared with each other again, which keeps the cost of a huge near-duplicate cluster
    linear. The probe joins each chunk only with itself, under two different saltings whose overlap connects the chunks.
    """
    skewed_buckets_df = (
        members_df.groupBy("home")
        .agg(_chunk_count(F.col("weight")).alias("chunks"))
        .filter("chunks > 2")
    )
    if skewed_buckets_df.isEmpty():
        return members_df, None
    skewed_members_df = materialize(
        salted_join(members_df, skewed_buckets_df, "home", ["node"], "inner")
    )
    replicated_df = skewed_members_df.withColumn("dealing", explode_salts(F.lit(2)))
    chunk = F.col("dealing") * F.col("chunks") + compute_salt(
        ["node", "home", "dealing"], "chunks"
    )
    probes_df = _join_tiles(
        sets_df,
        replicated_df.withColumns({"chunk": chunk, "partner": chunk}),
        percent,
        each_pair_once=False,
    )
    components_df = connected_components(probes_df.select("node", "root"), materialize)

    clustered_df = skewed_members_df.join(components_df, "node", "left").select(
        "node", "home", F.coalesce("root", "node").alias("root")
    )
    sizes_df = clustered_df.groupBy("home", "root").count()
    largest_df = sizes_df.groupBy("home").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    settled_df = salted_join(
        clustered_df, largest_df, "home", ["node"], "inner"
    ).filter("root = largest")
    flagged_df = members_df.join(settled_df, ["node", "home"], "left").withColumn(
        "settled", F.isnotnull("largest")
    )
    return materialize(flagged_df.select(*members_df.columns)), components_df


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each bucket's sets into chunks and generate all chunk pairs, except where both are settled."""
    is_settled = F.col("settled")
    weight = F.col("weight")
    chunk_counts_df = members_df.groupBy("home").agg(
        _chunk_count(F.when(~is_settled, weight)).alias("open"),
        _chunk_count(F.when(is_settled, weight)).alias("closed"),
        F.count("*").alias("sets"),
    )
    joined_df = salted_join(
        members_df,
        chunk_counts_df.filter("sets > 1 AND open > 0"),
        "home",
        ["node"],
        "inner",
    )
    chunk = F.when(
        is_settled, F.col("open") + compute_salt(["node"], "closed")
    ).otherwise(compute_salt(["node"], "open"))
    num_partners = F.col("open") + F.when(is_settled, 0).otherwise(F.col("closed"))
    return joined_df.select(
        "node",
        "home",
        chunk.alias("chunk"),
        explode_salts(num_partners).alias("partner"),
    )


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, sizing: TaskSizing
) -> DataFrame:
    spark = docs.sparkSession
    with interim_tables(spark) as materialize:
        profiles_df = _profile_documents(docs, similarity, sizing, materialize)
        linkable_df = profiles_df.filter("set_key IS NOT NULL")
        distinct_df = linkable_df.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "shared", "homes")),
        )
        sets_df = materialize(
            distinct_df.withColumn("node", F.struct("doc_id", "set_key")).drop(
                "doc_id", "set_key"
            )
        )

        members_df = sets_df.select(
            "node",
            F.explode("homes").alias("home"),
            F.greatest(
                "n_shingles", F.lit(similarity.chunk_shingles // similarity.chunk_sets)
            ).alias("weight"),
            F.lit(similarity.chunk_shingles).alias("capacity"),
            F.lit(False).alias("settled"),
        )
        members_df, probe_edges_df = (
            (members_df, None)
            if count_links
            else _precluster_skewed_buckets(
                sets_df, members_df, similarity.percent, materialize
            )
        )
        forests_df = materialize(
            _join_tiles(
                sets_df,
                _assign_tiles(members_df),
                similarity.percent,
                each_pair_once=True,
            )
        )
        edges_df = forests_df.select("node", "root")
        roots_df = connected_components(
            edges_df if probe_edges_df is None else edges_df.union(probe_edges_df),
            materialize,
        )

        link_counts_df = forests_df.groupBy("node").agg(F.sum("links").alias("links"))
        set_clusters_df = (
            sets_df.select("node", "copies")
            .join(roots_df, "node", "left")
            .join(link_counts_df, "node", "left")
        )
        set_clusters_df = set_clusters_df.select(
            "node.set_key",
            F.coalesce("root.doc_id", "node.doc_id").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        doc_columns = ["doc_id", "text_key", "n_shingles"]
        clustered_df = salted_join(
            linkable_df.select(*doc_columns, "set_key"),
            set_clusters_df,
            "set_key",
            ["doc_id"],
            "inner",
        )
        singletons_df = profiles_df.filter("set_key IS NULL").select(
            *doc_columns, "doc_id", F.lit(0), F.lit(False)
        )
        return store(
            clustered_df.select(
                *doc_columns, "component_id", "n_links", F.lit(True).alias("linkable")
            ).union(singletons_df)
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, returning ``doc_id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the number of rows it
    matches directly.

    Words are split on ASCII whitespace, and A-Z are lowercased. Null and empty texts have no shingles and match
    nothing. Repeated rows count as duplicates of each other, while rows that share only an id are separate documents.
    Rows with a null id cannot be identified in a cluster and are excluded.

    An exact ``n_links`` requires counting every pair of distinct near duplicates, though in tiles of bounded size. With
    ``count_links=False`` that column is omitted, and a group of near duplicates of any size takes linear time.
    """
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return _compute_clusters(docs, similarity, count_links, sizing).select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizing: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Keep the row with the smallest id per cluster, with all its columns. Rows with no words or no id are all kept."""
    clusters_df = _compute_clusters(docs, similarity, False, sizing).filter("linkable")
    members_df = clusters_df.select(
        "doc_id", "text_key", (F.col("doc_id") == F.col("component_id")).alias("stays")
    )
    return keep_representatives(docs, members_df)
