"""Connected components: large-star/small-star for distributed graphs, and in memory for small task-local graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.blocks import Store
from lendmart.operators.skew import salted_join


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """For each node from 0 to ``num_nodes - 1``, return the minimum node ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has either a single edge to a smaller node, or only edges to larger nodes."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("down").alias("down"), F.count("*").alias("links")
    )
    return (
        degrees_df.agg(F.count_if((F.col("down") > 0) & (F.col("links") > 1))).first()[
            0
        ]
        == 0
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Return ``node, root`` for each non-root node in a two-column edge list. A root is its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which takes a logarithmic number of
    iterations in practice and never increases the edge count. Each iteration is materialised, and no node's
    neighbourhood is ever collected into a single task.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    graph_df = store(oriented_df.filter("node <> root").distinct())
    while not _is_star_forest(graph_df):
        large_star_df = salted_join(
            graph_df,
            _min_neighbours(graph_df).toDF("root", "lowest"),
            "root",
            ["node"],
            "left",
        )
        graph_df = store(
            large_star_df.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        small_star_df = salted_join(
            graph_df, _min_neighbours(graph_df), "node", ["root"], "inner"
        )
        relinked_node = F.when(
            F.col("root") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("root"))
        graph_df = store(
            small_star_df.select(
                relinked_node.alias("node"), F.col("lowest").alias("root")
            ).distinct()
        )
    return graph_df
