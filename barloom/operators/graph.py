"""Graph operations on chains: one undirected graph per root, stored as a ``root``, ``src``, ``dst`` edge list.

Node keys are skewed: a root or an alphabetically early stock can appear in a large share of all edges. Per-node
results therefore avoid windows and use aggregates and joins, which get partial aggregation and skew handling.
Both sides of those joins grow with the number of stocks, so sort-merge hints prevent broadcasting either.
"""

import math
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.grouped import apply_per_group
from barloom.sources.scratch import materialize

NODE_KEY = ["root", "node"]
EDGES_PER_BLOCK = 1_000_000


def symmetrise_edges(edges_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in (("src", "dst"), ("dst", "src"))
    ]
    return edges_df.select("root", F.inline(F.array(*directions)), *extra_columns)


def has_same_edges(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether two deduplicated edge lists contain the same edges."""
    return (
        left_df.unionByName(right_df)
        .groupBy("root", "src", "dst")
        .count()
        .filter(F.col("count") == 1)
        .isEmpty()
    )


def compute_hops_from_root(neighbours_df: DataFrame) -> DataFrame:
    """Compute the shortest distance in ``hops`` from the root to each reachable node, by breadth-first search."""
    frontier_df = (
        neighbours_df.filter(F.col("node") == F.col("root")).select(NODE_KEY).distinct()
    )
    visited_df = frontier_df.withColumn("hops", F.lit(0))
    for hops in count(1):
        frontier_edges_df = neighbours_df.join(
            frontier_df.hint("merge"), NODE_KEY, "left_semi"
        )
        adjacent_df = frontier_edges_df.select("root", F.col("neighbour").alias("node"))
        frontier_df = materialize(
            adjacent_df.distinct().join(
                visited_df.hint("merge"), NODE_KEY, "left_anti"
            ),
            "frontier",
        )
        if frontier_df.isEmpty():
            break
        visited_df = visited_df.unionByName(frontier_df.withColumn("hops", F.lit(hops)))
    return visited_df


def build_adjacency(edges_df: DataFrame) -> DataFrame:
    """Return one row per node and neighbour, with the edge's ``layer`` and the node's ``degree`` and ``hops``.

    Duplicate edges are merged, keeping the highest layer.
    """
    deduplicated_df = (
        symmetrise_edges(edges_df, "layer")
        .groupBy(*NODE_KEY, "neighbour")
        .agg(F.max("layer").alias("layer"))
    )
    neighbours_df = materialize(deduplicated_df, "neighbours")
    degrees_df = neighbours_df.groupBy(NODE_KEY).agg(F.count("*").alias("degree"))
    nodes_df = materialize(
        degrees_df.join(
            compute_hops_from_root(neighbours_df).hint("merge"), NODE_KEY, "left"
        ),
        "nodes",
    )
    return neighbours_df.join(nodes_df.hint("merge"), NODE_KEY)


def connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each node with its ``component``, the smallest reachable node name, and add ``component_size``.

    Bounded blocks of edges are first contracted to stars, which fully resolves any graph that fits in one block.
    Otherwise the large-star and small-star steps of Kiveris et al. (2014) merge stars across blocks in a
    logarithmic number of iterations. ``nodes_df`` must contain both endpoints of every edge.
    """
    max_edge_count = (
        edges_df.groupBy("root").count().agg(F.max("count")).first()[0] or 1
    )
    n_blocks = math.ceil(max_edge_count / edges_per_block)
    blocks_df = edges_df.select(
        "root",
        "src",
        "dst",
        F.pmod(F.xxhash64("src", "dst"), F.lit(n_blocks)).alias("block"),
    )
    stars_df = apply_per_group(
        blocks_df, ["root", "block"], _contract_block, "src string, dst string"
    ).drop("block")
    stars_df = materialize(stars_df.distinct(), "stars")
    while n_blocks > 1:
        previous_df = stars_df
        stars_df = materialize(_small_star(_large_star(stars_df)), "stars")
        if has_same_edges(previous_df, stars_df):
            break

    centres_df = stars_df.select("root", F.col("src").alias("node"), "dst").hint(
        "merge"
    )
    labelled_df = nodes_df.join(centres_df, NODE_KEY, "left").select(
        *NODE_KEY, F.coalesce("dst", "node").alias("component")
    )
    sizes_df = materialize(
        labelled_df.groupBy("root", "component").agg(
            F.count("*").alias("component_size")
        ),
        "sizes",
    )
    return labelled_df.join(sizes_df.hint("merge"), ["root", "component"]).select(
        *NODE_KEY, "component", "component_size"
    )


def _contract_block(block: pa.Table) -> dict:
    """Use union-find to link each node to the smallest node in its component within the block."""
    parent: dict[str, str] = {}

    def find(node: str) -> str:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for edge in zip(block["src"].to_pylist(), block["dst"].to_pylist(), strict=True):
        smaller, larger = sorted(map(find, edge))
        if smaller != larger:
            parent[larger] = smaller
    return {"src": list(parent), "dst": [find(node) for node in parent]}


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("root", F.col("src").alias("node")).agg(
        F.min("dst").alias("smallest")
    )
    joined_df = edges_df.withColumnRenamed("dst", "node").join(
        min_neighbour_df.hint("merge"), NODE_KEY, "left"
    )
    return joined_df.select("root", "src", F.coalesce("smallest", "node").alias("dst"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("root", "src").agg(
        F.min("dst").alias("smallest")
    )
    new_src = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    rewired_df = edges_df.join(min_neighbour_df.hint("merge"), ["root", "src"]).select(
        "root", new_src.alias("src"), F.col("smallest").alias("dst")
    )
    return rewired_df.distinct()


def with_connected_flag(pairs_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``connected`` flag that is true if ``src`` and ``dst`` are in the same component of the ``root`` graph."""
    result_df = pairs_df
    for endpoint in ("src", "dst"):
        labels_df = components_df.select(
            "root",
            F.col("node").alias(endpoint),
            F.col("component").alias(f"_{endpoint}_component"),
        )
        result_df = result_df.join(labels_df, ["root", endpoint], "left")
    is_connected = F.coalesce(
        F.col("_src_component") == F.col("_dst_component"), F.lit(False)
    )
    return result_df.select(*pairs_df.columns, is_connected.alias("connected"))
