"""Connected components of a graph with integer node ids, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.staging import stage


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "label").alias("node"), F.least(
        "node", "label"
    ).alias("label")
    return stage(
        edges_df.filter("node != label").select(*endpoints).distinct(), "links"
    )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Find each node's minimum neighbour if it is smaller than the node; ``only`` flags nodes with a single edge."""
    endpoints_df = edges_df.select(
        "label", F.explode(F.array("label", "node")).alias("node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("label").alias("parent"), (F.count("*") == 1).alias("only")
    )
    return stage(nodes_df.filter("parent < node"), "parents")


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``label``, the minimum node id in its component. Root nodes are omitted.

    ``edges_df`` has two integer columns. In each iteration a node's minimum neighbour becomes its parent: the edge
    to the parent is redirected to the grandparent (pointer jumping), and its other edges move to the parent. No
    step collects a node's adjacency list, so a single component may be arbitrarily large.
    """
    edges_df = _orient_edges(edges_df.toDF("node", "label"))
    while not (parents_df := _find_parents(edges_df)).filter(~F.col("only")).isEmpty():
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.drop("only").toDF("label", "above"), "label", "left"
        )
        src = F.when(F.col("label") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges_df = _orient_edges(
            joined_df.select(
                src.alias("node"), F.coalesce("above", "label").alias("label")
            )
        )
    return edges_df
