"""Tests that graph operators never broadcast tables that grow with the chain size."""

import pytest

from barloom.operators import graph
from barloom.sources.scratch import create_small_df
from tests.plans import get_operator_columns


@pytest.fixture
def links(spark):
    rows = [("R", "R", "A", 1), ("R", "R", "C", 1), ("R", "A", "B", 2)]
    return create_small_df(
        spark, rows, "root string, src string, dst string, layer int"
    )


def test_build_adjacency_computes_hops_and_degrees_without_broadcast(links, writes):
    adjacency_df = graph.build_adjacency(links)
    assert not any(
        get_operator_columns(df, "BroadcastExchange") for df in (*writes, adjacency_df)
    )
    nodes = set(adjacency_df.select("node", "degree", "hops").collect())
    assert nodes == {("R", 2, 0), ("A", 2, 1), ("C", 1, 1), ("B", 1, 2)}


def test_connected_components_avoids_broadcast(links, writes):
    components_df = graph.connected_components(
        links.selectExpr("root", "dst AS node"), links.filter("layer > 1")
    )
    assert not any(
        get_operator_columns(df, "BroadcastExchange") for df in (*writes, components_df)
    )
    assert sorted(components_df.drop("root").collect()) == [
        ("A", "A", 2),
        ("B", "A", 2),
        ("C", "C", 1),
    ]
