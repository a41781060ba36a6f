"""Tests that chain and graph results do not depend on tile, wave or block sizes, which are set very small here."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.operators import chain, cointegration, graph
from barloom.sources.scratch import materialize, create_small_df
from tests import brute_force
from tests.compare import assert_same_rows, collect_by_key
from tests.market import bars, random_walk


def make_cointegrated_series(seed: int, *names: str) -> dict[str, np.ndarray]:
    """Generate series that share one random walk, so every pair is cointegrated in both directions."""
    noise = np.random.default_rng([seed, 1]).normal(size=(len(names), 150))
    return {
        name: random_walk(seed, 150) + series_noise
        for name, series_noise in zip(names, noise, strict=True)
    }


STOCKS = (
    make_cointegrated_series(1, "A", "C", "D", "F", "H", "J", "K")
    | make_cointegrated_series(2, "B", "G")
    | make_cointegrated_series(3, "E")
)
EXOGENOUS_SERIES = {
    "metal": random_walk(2, 150) + np.random.default_rng(7).normal(size=150),
    "unrelated": random_walk(9, 150),
}
ROOTS = {
    "WIDE": random_walk(1, 150),
    "DEEP": random_walk(12, 150),
    "LONE": np.ones(150),
}


def test_cointegration_results_are_independent_of_tiling(spark, monkeypatch):
    packed_df = materialize(
        cointegration.pack_closes(bars(spark, **STOCKS, EMPTY=[None])), "test"
    )
    expected = cointegration.run_cointegration_tests(packed_df, packed_df).toArrow()
    assert expected.num_rows == 11 * 10
    monkeypatch.setattr(cointegration, "MAX_COPIES_PER_TASK", 3)
    monkeypatch.setattr(cointegration, "MAX_TASKS", 5)
    assert_same_rows(
        cointegration.run_cointegration_tests(packed_df, packed_df, block_series=3),
        expected,
    )
    assert cointegration.run_cointegration_tests(
        packed_df, packed_df.limit(0)
    ).isEmpty()


def test_batched_chain_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(chain, "WAVE_GROWTH", 2)
    closes = (
        STOCKS
        | ROOTS
        | {f"exo:{name}": values for name, values in EXOGENOUS_SERIES.items()}
    )
    p_value = cache(
        lambda src, dst: brute_force.engle_granger(closes[src], closes[dst])[2]
    )
    exogenous_names = [f"exo:{name}" for name in EXOGENOUS_SERIES]
    expected = {
        (root, *link): layer
        for root in ROOTS
        for link, layer in brute_force.chain(
            root, list(STOCKS), exogenous_names, p_value, 2, None
        ).items()
    }
    assert ("DEEP", "G", "exo:metal") in expected and max(expected.values()) == 5

    roots_df = create_small_df(
        spark, [(name,) for name in [*ROOTS, "NO_BARS"]], "symbol string"
    )
    stocks_df, exogenous_df = (
        cointegration.pack_closes(bars(spark, **series))
        for series in (STOCKS | ROOTS, EXOGENOUS_SERIES)
    )
    catalog = chain.Catalog.build(stocks_df, exogenous_df, roots_df)
    config = chain.ChainConfig(partners=2, max_layers=None, first_wave=2, block_rows=20)
    links = collect_by_key(
        chain.build_chains(
            catalog, chain.run_first_layer_tests(catalog, config), config
        ),
        "root",
        "src",
        "dst",
    )
    assert {key: row.layer for key, row in links.items()} == expected


def test_chain_supports_custom_order_and_positional_alignment(spark):
    closes = {name: STOCKS[name] for name in "ACD"} | {"R": ROOTS["WIDE"]}
    disjoint_dates_df = bars(spark, **closes).withColumn(
        "trade_date", F.expr("trade_date + 400 * ascii(symbol)")
    )
    stocks_df = cointegration.pack_closes(disjoint_dates_df).withColumn(
        "ordinal", -F.ascii("name")
    )
    catalog = chain.Catalog.build(
        stocks_df, stocks_df.limit(0), create_small_df(spark, [("R",)], "symbol string")
    )
    config = chain.ChainConfig(partners=1, max_layers=2, align="tail")
    links_df = chain.build_chains(
        catalog, chain.run_first_layer_tests(catalog, config), config
    ).filter("layer = 2")
    assert set(collect_by_key(links_df, "src", "dst")) == {
        ("D", "C"),
        ("C", "A"),
        ("A", "D"),
    }


@pytest.mark.parametrize("block_edges", [1000, 4])
def test_connected_components_on_path_star_and_isolated_node(spark, block_edges):
    path = [f"p{i:02}" for i in np.random.default_rng(0).permutation(24)]
    edges = [("R", a, b) for a, b in zip(path, path[1:], strict=False)]
    edges += [("R", "z", leaf) for leaf in "abcdé"] + [
        ("R", "a", "z"),
        ("Q", "p05", "z"),
    ]
    nodes = {(root, node) for root, *endpoints in edges for node in endpoints} | {
        ("R", "lone")
    }
    components_df = graph.connected_components(
        create_small_df(spark, nodes, "root string, node string"),
        create_small_df(spark, edges, "root string, src string, dst string"),
        block_edges,
    )
    actual = collect_by_key(components_df, "root", "node")
    assert set(actual) == nodes
    for (root, node), row in actual.items():
        reachable = brute_force.shortest_path_lengths(
            node, [edge[1:] for edge in edges if edge[0] == root]
        )
        assert row[2:] == (min(reachable), len(reachable))

    query_pairs = [
        ("R", "a", "é"),
        ("R", "z", "p05"),
        ("Q", "z", "p05"),
        ("R", "a", "unknown"),
    ]
    flagged_df = graph.with_connected_flag(
        create_small_df(spark, query_pairs, "root string, src string, dst string"),
        components_df,
    )
    assert {row[:3] for row in flagged_df.collect() if row.connected} == {
        query_pairs[0],
        query_pairs[2],
    }


def test_adjacency_is_undirected_and_duplicate_links_keep_latest_layer(spark):
    links = [
        ("R", "R", "a", 1),
        ("R", "a", "b", 2),
        ("R", "b", "c", 3),
        ("R", "c", "a", 4),
        ("R", "b", "a", 3),
    ]
    links_df = create_small_df(
        spark, links, "root string, src string, dst string, layer int"
    )
    actual = collect_by_key(graph.build_adjacency(links_df), "node", "neighbour")
    assert len(actual) == 8
    assert (
        actual["c", "b"].hops,
        actual["a", "b"].layer,
        actual["a", "R"].degree,
        actual["R", "a"].hops,
    ) == (2, 3, 3, 0)
