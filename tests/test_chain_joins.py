"""Tests that chain joins never broadcast the links or matches."""

from barloom.operators import chain
from barloom.operators.cointegration import pack_closes
from barloom.sources.scratch import create_small_df
from tests.market import bars, random_walk
from tests.plans import get_operator_columns


def test_building_layer_broadcasts_only_stocks_to_test(spark, writes):
    stocks_df = pack_closes(
        bars(
            spark,
            **{symbol: random_walk(seed, 60) for seed, symbol in enumerate("RABC")}
        )
    )
    catalog = chain.Catalog.build(
        stocks_df, stocks_df.limit(0), create_small_df(spark, [("R",)], "symbol string")
    )
    config = chain.ChainConfig(
        partners=1, max_layers=2, root_significance=2, significance=2
    )
    writes.clear()
    links_df = chain.build_chains(
        catalog, chain.run_first_layer_tests(catalog, config), config
    )
    assert [
        columns
        for df in writes
        for columns in get_operator_columns(df, "BroadcastExchange")
    ] == [{"name"}]
    assert sorted(links_df.filter("layer = 2").select("src", "dst").collect()) == [
        ("A", "B"),
        ("B", "C"),
        ("C", "A"),
    ]


def test_labelling_links_uses_no_broadcast_join(spark):
    stocks_df = pack_closes(bars(spark, R=[1], A=[2], B=[3]))
    catalog = chain.Catalog.build(
        stocks_df, stocks_df.limit(0), create_small_df(spark, [("R",)], "symbol string")
    )
    labelled_df = catalog.labelled(
        create_small_df(spark, [(3, 1), (1, 2)], "src bigint, dst bigint"), "src", "dst"
    )
    assert not get_operator_columns(labelled_df, "BroadcastExchange")
    assert sorted(labelled_df.collect()) == [("A", "B"), ("R", "A")]
