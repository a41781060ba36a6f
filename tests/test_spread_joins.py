"""Tests that close prices for linked pairs are never broadcast."""

from barloom.plans.cointegration import chain_pair_spreads
from barloom.settings import Settings
from tests.plans import get_operator_columns


def test_links_are_joined_to_close_prices_without_broadcast(spark, market):
    assert not get_operator_columns(
        chain_pair_spreads(spark, market.data_dir, Settings(chain_layers=1)),
        "BroadcastExchange",
    )
