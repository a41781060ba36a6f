"""Tests that bar deduplication and downstream steps share a single shuffle by symbol."""

import pytest

from barloom.operators.bars import get_current_bars, repartition_by_symbol
from barloom.operators.indicators import indicator_panel
from barloom.plans import inputs
from barloom.sources.landing import read_table
from tests.plans import get_operator_columns


@pytest.mark.parametrize(("hot_rows", "n_dealt"), [(1000, 360), (100, 180)])
def test_repartition_deduplicates_only_hot_symbols_and_preserves_current_bars(
    spark, two_stocks, hot_rows, n_dealt
):
    original_df = read_table(spark, two_stocks, "daily_bars")
    refetched_df = (
        original_df.filter("symbol = 'A'")
        .drop("volume")
        .withColumnRenamed("fetched_at", "earlier")
    )
    refetched_df = refetched_df.selectExpr(
        "*", "earlier + INTERVAL 1 HOUR AS fetched_at", "bigint(NULL) AS volume"
    ).drop("earlier")
    downloads_df = original_df.unionByName(refetched_df).unionByName(refetched_df)
    repartitioned_df = repartition_by_symbol(downloads_df, 3, hot_rows)
    assert repartitioned_df.count() == n_dealt
    assert sorted(get_current_bars(repartitioned_df).collect()) == sorted(
        get_current_bars(downloads_df).collect()
    )


def test_panel_from_bars_partitioned_by_symbol_uses_one_shuffle(spark, two_stocks):
    assert (
        len(
            get_operator_columns(
                indicator_panel(inputs.read_bars_by_symbol(spark, two_stocks))
            )
        )
        == 1
    )
