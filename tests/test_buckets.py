"""Tests for scratch tables bucketed by symbol."""

from barloom.operators.indicators import indicator_panel
from barloom.sources.buckets import materialize_by_symbol
from tests.market import bars
from tests.plans import get_operator_columns


def test_bucketing_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    bars_df = bars(spark, A=[1, None, 2], B=[3], C=[4, 5])
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_by_symbol(bars_df, "bars", 5)
    assert sorted(bucketed_df.collect()) == sorted(bars_df.collect())
    assert get_operator_columns(indicator_panel(bars_df)) and not get_operator_columns(
        indicator_panel(bucketed_df)
    )
    assert spark.catalog.listTables() == tables_before
