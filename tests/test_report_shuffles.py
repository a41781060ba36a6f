"""Tests that the EDA report shuffles bars only when materializing them."""

from barloom.plans import exploration
from tests.plans import get_operator_columns


def test_chart_queries_do_not_shuffle_daily_rows(spark, two_stocks, writes):
    summary_df = exploration.eda_report(spark, two_stocks)
    assert len(writes) == 5
    for df in (*writes, summary_df):
        assert not any(
            columns & {"trade_date", "values", "daily_return"}
            for columns in get_operator_columns(df)
        )
