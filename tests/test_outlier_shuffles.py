"""Tests that outlier removal builds its input panel with a single shuffle."""

from barloom.plans import cleaning
from tests.plans import get_operator_columns


def test_remove_outliers_shuffles_downloads_once_and_never_shuffles_panel(
    spark, two_stocks, writes
):
    filtered_df = cleaning.remove_outliers(spark, two_stocks)
    assert [len(get_operator_columns(df)) for df in (*writes, filtered_df)] == [1, 0]
    assert 0 < filtered_df.count() <= 180
