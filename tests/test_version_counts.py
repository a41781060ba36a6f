"""Tests that downloads are deduplicated and their versions counted in a single shuffle."""

from barloom.operators.bars import get_latest_downloads
from tests.plans import get_operator_columns


def test_counts_distinct_versions_and_keeps_entire_latest_row(spark):
    rows = [
        ("A", 1, 5.0, 1),
        ("A", 1, None, 2),
        ("A", 1, None, 2),
        ("A", 1, 9.0, None),
        ("A", 2, 7.0, 1),
    ]
    downloads_df = spark.createDataFrame(
        rows, "symbol string, trade_date int, close_price double, fetched_at int"
    )
    latest_df = get_latest_downloads(downloads_df, count_versions=True)
    assert len(get_operator_columns(latest_df)) == 1
    assert sorted(latest_df.collect()) == [("A", 1, None, 2, 2), ("A", 2, 7.0, 1, 1)]
