"""Tests for high-ratio, lossless compression of large tables."""

from pathlib import Path

from pyspark.sql import functions as F

from barloom.names import FEATURE_COLUMNS, lag_columns
from barloom.operators.features import group_redundant_features
from barloom.sources.store import Table


def assert_smaller_than_baseline_copy(table: Table, baseline_dir: Path) -> None:
    (location,) = table.locations()
    largest_file = max(
        Path(location).glob("*.parquet"), key=lambda path: path.stat().st_size
    )
    Table(table.spark, str(baseline_dir)).replace(
        table.spark.read.parquet(str(largest_file)).coalesce(1)
    )
    (baseline_file,) = baseline_dir.rglob("*.parquet")
    assert largest_file.stat().st_size < 0.99 * baseline_file.stat().st_size


def test_dense_write_compresses_long_range_repeats_losslessly(spark, tmp_path):
    df = spark.range(0, 120_000, 1, 1).select(
        F.expr("log1p(pmod(xxhash64(id), 20000) / 100) AS log_price")
    )
    default_table, dense_table = (
        Table(spark, str(tmp_path / name)) for name in ("quick", "dense")
    )
    assert (
        dense_table.replace(df, dense=True).toArrow()
        == default_table.replace(df).toArrow()
    )
    assert dense_table.folder.size() < 0.7 * default_table.folder.size()


def test_bollinger_middle_band_is_grouped_with_sma():
    group_by_feature = {
        name: group
        for group, names in group_redundant_features(FEATURE_COLUMNS).items()
        for name in names
    }
    sma_groups, band_groups = (
        [group_by_feature[name] for name in (base, *lag_columns(base))]
        for base in ("sma", "bb_middle")
    )
    assert sma_groups == band_groups and len(set(sma_groups)) == 3
