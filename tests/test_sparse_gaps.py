"""Tests that sparse interpolation, which processes only rows around gaps, matches full interpolation."""

import random
from datetime import date, timedelta

from barloom.operators.cleaning import interpolate_gaps


def test_sparse_interpolation_matches_full_interpolation(spark):
    rng = random.Random(0)
    missing_values = [None, float("nan"), float("inf")]

    def make_row(symbol: str, day: int, missing_rate: float) -> tuple:
        x = rng.choice(missing_values) if rng.random() < missing_rate else rng.random()
        return (
            symbol,
            date(2020, 1, 1) + timedelta(day),
            x,
            None if rng.random() < missing_rate / 2 else rng.randrange(99),
        )

    rows = [
        make_row(str(missing_rate), day, missing_rate)
        for missing_rate in (0, 0.05, 0.3, 0.9, 1)
        for day in range(60)
    ]
    df = spark.createDataFrame(
        rows, "symbol string, trade_date date, x double, n bigint"
    )
    full_df, sparse_df = (
        interpolate_gaps(df, ["x", "n"], sparse=sparse) for sparse in (False, True)
    )
    assert sparse_df.dtypes == full_df.dtypes
    assert sorted(sparse_df.collect()) == sorted(full_df.collect())
