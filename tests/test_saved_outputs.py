"""Tests for the tables and reports that jobs write, and for job failures on empty input."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pandas.testing import assert_frame_equal
from barloom.names import FEATURE_COLUMNS
from tests.compare import assert_same_rows


def read_csv_header(market, job: str, table: str) -> list[str]:
    (location,) = market.outputs(job).table(table).locations()
    return next(Path(location).glob("*.csv")).read_text().split("\n")[0].split(",")


@pytest.mark.parametrize("role", ["target", "secondary"])
def test_all_features_are_saved_scaled_and_reported(market, role):
    job = f"{role}_features"
    key_columns = ["symbol", "trade_date"]
    unscaled = market.saved(job, f"{role}_unscaled").set_index(key_columns).sort_index()
    scaled = market.saved(job, f"{role}_scaled").set_index(key_columns).sort_index()
    assert tuple(unscaled.columns) == tuple(scaled.columns) == FEATURE_COLUMNS
    log_values = np.log1p(unscaled.where(unscaled > -0.999999))
    assert_allclose(
        scaled, (log_values - log_values.mean()) / log_values.std(ddof=0), atol=1e-9
    )

    expected_counts = (
        (unscaled - unscaled.mean()).abs() > 3 * unscaled.std(ddof=0)
    ).sum()
    reported_counts = market.saved(job, f"reports/{role}_outliers").set_index(
        "column_name"
    )["n_outliers"]
    assert reported_counts.to_dict() == expected_counts.to_dict()
    assert list(market.saved(job, f"reports/{role}_extremes").iloc[0]) == [
        unscaled.min().min(),
        unscaled.max().max(),
    ]


@pytest.mark.parametrize(
    ("job", "table", "same_as"),
    [
        ("eda_report", "eda_correlations", "indicator_correlations"),
        ("eda_report", "eda_return_histogram", "return_histogram"),
        ("eda_report", "eda_return_density", "return_density"),
        ("linear_trend", "trend_lines", "trend_line"),
        ("replace_large_values", "reports/large_bar_values", "large_bar_values"),
    ],
)
def test_saved_tables_match_standalone_job_results(market, job, table, same_as):
    assert_same_rows(market.outputs(job).table(table).read(), market.result(same_as))


def assert_table_matches(saved, expected, key_columns: list[str]) -> None:
    """Assert that `saved` equals the non-empty `expected` on the expected columns, ignoring row order."""
    actual, expected = (
        pdf.sort_values(key_columns, ignore_index=True)
        for pdf in (saved[expected.columns], expected)
    )
    assert len(expected) > 0
    assert_frame_equal(actual, expected, check_dtype=False, atol=1e-9)


def test_exhaustive_chain_saved_links_match_reported_counts(market):
    links = market.saved("stock_chain_exhaustive", "exhaustive_chain_links")
    link_counts = links.groupby(["root", "layer"], as_index=False).agg(
        n_links=("dst", "size"),
        n_series_links=("to_series", "sum"),
        n_sources=("src", "nunique"),
    )
    assert_table_matches(
        market.frame("stock_chain_exhaustive"), link_counts, ["root", "layer"]
    )
    assert_table_matches(
        links.query("layer == 1"),
        market.frame("stock_chain").query("layer == 1"),
        ["root", "dst"],
    )
