"""Tests that model jobs materialize only the data their models require."""

import pytest
from pyspark.sql import DataFrame

from barloom.names import BAR_KEY, PANEL_COLUMNS
from barloom.operators.features import required_bar_columns
from barloom.operators.indicators import indicator_panel
from barloom.plans import JOBS, inputs
from barloom.settings import Settings
from tests.compare import assert_same_rows
from tests.market import bars, random_walk


class MaterializationIntercepted(Exception):
    """Raised to abort a job at its first call to `materialize_by_symbol`."""


@pytest.fixture
def first_stored(spark, two_stocks, monkeypatch):
    def intercept(df: DataFrame, *_) -> None:
        raise MaterializationIntercepted(df)

    def run_job(job: str) -> DataFrame:
        with pytest.raises(MaterializationIntercepted) as exc_info:
            JOBS[job](spark, two_stocks, Settings(targets=("A",)))
        return exc_info.value.args[0]

    monkeypatch.setattr(inputs, "materialize_by_symbol", intercept)
    return run_job


def test_pruning_to_required_bar_columns_preserves_indicators(spark):
    full_df = bars(spark, A=random_walk(0, 70))
    for required_columns in {
        tuple(required_bar_columns([name])) for name in PANEL_COLUMNS
    }:
        columns = [
            name
            for name in PANEL_COLUMNS
            if tuple(required_bar_columns([name])) == required_columns
        ]
        pruned_df = full_df.select(*BAR_KEY, *required_columns)
        assert_same_rows(
            indicator_panel(pruned_df, columns),
            indicator_panel(full_df, columns),
            tolerance=0,
        )
