"""Tests that jobs reuse saved intermediate tables until those tables are invalidated."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from barloom.names import MODEL_FEATURES
from barloom.plans.feature_tables import FeatureTables
from barloom.settings import Settings
from barloom.sources.store import Outputs, Table
from tests.compare import column
from tests.market import (
    FETCHED_AT,
    make_bar_rows,
    day,
    make_downloads,
    append_landing_file,
)

COLUMNS = ["close", *MODEL_FEATURES]


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the path of each table written after this fixture is set up."""
    paths, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, *args: paths.append(table.folder.path)
        or original_write(table, *args),
    )
    return paths


def test_tags_depend_only_on_bars_in_date_range_and_relevant_settings(spark, tmp_path):
    def get_tags(**overrides) -> tuple[str, str]:
        settings = replace(Settings(targets=("T",)), **overrides)
        tables = FeatureTables(
            Outputs(spark, str(tmp_path)), str(tmp_path), settings, "secondary"
        )
        return tables.unscaled_tag, tables.scaled_tag

    append_landing_file(
        tmp_path, "daily_bars", make_downloads(make_bar_rows("A", [1.0]))
    )
    baseline_tags = get_tags()
    append_landing_file(
        tmp_path, "daily_bars", make_downloads(make_bar_rows("A", [2.0], first=500))
    )
    assert get_tags(screen_size=3, ridge_alphas=(1.0,)) == baseline_tags
    assert [
        new == old
        for new, old in zip(
            get_tags(logged_features=("close",)), baseline_tags, strict=True
        )
    ] == [True, False]
    changed_tags = [
        get_tags(targets=("A",)),
        get_tags(rsi_rows=9),
        get_tags(end_date=day(0)),
        get_tags(replace_above=5.0),
    ]
    append_landing_file(
        tmp_path,
        "daily_bars",
        make_downloads(make_bar_rows("A", [1.5]), FETCHED_AT + timedelta(1)),
    )
    assert (
        len(
            {
                unscaled_tag
                for unscaled_tag, _ in [baseline_tags, *changed_tags, get_tags()]
            }
        )
        == 6
    )
