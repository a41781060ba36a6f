"""Tests for column selection and panel construction."""

import pytest

from barloom.errors import NoDataError, SchemaError
from barloom.operators import columns, universe
from barloom.operators.bars import filter_date_range, union_with_label
from tests.compare import column
from tests.market import bars, day


def test_select_and_drop_features(spark):
    df = bars(spark, A=[1])
    assert columns.select_features(
        df, ["low", "absent", "open"], skip_absent=True
    ).columns == ["low", "open"]
    with pytest.raises(SchemaError, match="absent"):
        columns.select_features(df, ["low", "absent"])
    selected_df = columns.select_numeric(
        columns.drop_features(df, ["open", "high", "absent"]), keep=["symbol"]
    )
    assert selected_df.columns == ["symbol", "low", "close", "volume"]


def test_drops_rows_with_missing_values(spark):
    assert column(
        columns.drop_missing(bars(spark, A=[1, None, 3]), ["close", "volume"]), "close"
    ) == [1, 3]


def test_union_labels_each_input_with_its_symbol(spark):
    history_df = bars(spark, X=[1, 2, 3]).drop("symbol")
    panel_df = union_with_label(
        {"A": history_df, "B": history_df.drop("volume"), "C": history_df}
    )
    assert column(
        filter_date_range(
            universe.filter_symbols(panel_df, ["A", "B"]), day(1), day(2)
        ),
        "volume",
    ) == [200, None]
    with pytest.raises(NoDataError):
        union_with_label({})


def test_schema_error_names_missing_column(spark):
    with pytest.raises(SchemaError, match="ticker"):
        universe.extract_member_symbols(spark.range(1))
    with pytest.raises(SchemaError, match="atr_lag_3"):
        universe.score_symbols(bars(spark, A=[1]), ["close", "atr_lag_3"])
