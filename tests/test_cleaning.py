"""Tests for gap filling, flooring, outlier handling and scaling on small handwritten inputs."""

import math

import pytest

from barloom.operators import cleaning, scaling
from barloom.plans.cleaning import clean_csv_panel
from barloom.plans.feature_tables import clean_as_target
from barloom.settings import Settings
from tests.compare import column, collect_by_key
from tests.market import bars

SERIES_WITH_GAPS = {"A": [None, 1, None, None, 4, None], "B": [None, None], "C": [7]}


def test_fill_gaps_forward_fills_then_backfills_per_symbol(spark):
    assert column(
        cleaning.fill_gaps(bars(spark, **SERIES_WITH_GAPS), ["close"]), "close"
    ) == [1, 1, 1, 1, 4, 4, None, None, 7]


def test_interpolation_uses_row_position_and_fills_ends_with_nearest_value(spark):
    filled_df = cleaning.interpolate_gaps(bars(spark, **SERIES_WITH_GAPS), ["close"])
    assert column(filled_df, "close") == [1, 1, 2, 3, 4, 4, None, None, 7]


@pytest.mark.parametrize("width", [1, 152])
@pytest.mark.parametrize(
    ("repair", "expected"),
    [
        (cleaning.fill_gaps, [1, 1, 1, 1, 1, 5, 5]),
        (cleaning.interpolate_gaps, [1, 1, 2, 3, 4, 5, 5]),
    ],
)
def test_non_finite_values_are_treated_as_gaps_for_any_column_count(
    spark, width, repair, expected
):
    column_names = [f"x{i}" for i in range(width)]
    df = bars(spark, A=[math.inf, 1, math.nan, None, -math.inf, 5, math.nan])
    filled_df = repair(
        df.selectExpr("*", *(f"close AS {name}" for name in column_names)), column_names
    )
    assert filled_df.toArrow().sort_by("trade_date").select(
        column_names
    ).to_pydict() == dict.fromkeys(column_names, expected)


def test_floor_and_log_transform(spark):
    df = bars(spark, A=[-2, -1, 0, 1, None])
    assert column(cleaning.floor_nonpositive(df, ["close"]), "close") == [
        1e-10,
        1e-10,
        1e-10,
        1,
        None,
    ]
    assert column(scaling.log_transform(df, ["close"]), "close") == pytest.approx(
        [None, None, 0, math.log(2), None]
    )


@pytest.mark.parametrize(("floor", "lowest"), [(True, 1e-10), (False, -0.5)])
def test_target_feature_flooring_can_be_disabled(spark, floor, lowest):
    cleaned_df = clean_as_target(
        bars(spark, A=[-0.5, 2e10, 3]), ["close"], Settings(floor_features=floor)
    )
    assert column(cleaned_df, "close") == [lowest, lowest, 3]


def test_large_values_are_nullified_and_counted(spark):
    df = bars(spark, A=[10, 11, -1e30, math.inf, -math.inf, math.nan, None])
    nullified_df = cleaning.nullify_large_values(df, ["close"], 10, count_as="n")
    assert column(nullified_df, "close") == [10, None, -1e30, None, None, None, None]
    assert column(nullified_df, "n") == [0, 1, 0, 1, 1, 0, 0]


def test_constant_column_scales_to_zero_and_has_no_outliers(spark):
    df = bars(spark, A=[0.1] * 30 + [None])
    assert column(scaling.standardize(df, ["close"]), "close") == [0] * 30 + [None]
    assert scaling.remove_outliers(df, ["close"]).count() == 31


def test_fitted_scaler_applies_to_unseen_rows(spark):
    unseen_df = bars(spark, A=[5])
    for training_closes, expected in (
        ([1, 3], 3),
        ([2, 2], 3),
        ([None], None),
        ([], None),
    ):
        scaler = scaling.fit_scaler(bars(spark, A=training_closes), ["close"])
        assert column(scaling.apply_scaler(unseen_df, ["close"], scaler), "close") == [
            expected
        ]


def test_outlier_removal_is_single_pass_and_keeps_nulls(spark):
    df = bars(spark, A=[0] * 20 + [10, None], B=[1000])
    assert column(scaling.remove_outliers(df, ["close"]), "close") == [0] * 20 + [
        10,
        None,
    ]
    counts = collect_by_key(scaling.count_outliers(df, ["close"]), "column_name")[
        "close"
    ]
    assert (counts.n_values, counts.n_outliers, counts.n_symbols) == (22, 1, 1)


def test_cleans_csv_directory_with_arbitrary_columns(spark, tmp_path):
    # Synthetic files with duplicate, denylisted, unnamed and non-numeric columns.
    (tmp_path / "A.csv").write_text(
        "Date, Close_core ,CLOSE,Adj Close,Note,Secret,,Lot\n"
        "2024-01-02,1,99,n/a,fine,5,5,0.1\n2024-01-03,1,99,2.5,fine,5,5,0.1\n2024-01-04,9,99,,odd,5,5,0.1\ncut,off"
    )
    (tmp_path / "B.csv").write_text("close,date\n1,2024-01-02\n1.5d,2024-01-03\n")
    settings = Settings(
        csv_folder=str(tmp_path), csv_denied=("Secret",), outlier_deviations=1.5
    )
    actual = collect_by_key(
        clean_csv_panel(spark, "no tables", settings),
        "symbol",
        "line_no",
        "column_name",
    )
    expected_by_line = {
        ("A", 2): (1, None, 0.1),
        ("A", 3): (1, 2.5, 0.1),
        ("B", 2): (1, None, None),
        ("B", 3): (None,) * 3,
    }
    assert {key: row.value for key, row in actual.items()} == {
        (*line_key, name): value
        for line_key, values in expected_by_line.items()
        for name, value in zip(("close", "adj close", "lot"), values, strict=True)
    }
