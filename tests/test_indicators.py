"""Tests for indicators and features, using series small enough to verify by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.errors import SchemaError
from barloom.functions import indicators as formulas
from barloom.functions.timeline import SeriesSpec
from barloom.names import BAR_KEY
from barloom.operators.bars import latest_versions
from barloom.operators.features import required_panel_columns
from barloom.operators.incremental import compute_panel_changes
from barloom.operators.indicators import (
    indicator_panel,
    with_exponential_averages,
    with_formulas,
)
from barloom.sources.scratch import materialize, create_small_df
from tests.compare import assert_same_rows, column
from tests.market import BAR_SCHEMA, FETCHED_AT, bars, day, random_walk


def test_indicators_match_hand_computed_values(spark):
    ema_df = with_exponential_averages(bars(spark, A=[10, 11, 11, 9, 12, 13]), span=3)
    window_formulas = [
        formulas.sma(3),
        formulas.rsi(3),
        formulas.average_true_range(3),
        formulas.stochastic(3),
    ]
    result_df = with_formulas(
        ema_df, *window_formulas, formulas.on_balance_volume(), formulas.lags(["close"])
    )
    actual = result_df.toArrow().sort_by("trade_date").to_pydict()
    expected = {
        "sma": [None, None, 10.666667, 10.333333, 10.666667, 11.333333],
        "ema": [10, 10.5, 10.75, 9.875, 10.9375, 11.96875],
        "rsi": [None, None, 100, 33.333333, 60, 66.666667],
        "true_range": [2, 2, 2, 3, 4, 2],
        "stoch_k": [None, None, 66.666667, 25, 80, 83.333333],
        "obv": [0, 200, 200, -200, 300, 900],
        "close_lag_avg": [None, 10, 10.5, 10.666667, 10.333333, 10.666667],
        "close_lag_std": [None, None, 0.707107, 0.577350, 1.154701, 1.527525],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name
    assert not [name for name in actual if name.startswith("_")]


def test_adx_cci_and_bollinger_bands_match_hand_computed_values_with_gap(spark):
    """Use two-row windows. +DM is 2, 0, 3 and -DM is 0, 2, 0 before the gap; they are 0, 4 and 1, 1 after it."""
    prices = [
        (11, 9, 10),
        (13, 11, 12),
        (12, 9, 9),
        (15, 12, 15),
        (None,) * 3,
        (10, 8, 9),
        (9, 7, 8),
        (13, 6, 14),
    ]
    bars_df = create_small_df(
        spark, [("A", day(i), 1, *hlc, 1) for i, hlc in enumerate(prices)], BAR_SCHEMA
    )
    result_df = with_formulas(
        bars_df, formulas.adx(2), formulas.cci(2), formulas.bollinger_bands(2)
    )
    actual = result_df.toArrow().sort_by("trade_date").to_pydict()
    expected = {
        "dx": [None, 100, 0, 20, None, None, 100, 100 * 2 / 6],
        "adx": [None, None, 50, 10, None, None, None, 200 / 3],
        # Typical prices are 10, 12, 10, 14 and 9, 8, 11; deviations from the rolling mean are 1, -1, 2 and -0.5, 1.5.
        "cci": [
            None,
            None,
            -1 / 0.015,
            2 / (0.015 * 1.5),
            None,
            None,
            None,
            1.5 / 0.015,
        ],
        "bb_upper": [
            None,
            11 + 8**0.5,
            10.5 + 18**0.5,
            12 + 72**0.5,
            None,
            None,
            8.5 + 2**0.5,
            11 + 72**0.5,
        ],
        "bb_lower": [
            None,
            11 - 8**0.5,
            10.5 - 18**0.5,
            12 - 72**0.5,
            None,
            None,
            8.5 - 2**0.5,
            11 - 72**0.5,
        ],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values), name


def test_macd_matches_hand_computed_values_with_gap(spark):
    """Spans 1 and 4 give smoothing factors 1 and 0.4; after the gap, the previous slow EMA has weight 0.6 * 0.6."""
    macd_df = with_exponential_averages(
        bars(spark, A=[10, 20, None, 33]), macd_spans=(1, 4, 3)
    )
    assert column(macd_df, "macd") == pytest.approx(
        [0, 20 - 14, 6, 33 - (0.36 * 14 + 0.4 * 33) / 0.76]
    )
    assert column(macd_df, "macd_signal") == pytest.approx([0, 3, 4.5, 6.75])
    assert column(macd_df, "macd_hist") == pytest.approx([0, 3, 1.5, 2.25])


def test_default_windows_match_pandas_on_series_with_gaps(spark):
    rng = np.random.default_rng(5)
    close = pd.Series(random_walk(5, 260))
    high = close + rng.random(260)
    low = close - rng.random(260)
    close[[70, 71, 150]], high[[71, 110]], low[[71, 190]] = np.nan, np.nan, np.nan
    plus_dm = high.diff().clip(lower=0).fillna(0)
    minus_dm = (-low.diff()).clip(lower=0).fillna(0)
    true_range = pd.concat(
        [high - low, abs(high - close.shift()), abs(low - close.shift())], axis=1
    ).max(axis=1)
    plus_di, minus_di = (
        100 * dm.rolling(14).sum() / true_range.rolling(14).sum()
        for dm in (plus_dm, minus_dm)
    )
    deviation = (typical_price := (high + low + close) / 3) - typical_price.rolling(
        20
    ).mean()
    macd = (
        close.ewm(span=12, adjust=False).mean()
        - close.ewm(span=26, adjust=False).mean()
    )
    expected = {
        "adx": (100 * abs(plus_di - minus_di) / (plus_di + minus_di))
        .rolling(14)
        .mean(),
        "cci": deviation / (0.015 * abs(deviation).rolling(20).mean()),
        "macd_hist": macd - macd.ewm(span=9, adjust=False).mean(),
        "bb_lower": close.rolling(50).mean() - 2 * close.rolling(50).std(),
    }
    prices = pd.concat([high, low, close], axis=1).replace(np.nan, None).to_numpy()
    bars_df = create_small_df(
        spark, [("A", day(i), 1, *hlc, 1) for i, hlc in enumerate(prices)], BAR_SCHEMA
    )
    actual = indicator_panel(bars_df).toArrow().sort_by("trade_date").to_pandas()
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-8, err_msg=name)


def test_ema_gives_more_weight_to_value_after_gap(spark):
    ema_df = with_exponential_averages(bars(spark, A=[None, 1, None, 3]), span=9)
    assert column(ema_df, "ema") == pytest.approx(
        [None, 1, 1, (0.64 * 1 + 0.2 * 3) / 0.84]
    )


@pytest.fixture(scope="module")
def panel(spark):
    return (
        indicator_panel(bars(spark, A=random_walk(0, 90), FLAT=[7.1] * 60))
        .toArrow()
        .sort_by("trade_date")
    )


def test_warm_up_lengths(panel):
    null_counts = panel.to_pandas().query("symbol == 'A'").isna().sum()
    expected = {
        "ema": 0,
        "macd": 0,
        "obv": 0,
        "rsi": 13,
        "atr": 13,
        "stoch_k": 13,
        "stoch_d": 15,
        "adx": 26,
        "cci": 38,
    }
    assert null_counts[list(expected)].to_dict() == expected
    assert list(null_counts[["sma", "bb_upper", "momentum_50"]]) == [49, 49, 50]


def test_ratio_indicators_are_null_for_constant_prices(panel):
    last_row = panel.to_pandas().query("symbol == 'FLAT'").iloc[-1]
    assert last_row[["rsi", "adx", "cci"]].isna().all()
    assert list(last_row[["macd", "macd_hist", "obv"]]) == [0, 0, 0]
    assert last_row["bb_upper"] == last_row["bb_lower"] == pytest.approx(7.1)


def test_panel_is_independent_of_future_bars_other_symbols_and_partitioning(
    spark, panel
):
    subset_df = indicator_panel(bars(spark, A=random_walk(0, 90)[:70]).repartition(5))
    mask = [
        row["symbol"] == "A" and row["trade_date"] < day(70)
        for row in panel.to_pylist()
    ]
    assert_same_rows(subset_df, panel.filter(mask), tolerance=0)


def test_incremental_panel_matches_full_rebuild_at_any_cutoff(spark):
    """All symbols share one history with a gap longer than any window, but each has a different load cutoff."""
    closes = [None, None, *random_walk(0, 70), *[None] * 65, *random_walk(1, 60)]
    bars_df = bars(
        spark, **{str(cutoff): closes for cutoff in range(0, 200, 2)}
    ).withColumns(
        {
            "volume": F.when(F.col("volume") % 300 > 0, F.col("volume")),
            "fetched_at": F.lit(FETCHED_AT),
        }
    )
    days_since_cutoff = F.datediff("trade_date", F.lit(day(0))) - F.col("symbol").cast(
        "int"
    )
    saved_df = None
    for part_no, batch_filter in enumerate(
        (days_since_cutoff < 0, days_since_cutoff.between(0, 4), days_since_cutoff > 2)
    ):
        changes_df = compute_panel_changes(
            saved_df, bars_df.where(batch_filter)
        ).withColumn("part_no", F.lit(part_no))
        saved_df = materialize(
            changes_df if saved_df is None else saved_df.union(changes_df), "test"
        )
    rebuilt_df = indicator_panel(bars_df)
    assert_same_rows(
        latest_versions(saved_df, BAR_KEY, "part_no").select(rebuilt_df.columns),
        rebuilt_df,
        tolerance=0,
    )


def test_series_spec_supports_custom_keys_and_time_column(spark):
    rows = [("x", 1, 2, 5.0), ("x", 1, 1, 2.0), ("x", 2, 3, 9.0)]
    df = create_small_df(
        spark, rows, "venue string, `lot no` int, step int, close double"
    )
    momentum_df = with_formulas(
        df, formulas.momentum([1], by=SeriesSpec(("venue", "lot no"), "step"))
    )
    assert column(momentum_df, "momentum_1", ["step"]) == [None, 3.0, None]


def test_returns_forward_fill_gaps_and_are_null_on_division_by_zero(spark):
    returns_df = with_formulas(
        bars(spark, A=[None, 2, None, 3, 0, 1]), formulas.returns()
    )
    assert column(returns_df, "daily_return") == [None, None, 0.0, 0.5, -1.0, None]


def test_rsi_zones_ignore_floating_point_noise(spark):
    rsi_df = create_small_df(
        spark,
        enumerate([70 + 1e-12, 70.00001, 30 - 1e-12, 29.9, None]),
        "number int, rsi double",
    )
    zones = column(
        rsi_df.select("number", formulas.rsi_zone().alias("zone")), "zone", ["number"]
    )
    assert zones == ["neutral", "overbought", "neutral", "oversold", None]


def test_required_panel_columns_resolves_feature_dependencies():
    assert required_panel_columns(["macd_hist_lag_3", "ratio_close_ema", "obv"]) == [
        "close",
        "ema",
        "macd_hist",
        "obv",
    ]
    with pytest.raises(SchemaError, match="close_lag_4"):
        required_panel_columns(["close_lag_4"])


def test_symbol_filter_after_window_preserves_values(spark):
    momentum_df = with_formulas(bars(spark, A=[1, 2], B=[5, 9]), formulas.momentum([1]))
    assert column(momentum_df.where(F.col("symbol") == "B"), "momentum_1") == [
        None,
        4.0,
    ]
