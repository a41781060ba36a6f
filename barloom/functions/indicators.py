"""Technical indicators as window expressions over the columns high, low, close and volume.

A formula is a list of steps. Each step maps new column names to Spark SQL expressions and may reference
earlier steps; names that start with an underscore are intermediate columns.
``operators.indicators.with_formulas`` applies any number of formulas together.

RSI, ATR and ADX use simple moving averages rather than Wilder's smoothing, and CCI measures each deviation
from its own row's rolling mean. Exponential moving averages are recursive and cannot be expressed with a
window frame, so they have a separate operator.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.sql import double, quoted
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.names import MOMENTUM_STEPS

Formula = list[dict[str, str]]

# Lambert's constant, and the mean deviation below which prices are treated as flat.
CCI_CONSTANT = 0.015
CCI_FLAT_TOLERANCE = 1e-9

RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30

# Tolerance that prevents floating-point error from being reported as a Bollinger Band breach.
BREACH_TOLERANCE = 1e-6


def sma(rows: int = 50, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``sma``, the simple moving average of the close."""
    return [{"sma": by.rolling_mean("close", rows)}]


def bollinger_bands(
    rows: int = 50, num_std: float = 2.0, by: SeriesSpec = BY_SYMBOL
) -> Formula:
    """Compute ``bb_middle`` (SMA), and ``bb_upper`` and ``bb_lower`` at ``num_std`` sample standard deviations."""
    margin = f"{double(num_std)} * stddev(close) {by.last(rows)}"
    return [
        {"bb_middle": by.rolling_mean("close", rows), "_margin": margin},
        {"bb_upper": "bb_middle + _margin", "bb_lower": "bb_middle - _margin"},
    ]


def rsi(rows: int = 14, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``rsi``, gains as a percentage of total absolute change in the window; null if prices are flat."""
    change = f"coalesce(close - {by.lag('close')}, 0D)"
    gains, total_change = (
        by.rolling("sum", expr, rows)
        for expr in (f"greatest({change}, 0D)", f"abs({change})")
    )
    return [{"rsi": f"100 * try_divide({gains}, {total_change})"}]


def _true_range(by: SeriesSpec) -> str:
    return f"greatest(high - low, abs(high - {by.lag('close')}), abs(low - {by.lag('close')}))"


def average_true_range(rows: int = 14, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``true_range``, the high-low range extended to the previous close, and its rolling mean ``atr``."""
    return [
        {"true_range": _true_range(by)},
        {"atr": by.rolling_mean("true_range", rows)},
    ]


def adx(rows: int = 14, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``dx``, the directional movement index from 0 to 100, and its rolling mean ``adx``."""
    up = f"greatest(high - {by.lag('high')}, 0D)"
    down = f"greatest({by.lag('low')} - low, 0D)"
    imbalance = f"try_divide(abs(sum({up} - {down}) {by.last(rows)}), sum({up} + {down}) {by.last(rows)})"
    return [
        {
            "dx": f"if({by.rolling('sum', _true_range(by), rows)} != 0, 100 * {imbalance}, NULL)"
        },
        {"adx": by.rolling_mean("dx", rows)},
    ]


def cci(rows: int = 20, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``typical_price`` and ``cci``, its deviation from its SMA scaled by the mean absolute deviation."""
    typical_price = "(high + low + close) / 3"
    return [
        {
            "typical_price": typical_price,
            "_distance": f"{typical_price} - {by.rolling_mean(typical_price, rows)}",
        },
        {"_usual": by.rolling_mean("abs(_distance)", rows)},
        {
            "cci": f"if(_usual >= {double(CCI_FLAT_TOLERANCE)}, try_divide(_distance, {double(CCI_CONSTANT)} * _usual), NULL)"
        },
    ]


def stochastic(
    rows: int = 14, smoothing: int = 3, by: SeriesSpec = BY_SYMBOL
) -> Formula:
    """Compute the stochastic oscillator ``stoch_k`` and its rolling mean ``stoch_d``. Neither is clipped."""
    return [
        {
            "_lowest": "-" + by.rolling("max", "-low", rows),
            "_highest": by.rolling("max", "high", rows),
        },
        {"stoch_k": "try_divide(100 * (close - _lowest), _highest - _lowest)"},
        {"stoch_d": by.rolling_mean("stoch_k", smoothing)},
    ]


def momentum(
    periods: Sequence[int] = MOMENTUM_STEPS, by: SeriesSpec = BY_SYMBOL
) -> Formula:
    """Compute ``momentum_<k>``, the change in the close over k rows, for each period k."""
    return [
        {
            f"momentum_{period}": f"close - {by.lag('close', period)}"
            for period in periods
        }
    ]


def on_balance_volume(by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``direction``, the sign of the change in the close, and ``obv``, the cumulative signed volume."""
    return [
        {"direction": f"coalesce(int(signum(close - {by.lag('close')})), 0)"},
        {"obv": f"if(volume IS NOT NULL, sum(direction * volume) {by.so_far}, NULL)"},
    ]


def rolling_stats(
    windows: Sequence[int] = (7, 30, 50),
    column: str = "close",
    by: SeriesSpec = BY_SYMBOL,
) -> Formula:
    """Compute ``mean_<n>`` and the sample standard deviation ``std_<n>`` of a column for each window size."""
    step = {}
    for rows in windows:
        step[f"mean_{rows}"] = by.rolling_mean(quoted(column), rows)
        step[f"std_{rows}"] = by.rolling("stddev", quoted(column), rows)
    return [step]


def returns(column: str = "close", by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``daily_return``, its percentage form ``rate_of_change``, and the first ``difference``.

    Returns use forward-filled values, so a null row has a return of 0 and the next value's return spans the gap.
    """
    identifier = quoted(column)
    return [
        {
            "_carried": f"last({identifier}, true) {by.so_far}",
            "difference": f"{identifier} - {by.lag(identifier)}",
        },
        {"daily_return": f"try_divide(_carried, {by.lag('_carried')}) - 1"},
        {"rate_of_change": "100 * daily_return"},
    ]


def lags(columns: Sequence[str], count: int = 3, by: SeriesSpec = BY_SYMBOL) -> Formula:
    """Compute ``<c>_lag_1`` to ``<c>_lag_<count>``, plus ``<c>_lag_avg`` and ``<c>_lag_std`` of the non-null lags."""
    window = by.over(f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING")
    step = {}
    for column in columns:
        value = quoted(column)
        step |= {
            f"{column}_lag_{offset}": f"double({by.lag(value, offset)})"
            for offset in range(1, count + 1)
        }
        step |= {
            f"{column}_lag_avg": f"avg({value}) {window}",
            f"{column}_lag_std": f"stddev({value}) {window}",
        }
    return [step]


def ema_spreads() -> Formula:
    """Compute the difference and ratio between the close and an existing ``ema`` column."""
    return [
        {"diff_close_ema": "close - ema", "ratio_close_ema": "try_divide(close, ema)"}
    ]


def rsi_zone() -> Column:
    """Classify ``rsi`` by zone, rounding to six decimals so floating-point error cannot cross a threshold."""
    rounded_rsi = F.round("rsi", 6)
    return (
        F.when(rounded_rsi > RSI_OVERBOUGHT, "overbought")
        .when(rounded_rsi < RSI_OVERSOLD, "oversold")
        .when(rounded_rsi.isNotNull(), "neutral")
    )


def bollinger_breach_side() -> Column:
    """Return 'above' if the close is above ``bb_upper``, 'below' if it is below ``bb_lower``, else null."""
    is_above = F.col("close") - F.col("bb_upper") > BREACH_TOLERANCE
    is_below = F.col("bb_lower") - F.col("close") > BREACH_TOLERANCE
    return F.when(is_above, "above").when(is_below, "below")
