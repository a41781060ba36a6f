"""Technical indicators for every series of a bar panel. Each operator adds columns and keeps all rows."""

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import indicators as formulas
from barloom.functions.sql import assign
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.kernels.smoothing import exponential_moving_average
from barloom.names import BAR_COLUMNS, MACD_COLUMNS, MOMENTUM_STEPS, PANEL_COLUMNS
from barloom.operators.columns import select_features
from barloom.operators.grouped import with_series_columns

EMA_SPAN = 50
# MACD spans: fast EMA, slow EMA and signal line.
MACD_SPANS = (12, 26, 9)


class IndicatorWindows(NamedTuple):
    """Configurable indicator window lengths. The SMA window is also used for the Bollinger bands."""

    sma_rows: int = 50
    ema_span: int = EMA_SPAN
    rsi_rows: int = 14

    @property
    def lookback(self) -> int:
        """The longest lookback of any window in the panel, in rows."""
        return max(self.sma_rows, self.rsi_rows, *MOMENTUM_STEPS)


def with_exponential_averages(
    bars: DataFrame,
    span: int = EMA_SPAN,
    macd_spans: tuple[int, int, int] = MACD_SPANS,
    by: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Add ``ema`` and the three MACD columns. All four EMAs are computed in one Arrow pass per series."""
    fast_span, slow_span, signal_span = macd_spans

    def compute_emas(series: pa.Table) -> dict:
        close = series["close"].to_numpy()
        macd = exponential_moving_average(
            close, fast_span
        ) - exponential_moving_average(close, slow_span)
        return {
            "ema": exponential_moving_average(close, span),
            "macd": macd,
            "macd_signal": exponential_moving_average(macd, signal_span),
        }

    ema_df = with_series_columns(
        bars, by, compute_emas, "ema double, macd double, macd_signal double"
    )
    return assign(ema_df, {"macd_hist": "macd - macd_signal"})


def with_formulas(df: DataFrame, *indicator_formulas: formulas.Formula) -> DataFrame:
    """Add the columns of several formulas, batching the nth step of every formula into a single pass."""
    added_columns: list[str] = []
    for steps in zip_longest(*indicator_formulas, fillvalue={}):
        step_exprs = {
            name: expression for step in steps for name, expression in step.items()
        }
        df = assign(df, step_exprs)
        added_columns += step_exprs
    return df.drop(*(name for name in added_columns if name.startswith("_")))


def indicator_panel(
    bars: DataFrame,
    columns: Sequence[str] = PANEL_COLUMNS,
    windows: IndicatorWindows = IndicatorWindows(),
    by: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Return the key columns and the requested columns: any of the 20 indicators or any column of ``bars``.

    Spark prunes the window expressions of unused indicators. The EMA pass is opaque to the optimizer, so
    it is skipped explicitly when not needed, and otherwise runs first, while rows are still narrow.
    The ``RANGE_INDICATORS`` are only available if ``bars`` has high and low columns.
    """
    input_columns = [
        name for name in bars.columns if name in (*by.columns, *BAR_COLUMNS, *columns)
    ]
    panel = select_features(bars, input_columns)
    if any(
        name in columns and name not in input_columns for name in ("ema", *MACD_COLUMNS)
    ):
        panel = with_exponential_averages(panel, windows.ema_span, by=by)
    range_formulas = (
        formulas.adx,
        formulas.cci,
        formulas.average_true_range,
        formulas.stochastic,
    )
    panel = with_formulas(
        panel,
        formulas.bollinger_bands(windows.sma_rows, by=by),
        formulas.rsi(windows.rsi_rows, by),
        *(
            formula(by=by)
            for formula in range_formulas
            if {"high", "low"} <= set(input_columns)
        ),
        formulas.momentum(by=by),
        formulas.on_balance_volume(by),
    )
    return select_features(assign(panel, {"sma": "bb_middle"}), [*by.columns, *columns])


def find_band_breaches(bands_df: DataFrame) -> DataFrame:
    """Return the rows whose close is outside the Bollinger bands, with the breached ``side``."""
    return bands_df.withColumn("side", formulas.bollinger_breach_side()).filter(
        F.isnotnull("side")
    )
