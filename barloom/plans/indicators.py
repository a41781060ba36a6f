"""Jobs that compute technical indicators over every stock's full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions import indicators as formulas
from barloom.names import BAR_COLUMNS, BAR_KEY, MACD_COLUMNS, PANEL_COLUMNS
from barloom.operators import indicators
from barloom.operators.bars import get_current_bars, filter_newer_than_stored
from barloom.operators.incremental import first_dates, compute_panel_changes
from barloom.plans.inputs import read_stock_bars, compute_stock_indicators
from barloom.plans.registry import job, saving_job
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.landing import read_table
from barloom.sources.scratch import materialize
from barloom.sources.store import MergedTable, Outputs


def _compute_indicator(bars: DataFrame, formula: formulas.Formula) -> DataFrame:
    """Apply the formula and drop the OHLCV columns, leaving the key and indicator columns."""
    return indicators.with_formulas(bars, formula).drop(*BAR_COLUMNS)


@job
def moving_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 50-row SMA and EMA of the close, and the spread between the close and the EMA."""
    closes = read_stock_bars(spark, data_dir).select(*BAR_KEY, "close")
    sma_df = indicators.with_formulas(closes, formulas.sma(settings.sma_rows))
    averages_df = indicators.with_exponential_averages(sma_df, settings.ema_span)
    return _compute_indicator(averages_df, formulas.ema_spreads()).drop(*MACD_COLUMNS)


@job
def rsi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 14-row relative strength index (RSI), the share of recent price movement that was upward."""
    return _compute_indicator(
        read_stock_bars(spark, data_dir), formulas.rsi(settings.rsi_rows)
    )


@job
def bollinger_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 50-row mean close with bands two standard deviations above and below it."""
    return _compute_indicator(
        read_stock_bars(spark, data_dir), formulas.bollinger_bands(settings.sma_rows)
    )


@job
def macd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""
    closes = read_stock_bars(spark, data_dir).select(*BAR_KEY, "close")
    return indicators.with_exponential_averages(closes).select(*BAR_KEY, *MACD_COLUMNS)


@job
def average_true_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the daily true range and its 14-row mean (ATR), a measure of volatility in price units."""
    return _compute_indicator(
        read_stock_bars(spark, data_dir), formulas.average_true_range()
    )


@job
def adx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the directional index and its 14-row mean (ADX), a measure of trend strength in either direction."""
    return _compute_indicator(read_stock_bars(spark, data_dir), formulas.adx())


@job
def cci(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 20-row commodity channel index (CCI), the typical price's scaled deviation from its mean."""
    return _compute_indicator(read_stock_bars(spark, data_dir), formulas.cci())


@job
def stochastic_oscillator(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the close's position in its 14-row range, both raw and smoothed over three rows."""
    return _compute_indicator(read_stock_bars(spark, data_dir), formulas.stochastic())


@job
def momentum(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the change in the close over 1, 3, 7, 30 and 50 rows."""
    return _compute_indicator(read_stock_bars(spark, data_dir), formulas.momentum())


@job
def on_balance_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute on-balance volume (OBV), the cumulative sum of volume signed by each day's price change."""
    return _compute_indicator(
        read_stock_bars(spark, data_dir), formulas.on_balance_volume()
    )


@job
def indicator_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every bar with all 20 indicators. Nulls in warm-up rows are not filled."""
    return compute_stock_indicators(spark, data_dir, settings)


def update_panel(
    table: MergedTable, downloads: DataFrame, windows: indicators.IndicatorWindows
) -> None:
    """Upsert downloads into a stored panel, computing and writing only the rows affected by new or updated bars."""
    incoming_bars = materialize(get_current_bars(downloads), "arrived")
    changed_bars = materialize(
        filter_newer_than_stored(
            incoming_bars, table.versions_for(incoming_bars), "fetched_at"
        ),
        "unseen",
    )
    if not changed_bars.isEmpty():
        table.merge(
            compute_panel_changes(
                table.versions_for(changed_bars), changed_bars, windows=windows
            ).drop("action")
        )
        table.compact()


@saving_job
def incremental_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the stored panel incrementally and return the rows affected by downloads since ``second_load_from``.

    Earlier downloads form the initial load, which is skipped if a panel with the same windows is already stored.
    """
    table = Outputs(spark, settings.output_dir).merged("incremental_panel", BAR_KEY)
    windows = settings.windows
    downloads = read_table(spark, data_dir, "daily_bars")
    is_incremental = F.col("fetched_at") >= settings.second_load_from
    initial_load = downloads.filter(~is_incremental)
    incremental_load = downloads.filter(is_incremental)
    if table.tag() == repr(windows):
        update_panel(table, downloads, windows)
    else:
        table.replace(
            compute_panel_changes(
                None, get_current_bars(initial_load), windows=windows
            ).drop("action"),
            tag=repr(windows),
        )
        update_panel(table, incremental_load, windows)

    start_dates = first_dates(incremental_load)
    affected_rows = table.resolve(
        table.versions_for(start_dates)
        .join(start_dates, "symbol")
        .filter("trade_date >= since")
    )
    existing_keys = (
        initial_load.select(*BAR_KEY).distinct().withColumn("action", F.lit("update"))
    )
    changes = affected_rows.join(existing_keys, list(BAR_KEY), "left").fillna(
        "insert", ["action"]
    )
    return changes.select(*BAR_KEY, "action", *PANEL_COLUMNS)
