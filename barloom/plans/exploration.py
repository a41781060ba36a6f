"""Exploratory data analysis (EDA) jobs that compute the chart data for every stock."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions import indicators as formulas
from barloom.names import BOLLINGER_COLUMNS, BAR_COLUMNS, BAR_KEY, PANEL_COLUMNS
from barloom.operators import distributions, indicators, resampling, trend
from barloom.operators.columns import drop_missing
from barloom.operators.correlation import series_correlations
from barloom.operators.indicators import with_formulas
from barloom.plans.inputs import (
    read_stock_bars,
    compute_stock_indicators,
    materialize_bars,
)
from barloom.plans.registry import job
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.store import Outputs

RETURN_BINS = 50
DENSITY_POINTS = 1000


def _resample_all_months(daily: DataFrame, *last_value_columns: str) -> DataFrame:
    return resampling.fill_missing_months(
        resampling.resample_monthly(daily, last_value_columns)
    )


@job
def monthly_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum volume per symbol and month, with 0 for months without trading."""
    return _resample_all_months(read_stock_bars(spark, data_dir)).select(
        "symbol", "month_end", "n_bars", "volume"
    )


@job
def month_end_rsi_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each symbol's month-end RSI as overbought, oversold or neither."""
    monthly = _resample_all_months(
        with_formulas(
            read_stock_bars(spark, data_dir), formulas.rsi(settings.rsi_rows)
        ),
        "rsi",
    )
    return monthly.select(
        "symbol", "month_end", "close", "rsi", formulas.rsi_zone().alias("zone")
    )


@job
def monthly_candles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample each symbol to monthly OHLCV candles, with month-end moving averages."""
    daily = compute_stock_indicators(
        spark, data_dir, settings, (*BAR_COLUMNS, "sma", "ema")
    )
    return _resample_all_months(daily, "sma", "ema").drop("n_bars")


@job
def band_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the days on which a stock closed outside its Bollinger bands."""
    bars_with_bands = with_formulas(
        read_stock_bars(spark, data_dir), formulas.bollinger_bands(settings.sma_rows)
    )
    return indicators.find_band_breaches(bars_with_bands).select(
        *BAR_KEY, "side", "close", "bb_lower", "bb_upper"
    )


@job
def indicator_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations of each symbol's bar columns and indicators to identify redundant ones."""
    return series_correlations(
        compute_stock_indicators(spark, data_dir, settings), PANEL_COLUMNS
    )


@job
def trend_line(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares line per symbol and return each close with its fitted value, slope and intercept."""
    return trend.with_trend_line(
        read_stock_bars(spark, data_dir).select(*BAR_KEY, "close")
    )


@job
def linear_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the trend lines and return each symbol's price trend per calendar day and its significance."""
    return trend.compute_trend_statistics(
        Outputs(spark, settings.output_dir).save(
            "trend_lines", trend_line(spark, data_dir)
        )
    )


def _compute_return_histogram(returns: DataFrame) -> DataFrame:
    bins = distributions.histogram(returns, "daily_return", RETURN_BINS)
    return bins.drop("pct").withColumnRenamed("n_values", "n_returns")


def _compute_return_density(returns: DataFrame) -> DataFrame:
    # Filtering null keys too gives the KDE and the histogram identical scans, so Spark shuffles only once.
    returns = drop_missing(returns, ["symbol", "daily_return"])
    curves = distributions.kernel_density(returns, "daily_return", DENSITY_POINTS)
    bins = distributions.histogram(returns, "daily_return", RETURN_BINS)
    return distributions.with_scaled_density(curves, bins).withColumnRenamed(
        "grid_value", "grid_return"
    )


@job
def return_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a histogram of each symbol's daily returns with 50 equal-width bins."""
    return _compute_return_histogram(
        with_formulas(read_stock_bars(spark, data_dir), formulas.returns())
    )


@job
def return_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the kernel density of each symbol's daily returns, both unscaled and scaled to its histogram."""
    return _compute_return_density(
        with_formulas(read_stock_bars(spark, data_dir), formulas.returns())
    )


@job
def eda_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the data for all EDA charts and return one summary row per symbol."""
    outputs = Outputs(spark, settings.output_dir)
    bars = materialize_bars(spark, data_dir)
    # The bars are bucketed by symbol, so each table derives the columns it needs without a shuffle.
    panel = indicators.indicator_panel(bars, windows=settings.windows)
    daily = trend.with_trend_line(with_formulas(panel, formulas.rolling_stats([50])))
    returns = with_formulas(bars, formulas.returns())

    saved_tables = outputs.save_all(
        eda_daily=daily.selectExpr(
            *BAR_KEY,
            "close",
            "trend",
            "sma",
            "ema",
            "std_50 AS volatility",
            *BOLLINGER_COLUMNS,
            "obv",
        ),
        eda_monthly=_resample_all_months(panel, "sma", "ema", "rsi").withColumn(
            "zone", formulas.rsi_zone()
        ),
        eda_correlations=series_correlations(panel, PANEL_COLUMNS),
        eda_return_histogram=_compute_return_histogram(returns),
        eda_return_density=_compute_return_density(returns),
    )
    bars_with_bands = trend.with_trend_line(
        with_formulas(returns, formulas.bollinger_bands(settings.sma_rows))
    )
    return _build_summary(
        bars_with_bands, saved_tables["eda_monthly"], saved_tables["eda_correlations"]
    )


def _build_summary(
    daily: DataFrame, monthly: DataFrame, correlations: DataFrame
) -> DataFrame:
    daily_stats = daily.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("slope").alias("trend_slope"),
        F.avg("daily_return").alias("return_mean"),
        F.stddev_samp("daily_return").alias("return_std"),
        F.count(formulas.bollinger_breach_side()).alias("breach_days"),
    )
    monthly_stats = monthly.groupBy("symbol").agg(
        *(
            F.count_if(F.col("zone") == zone).alias(f"{zone}_months")
            for zone in ("overbought", "oversold")
        ),
        F.max_by("month_end", F.struct("volume", -F.unix_date("month_end"))).alias(
            "busiest_month"
        ),
    )
    close_corr_exprs = [
        F.max(F.when(F.col("column_b") == name, F.col("correlation"))).alias(
            f"close_{name}_corr"
        )
        for name in ("sma", "obv")
    ]
    corr_stats = (
        correlations.filter(F.col("column_a") == "close")
        .groupBy("symbol")
        .agg(*close_corr_exprs)
    )
    summary = reduce(
        lambda left, right: left.join(right, "symbol"),
        [daily_stats, monthly_stats, corr_stats],
    )
    signal_columns = [
        "overbought_months",
        "oversold_months",
        "breach_days",
        "busiest_month",
    ]
    return summary.select(
        *daily_stats.drop("breach_days").columns,
        *signal_columns,
        "close_sma_corr",
        "close_obv_corr",
    )
