"""Input DataFrames shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from barloom.names import BAR_COLUMNS, BAR_KEY, FEATURE_COLUMNS, PANEL_COLUMNS
from barloom.operators import outside, universe
from barloom.operators.bars import (
    filter_date_range,
    get_current_bars,
    repartition_by_symbol,
    get_latest_downloads,
)
from barloom.operators.cleaning import fill_gaps
from barloom.operators.features import required_panel_columns, build_feature_table
from barloom.operators.indicators import indicator_panel
from barloom.settings import Settings
from barloom.sources.buckets import (
    bucket_count,
    get_bucket_batch_filters,
    materialize_by_symbol,
)
from barloom.sources.landing import read_table
from barloom.sources.scratch import create_small_df


def read_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest bar for each symbol and trade date, with invalid prices set to null."""
    return get_current_bars(read_table(spark, data_dir, "daily_bars")).select(
        *BAR_KEY, *BAR_COLUMNS
    )


def _get_bucket_count(spark: SparkSession, data_dir: str) -> int:
    return bucket_count(spark, read_table(spark, data_dir, "daily_bars").count())


def get_symbol_batch_filters(spark: SparkSession, data_dir: str) -> list[Column]:
    """Return filters that split the symbols into batches, so their scratch files need not all exist at once."""
    return get_bucket_batch_filters(spark, _get_bucket_count(spark, data_dir))


def read_bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_stock_bars``, with a single shuffle that later per-symbol passes and ``store_by_symbol`` reuse."""
    downloads = repartition_by_symbol(
        read_table(spark, data_dir, "daily_bars"), _get_bucket_count(spark, data_dir)
    )
    return get_current_bars(downloads).select(*BAR_KEY, *BAR_COLUMNS)


def store_by_symbol(df: DataFrame, data_dir: str, label: str) -> DataFrame:
    """Materialize data derived from the stock bars, bucketed by symbol so that per-symbol passes need no shuffle."""
    return materialize_by_symbol(
        df, label, _get_bucket_count(df.sparkSession, data_dir)
    )


def materialize_bars(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = BAR_COLUMNS
) -> DataFrame:
    """Materialize the stock bars for jobs that scan them repeatedly. Only ``columns`` are shuffled and stored."""
    return store_by_symbol(
        read_bars_by_symbol(spark, data_dir).select(*BAR_KEY, *columns),
        data_dir,
        "bars",
    )


def compute_stock_indicators(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    columns: Sequence[str] = PANEL_COLUMNS,
) -> DataFrame:
    """Compute the panel of bars and indicators over every stock's full history."""
    return indicator_panel(read_stock_bars(spark, data_dir), columns, settings.windows)


def read_uncleaned_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_stock_bars``, but keep NaN and infinite prices for jobs that report on them."""
    return get_latest_downloads(read_table(spark, data_dir, "daily_bars")).select(
        *BAR_KEY, *BAR_COLUMNS
    )


def targets(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return the target symbols from the settings, defaulting to the ``core_symbols`` table."""
    if settings.targets is None:
        return read_table(spark, data_dir, "core_symbols")
    return create_small_df(
        spark,
        [(symbol,) for symbol in dict.fromkeys(settings.targets)],
        "symbol string",
    )


def candidates(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return the members of either index, excluding the targets."""
    member_lists = {
        name: read_table(spark, data_dir, f"{name}_members")
        for name in ("broad", "tech")
    }
    return universe.candidates(member_lists, targets(spark, data_dir, settings))


def compute_study_indicators(
    bars: DataFrame, settings: Settings, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Compute indicators over the study period, then drop the warm-up rows."""
    panel = indicator_panel(
        filter_date_range(bars, settings.start_date, settings.end_date),
        columns,
        settings.windows,
    )
    return filter_date_range(panel, settings.analysis_start)


def build_study_panel(
    bars: DataFrame, settings: Settings, columns: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Compute the study period's indicators and fill missing values."""
    return fill_gaps(compute_study_indicators(bars, settings, columns), columns)


def build_study_features(
    bars: DataFrame, settings: Settings, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Build the study period's uncleaned features, computing only the indicators they depend on."""
    return build_feature_table(
        build_study_panel(bars, settings, required_panel_columns(features)), features
    )


def read_unfilled_exogenous_closes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the closes of all exogenous series for the analysis period, aligned to their common calendar."""
    bars = get_current_bars(read_table(spark, data_dir, "exo_bars"), "instrument")
    period_bars = filter_date_range(bars, settings.analysis_start, settings.end_date)
    return outside.on_common_calendar(
        period_bars, read_table(spark, data_dir, "exo_series")
    )


def read_exogenous_closes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the aligned exogenous closes and fill missing values."""
    return outside.fill_closes(
        read_unfilled_exogenous_closes(spark, data_dir, settings)
    )


def list_exogenous_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the exogenous series names, for wide tables with one column per series."""
    return outside.series_names(read_table(spark, data_dir, "exo_series"))
