"""Data profiling and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.names import BAR_COLUMNS, BAR_KEY, FEATURE_COLUMNS, PANEL_COLUMNS
from barloom.operators import distributions, profiling, scaling, universe
from barloom.operators.bars import get_earliest_rows, union_with_label
from barloom.plans.inputs import (
    read_stock_bars,
    compute_stock_indicators,
    build_study_features,
    read_uncleaned_bars,
)
from barloom.plans.registry import job
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.landing import read_table
from barloom.sources.scratch import materialize

PREVIEW_ROWS = 5
VOLUME_BINS = {"raw": 100, "log": 500}
# Columns and bin count for checking distributions after the log transform.
LOG_HISTOGRAM_COLUMNS = ("close", "volume")
LOG_HISTOGRAM_BINS = 30


@job
def symbol_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report row counts and date range per symbol, ranked by first fetch time."""
    return universe.symbol_coverage(read_table(spark, data_dir, "daily_bars"))


@job
def panel_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the five earliest bars of each symbol."""
    return get_earliest_rows(read_stock_bars(spark, data_dir), PREVIEW_ROWS).select(
        *BAR_KEY, "row_no", *BAR_COLUMNS
    )


@job
def null_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count missing values per panel column, and the symbols that are entirely null and cannot be imputed."""
    return profiling.profile_nulls(
        compute_stock_indicators(spark, data_dir, settings), PANEL_COLUMNS
    )


@job
def missing_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every bar value that is null, NaN or infinite."""
    return profiling.find_missing_cells(
        read_uncleaned_bars(spark, data_dir), BAR_COLUMNS
    )


@job
def large_bar_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every finite bar value above the ``report_above`` threshold."""
    return profiling.find_large_cells(
        read_stock_bars(spark, data_dir), BAR_COLUMNS, settings.report_above
    )


@job
def feature_range_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the range and the count of values above ``report_above`` for each of the 152 features and overall."""
    features_df = build_study_features(read_stock_bars(spark, data_dir), settings)
    return profiling.build_range_report(
        features_df, FEATURE_COLUMNS, settings.report_above
    )


@job
def outlier_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count outliers by market-wide z-score, and the symbols affected, for each bar column."""
    bars = materialize(read_stock_bars(spark, data_dir).drop("trade_date"), "bars")
    return scaling.count_outliers(bars, BAR_COLUMNS, settings.outlier_deviations).drop(
        "min_value", "max_value"
    )


@job
def describe_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics with exact quartiles for each symbol and bar column."""
    return profiling.describe(read_stock_bars(spark, data_dir), BAR_COLUMNS)


@job
def approx_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate market-wide percentiles of each bar column using bounded-size sketches."""
    return profiling.approximate_quantiles(
        read_stock_bars(spark, data_dir), BAR_COLUMNS
    )


def _materialize_volume_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_bars = read_stock_bars(spark, data_dir).filter(F.col("volume") >= 0)
    return materialize(
        valid_bars.select(F.col("volume").alias("raw"), F.log1p("volume").alias("log")),
        "volumes",
    )


def _materialize_log_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        scaling.log_transform(
            read_stock_bars(spark, data_dir).select(*LOG_HISTOGRAM_COLUMNS),
            LOG_HISTOGRAM_COLUMNS,
        ),
        "logged",
    )


def _compute_bar_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    return (
        distributions.pooled_histogram(df, column, bins)
        .drop("density")
        .withColumnRenamed("n_values", "n_bars")
    )


@job
def volume_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute market-wide histograms of raw and log volume to show the log transform's effect on skew."""
    volumes = _materialize_volume_variants(spark, data_dir)
    return union_with_label(
        {
            variant: _compute_bar_histogram(volumes, variant, bins)
            for variant, bins in VOLUME_BINS.items()
        },
        "variant",
    )


@job
def market_volume_box(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute market-wide box plot statistics of raw and log volume to compare their outlier counts."""
    volumes = _materialize_volume_variants(spark, data_dir)
    return union_with_label(
        {
            variant: distributions.pooled_box_summary(volumes, variant)
            for variant in VOLUME_BINS
        },
        "variant",
    )


@job
def log_bar_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute market-wide histograms of log close and log volume to check their shape before standardization."""
    log_bars = _materialize_log_bars(spark, data_dir)
    return union_with_label(
        {
            column: _compute_bar_histogram(log_bars, column, LOG_HISTOGRAM_BINS)
            for column in LOG_HISTOGRAM_COLUMNS
        },
        "column_name",
    )


@job
def log_bar_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate smoothed market-wide densities of log close and log volume to overlay on their histograms."""
    log_bars = _materialize_log_bars(spark, data_dir)
    return union_with_label(
        {
            column: distributions.pooled_density(log_bars, column)
            for column in LOG_HISTOGRAM_COLUMNS
        },
        "column_name",
    )


@job
def volume_box_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics of each symbol's volume, including low and high outlier counts."""
    box_stats = distributions.box_summary(read_stock_bars(spark, data_dir), "volume")
    return box_stats.select(
        "symbol",
        "n_values",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )
