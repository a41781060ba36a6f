"""Jobs that clean and scale bar data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.sql import count_matching_columns
from barloom.names import BAR_COLUMNS, BAR_KEY, PANEL_COLUMNS
from barloom.operators import cleaning, scaling
from barloom.operators.indicators import indicator_panel
from barloom.operators.profiling import find_large_cells
from barloom.operators.splits import with_split
from barloom.plans.inputs import (
    read_bars_by_symbol,
    read_stock_bars,
    read_uncleaned_bars,
)
from barloom.plans.registry import job
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.bar_files import parse_lines_dynamic_schema, read_landing_folder
from barloom.sources.landing import read_table
from barloom.sources.scratch import materialize
from barloom.sources.store import Outputs

PANEL_SCHEMA = "symbol string, trade_date date, " + ", ".join(
    f"{name} {'bigint' if name in ('volume', 'obv') else 'double'}"
    for name in PANEL_COLUMNS
)


@job
def fill_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill each stock's missing values, then backfill any leading nulls."""
    null_count = count_matching_columns(BAR_COLUMNS, lambda name: f"{name} IS NULL")
    filled_df = cleaning.fill_gaps(
        read_stock_bars(spark, data_dir).withColumn("n_gaps", null_count), BAR_COLUMNS
    )
    return filled_df.select(
        *BAR_KEY, *BAR_COLUMNS, (F.col("n_gaps") - null_count).alias("n_filled")
    )


@job
def interpolate_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill each stock's missing values by linear interpolation."""
    return cleaning.interpolate_gaps(read_stock_bars(spark, data_dir), BAR_COLUMNS)


@job
def floor_nonpositive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prepare bars for log transforms: replace non-positive values with a positive floor, then fill gaps."""
    floored_df = cleaning.floor_nonpositive(
        read_stock_bars(spark, data_dir), BAR_COLUMNS, count_as="n_floored"
    )
    return cleaning.fill_gaps(floored_df, BAR_COLUMNS)


@job
def replace_large_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report implausibly large bar values, and interpolate over those that are infinite or exceed ``replace_above``."""
    outputs = Outputs(spark, settings.output_dir)
    bars = read_uncleaned_bars(spark, data_dir)
    outputs.report(
        "large_bar_values", find_large_cells(bars, BAR_COLUMNS, settings.report_above)
    )
    nullified_df = cleaning.nullify_large_values(
        bars, BAR_COLUMNS, settings.replace_above, count_as="n_replaced"
    )
    return cleaning.interpolate_gaps(nullified_df, BAR_COLUMNS)


@job
def log_standard_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log-transform the bar columns, then standardize them across all symbols."""
    log_df = materialize(
        scaling.log_transform(read_stock_bars(spark, data_dir), BAR_COLUMNS), "logged"
    )
    return scaling.standardize(log_df, BAR_COLUMNS)


@job
def scale_on_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and save a scaler on the training split only, then use it to standardize all bars."""
    split_df = with_split(
        read_stock_bars(spark, data_dir), settings.train_percent
    ).select(*BAR_KEY, "split", *BAR_COLUMNS)
    bars = materialize(split_df, "split")
    scaler_table = Outputs(spark, settings.output_dir).table("bar_scaler")
    scaler_table.replace(
        scaling.fit_scaler(bars.filter(F.col("split") == "train"), BAR_COLUMNS)
    )
    return scaling.apply_scaler(
        bars, BAR_COLUMNS, scaler_table.read(scaling.SCALER_SCHEMA)
    )


@job
def remove_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the indicator panel, excluding rows with an outlier in any column."""
    panel_table = Outputs(spark, settings.output_dir).table("indicator_panel")
    panel_table.replace(
        indicator_panel(read_bars_by_symbol(spark, data_dir), windows=settings.windows)
    )
    return scaling.remove_outliers(
        panel_table.read(PANEL_SCHEMA), PANEL_COLUMNS, settings.outlier_deviations
    )


@job
def clean_csv_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union CSV files with arbitrary schemas, keep numeric columns not on the denylist, and drop outlier lines.

    Reads from ``csv_folder`` if set, otherwise from the landing table. Returns one row per line and column.
    """
    csv_folder = settings.csv_folder
    files_df = (
        read_landing_folder(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "bar_files")
    )
    lines_df = materialize(
        parse_lines_dynamic_schema(files_df, settings.csv_denied), "csv-lines"
    )
    return scaling.remove_outliers_from_map(
        lines_df, "numbers", settings.outlier_deviations
    )
