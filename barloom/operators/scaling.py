"""Log transforms, standardization and z-score outlier detection.

Pooled statistics have one row per column, regardless of data size. They are collected to the driver and
inlined as literals, so scaling and outlier checks are plain projections and filters.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barloom.functions.sql import assign, double, quoted, transform_columns
from barloom.functions.timeline import SeriesSpec
from barloom.operators.columns import cells, column_name
from barloom.sources.scratch import materialize, create_small_df

# ln(1 + x) diverges near -1, where floating-point error would dominate the result.
LOG1P_LOWER_BOUND = -0.999999
# A column is treated as constant if its stddev relative to its mean is within this tolerance.
CONSTANT_TOLERANCE = 1e-15

SCALER_SCHEMA = "column_name string, n_values bigint, mean_value double, std_value double, min_value double, max_value double"


class ColumnStatistics(NamedTuple):
    """Statistics for one column, corresponding to one row of a fitted scaler."""

    column_name: str
    n_values: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    def score(self) -> str:
        """Return the SQL expression for the column's z-score."""
        return f"({quoted(self.column_name)} - {double(self.mean_value)}) / {double(self.std_value or 1)}"

    def margin(self, n_std: float) -> str:
        """Return SQL for ``n_std`` standard deviations; null for a constant or empty column, which has no outliers."""
        return double(n_std * self.std_value if self.std_value else None)

    def is_outlier(self, n_std: float) -> str:
        """Return a SQL predicate matching values more than ``n_std`` standard deviations from the mean."""
        return f"abs({quoted(self.column_name)} - {double(self.mean_value)}) > {self.margin(n_std)}"


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace x with ln(1 + x). Values at or below ``LOG1P_LOWER_BOUND`` (just above -1) become null."""
    return transform_columns(df, columns, _log1p_sql)


def _log1p_sql(x: str) -> str:
    return f"log1p(if({x} > {double(LOG1P_LOWER_BOUND)}, double({x}), double(NULL)))"


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population stddev, min and max of each column's non-null values over all rows."""
    stats_df = (
        cells(df, columns)
        .groupBy("column_no")
        .agg(column_name(columns), _statistics_expr("value").alias("fit"))
    )
    return stats_df.select("column_name", "fit.*")


def fit_log_scaler(
    df: DataFrame, columns: Sequence[str], log_columns: Collection[str]
) -> DataFrame:
    """Fit a scaler, log-transforming ``log_columns`` first and leaving the other columns unchanged.

    The same pass computes each column's untransformed statistics, returned in the ``raw`` struct.
    """
    is_log_column = F.col("column_no").isin(
        [i for i, name in enumerate(columns) if name in log_columns]
    )
    transformed_value = F.when(is_log_column, F.expr(_log1p_sql("value"))).otherwise(
        F.col("value")
    )
    cells_df = cells(df, columns).withColumn("shaped", transformed_value)
    stats_df = cells_df.groupBy("column_no").agg(
        _statistics_expr("shaped").alias("fit"), _statistics_expr("value").alias("raw")
    )
    return stats_df.select(
        column_name(columns), "fit.*", is_log_column.alias("is_logged"), "raw"
    )


def _statistics_expr(column: str) -> Column:
    # Summing many equal values accumulates rounding error, but a constant column must scale to exactly 0.
    is_constant = f"min({column}) = max({column}) OR {_is_constant(f'avg({column})', f'stddev_pop({column})')}"
    return F.struct(
        F.count(column).alias("n_values"),
        F.expr(f"if({is_constant}, min({column}), avg({column}))").alias("mean_value"),
        F.expr(f"if({is_constant}, 0D, stddev_pop({column}))").alias("std_value"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def _is_constant(mean: str, stddev: str) -> str:
    return f"{stddev} <= {double(CONSTANT_TOLERANCE)} * abs({mean})"


def collect_statistics(
    scaler: DataFrame, columns: Sequence[str]
) -> list[ColumnStatistics]:
    """Collect the scaler's statistics for each column, using defaults if missing (e.g. fitted on empty input)."""
    stats_by_column = {
        row.column_name: ColumnStatistics(*row)
        for row in scaler.select(*ColumnStatistics._fields).collect()
    }
    return [stats_by_column.get(name, ColumnStatistics(name)) for name in columns]


def apply_scaler(df: DataFrame, columns: Sequence[str], scaler: DataFrame) -> DataFrame:
    """Replace x with (x - mean) / stddev. Columns that were constant at fit time are only centered."""
    return assign(
        df,
        {
            stats.column_name: stats.score()
            for stats in collect_statistics(scaler, columns)
        },
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit and apply a scaler in one step. This reads ``df`` twice, so pass a materialized DataFrame."""
    return apply_scaler(df, columns, fit_scaler(df, columns))


def apply_log_scaler(
    df: DataFrame, columns: Sequence[str], scaler: DataFrame
) -> DataFrame:
    """Log-transform and standardize columns using a scaler from ``fit_log_scaler``."""
    log_columns = [
        row.column_name
        for row in scaler.filter("is_logged").collect()
        if row.column_name in columns
    ]
    return apply_scaler(log_transform(df, log_columns), columns, scaler)


def standardize_per_series(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec
) -> DataFrame:
    """Standardize within each series. A column that is constant within a series becomes 0."""
    moment_exprs, z_score_exprs = {}, {}
    for i, name in enumerate(columns):
        x = quoted(name)
        mean_col = f"_mean_{i}"
        std_col = f"_deviation_{i}"
        moment_exprs |= {
            mean_col: f"avg({x}) {by.whole}",
            std_col: f"stddev_pop({x}) {by.whole}",
        }
        z_score_exprs[name] = (
            f"if({_is_constant(mean_col, std_col)}, {x} - {x}, try_divide({x} - {mean_col}, {std_col}))"
        )
    return assign(assign(df, moment_exprs), z_score_exprs).drop(*moment_exprs)


def remove_outliers(
    df: DataFrame, columns: Sequence[str], n_std: float = 3.0
) -> DataFrame:
    """Drop rows with any value more than ``n_std`` standard deviations from its column mean, without refitting."""
    column_stats = collect_statistics(fit_scaler(df, columns), columns)
    return df.filter(
        " AND ".join(
            f"({stats.is_outlier(n_std)}) IS NOT TRUE" for stats in column_stats
        )
    )


def remove_outliers_from_map(
    df: DataFrame, map_col: str, n_std: float = 3.0
) -> DataFrame:
    """Like ``remove_outliers``, for materialized input with a dynamic schema stored in the map column ``map_col``.

    Each remaining row is unpivoted to a ``column_name`` and ``value`` for every column with a number in any row.
    """
    cells_df = df.select(F.explode(map_col).alias("column_name", "value"))
    stats_df = materialize(
        cells_df.groupBy("column_name").agg(_statistics_expr("value").alias("fit")),
        "statistics",
    )
    # The map has one entry per column, so its size is bounded by the per-row fan-out of the explode below.
    stats_map = stats_df.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "fit")))
    ).scalar()

    def is_outlier(entry: Column) -> Column:
        stats = F.col("_fits")[entry["key"]]
        return (stats["std_value"] > 0) & (
            F.abs(entry["value"] - stats["mean_value"]) > n_std * stats["std_value"]
        )

    inliers_df = df.withColumn("_fits", stats_map).filter(
        ~F.exists(F.map_entries(map_col), is_outlier)
    )
    exploded_df = inliers_df.withColumn("column_name", F.explode(F.map_keys("_fits")))
    return exploded_df.withColumn(
        "value", F.try_element_at(map_col, "column_name")
    ).drop(map_col, "_fits")


def observe_outliers(
    df: DataFrame, scaler: DataFrame, n_std: float
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Count outliers via an ``Observation``. Return the DataFrame to write and a function reporting ``n_outliers`` afterwards."""
    column_stats = [
        ColumnStatistics(*row)
        for row in scaler.select(*ColumnStatistics._fields).collect()
    ]
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if({stats.is_outlier(n_std)})").alias(stats.column_name)
        for stats in column_stats
    )

    def build_report() -> DataFrame:
        metrics = observation.get
        report_rows = [(*stats, metrics[stats.column_name]) for stats in column_stats]
        return create_small_df(
            df.sparkSession, report_rows, f"{SCALER_SCHEMA}, n_outliers bigint"
        )

    return df.observe(observation, F.count("*"), *count_exprs), build_report


def count_outliers(
    df: DataFrame, columns: Sequence[str], n_std: float = 3.0
) -> DataFrame:
    """Return each column's pooled statistics, outlier count and number of symbols with outliers."""
    column_stats = collect_statistics(fit_scaler(df, columns), columns)
    means = ", ".join(double(stats.mean_value) for stats in column_stats)
    margins = ", ".join(stats.margin(n_std) for stats in column_stats)
    counts_df = (
        cells(df, columns, ["symbol"])
        .filter(f"abs(value - array({means})[column_no]) > array({margins})[column_no]")
        .groupBy(column_name(columns))
        .agg(
            F.count("*").alias("n_outliers"),
            F.count_distinct("symbol").alias("n_symbols"),
        )
    )
    stats_df = create_small_df(df.sparkSession, column_stats, SCALER_SCHEMA)
    return stats_df.join(counts_df, "column_name", "left").fillna(
        0, ["n_outliers", "n_symbols"]
    )
