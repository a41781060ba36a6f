"""Histograms, kernel density estimates and box plot statistics as DataFrames."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.sql import assign, quantile
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.operators.grouped import apply_per_group
from barloom.operators.profiling import QUARTILES
from barloom.operators.ranking import with_global_running_total
from barloom.sources.scratch import create_small_df

# Minimum number of grid steps per bandwidth for binned density estimation. This keeps the error within about
# 0.03% of the peak density.
STEPS_PER_BANDWIDTH = 20
# Kernel truncation radius in bandwidths. Beyond it, a value's contribution is below 1e-13 of its peak.
KERNEL_RADIUS = 8


def histogram(
    df: DataFrame, column: str, bins: int, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins.

    Returns a zero-based ``bin_no``, ``bin_start``, ``bin_end``, ``n_values``, ``pct`` and ``density``. The last
    bin includes the maximum; if all values are equal, the range is widened by 0.5 on both sides.
    """
    values_df = _values(df, column, by.keys)
    series_window = Window.partitionBy(*by.keys)
    bounded_df = values_df.withColumns(
        {
            "low": F.min("value").over(series_window),
            "high": F.max("value").over(series_window),
        }
    )
    return _count_bins(bounded_df, by.keys, bins)


def pooled_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute one histogram over all rows in two pre-aggregating passes, so ``df`` should be materialised."""
    values_df = _values(df, column, ())
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    bounded_df = values_df.withColumns(
        {"low": F.lit(low).cast("double"), "high": F.lit(high).cast("double")}
    )
    return _count_bins(bounded_df, (), bins)


def _values(df: DataFrame, column: str, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*keys, F.col(column).cast("double").alias("value")).filter(
        F.isnotnull("value")
    )


def _count_bins(bounded_df: DataFrame, keys: tuple[str, ...], bins: int) -> DataFrame:
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    bin_index = F.floor(F.try_divide(bins * (F.col("value") - low), high - low))
    counts_df = (
        bounded_df.withColumns({"low": low - padding, "high": high + padding})
        .groupBy(
            *keys,
            "low",
            "high",
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .count()
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
    )
    bin_count = F.coalesce(F.try_element_at("counts", bin_no), F.lit(0))
    bin_width = (high - low) / bins
    bin_start = low + bin_no * (high - low) / bins
    return counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *keys,
        "bin_no",
        bin_start.alias("bin_start"),
        (bin_start + bin_width).alias("bin_end"),
        bin_count.alias("n_values"),
        (100.0 * bin_count / F.col("total")).alias("pct"),
        F.try_divide(bin_count / F.col("total"), bin_width).alias("density"),
    )


def kernel_density(
    df: DataFrame, column: str, n_points: int = 1000, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid over each series' range.

    Returns ``point_no``, ``grid_value``, ``density`` and the curve's ``peak``. Series with fewer than two
    distinct values are omitted. All values are binned onto a fine grid and convolved with the kernel, so the
    cost is O(rows + points) instead of O(rows * points).
    """

    def estimate_density(series: pa.Table) -> dict:
        values = series["value"].to_numpy()
        low, high = values.min(), values.max()
        return {
            "low": [low],
            "high": [high],
            "curve": [_density_curve(values, n_points) if high > low else None],
        }

    result_schema = "low double, high double, curve array<double>"
    curves_df = apply_per_group(
        _values(df, column, by.keys), by.keys, estimate_density, result_schema
    )
    with_peak_df = curves_df.withColumn("peak", F.array_max("curve"))
    exploded_df = with_peak_df.select(
        "*", F.posexplode("curve").alias("point_no", "density")
    )
    grid_value = F.col("low") + F.col("point_no") * (F.col("high") - F.col("low")) / (
        n_points - 1
    )
    return exploded_df.select(
        *by.keys, "point_no", grid_value.alias("grid_value"), "density", "peak"
    )


def _density_curve(values: np.ndarray, n_points: int) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    oversampling = math.ceil(
        STEPS_PER_BANDWIDTH * np.ptp(values) / (n_points - 1) / bandwidth
    )
    n_steps = (n_points - 1) * oversampling
    step_size = np.ptp(values) / n_steps

    position = (values - values.min()) / step_size
    left_idx = np.minimum(position.astype(int), n_steps - 1)
    right_weight = np.clip(position - left_idx, 0, 1)
    weights = np.bincount(left_idx, 1 - right_weight, n_steps + 1) + np.bincount(
        left_idx + 1, right_weight, n_steps + 1
    )

    radius = min(n_steps, math.ceil(KERNEL_RADIUS * bandwidth / step_size))
    kernel = np.exp(
        -0.5 * (np.arange(-radius, radius + 1) * step_size / bandwidth) ** 2
    )
    convolved = np.convolve(weights, kernel)[
        radius : radius + n_steps + 1 : oversampling
    ]
    return convolved / (len(values) * bandwidth * math.sqrt(2 * math.pi))


def pooled_density(df: DataFrame, column: str, n_points: int = 200) -> DataFrame:
    """Compute one KDE over all rows as ``point_no``, ``grid_value`` and ``density``; ``df`` should be materialised.

    Values are first aggregated into narrow bins, and each bin contributes only to nearby grid points.
    """
    values_df = _values(df, column, ())
    value = F.col("value")
    count, stddev, low, high = values_df.agg(
        F.count("*"), F.stddev(value), F.min(value), F.max(value)
    ).first()
    if low == high:
        return create_small_df(
            df.sparkSession, [], "point_no int, grid_value double, density double"
        )
    bandwidth = stddev * count**-0.2
    spacing = (high - low) / (n_points - 1)

    bin_index = F.floor((value - low) * (STEPS_PER_BANDWIDTH / bandwidth))
    bins_df = values_df.groupBy(bin_index).agg(
        F.avg((value - low) / spacing).alias("position"), F.count("*").alias("size")
    )
    radius = KERNEL_RADIUS * bandwidth / spacing
    nearby_points = F.sequence(
        F.floor(F.col("position") - radius), F.ceil(F.col("position") + radius)
    )
    distance = (F.col("id") - F.col("position")) * (spacing / bandwidth)
    contribution = (
        F.col("size")
        * F.exp(-distance * distance / 2)
        / (count * bandwidth * math.sqrt(2 * math.pi))
    )
    curve_df = (
        bins_df.withColumn("id", F.explode(nearby_points))
        .groupBy("id")
        .agg(F.sum(contribution).alias("density"))
    )

    grid_df = df.sparkSession.range(n_points).join(curve_df, "id", "left").fillna(0.0)
    return grid_df.select(
        grid_df.id.cast("int").alias("point_no"),
        (low + grid_df.id * spacing).alias("grid_value"),
        "density",
    )


def with_scaled_density(
    density_df: DataFrame, histogram_df: DataFrame, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Add ``scaled_density``: the density rescaled so that its peak equals the largest histogram bin count."""
    max_count_df = histogram_df.groupBy(*by.keys).agg(
        F.max("n_values").alias("tallest")
    )
    scaled_density = F.col("density") * F.col("tallest") / F.col("peak")
    return (
        density_df.join(max_count_df, list(by.keys))
        .withColumn("scaled_density", scaled_density)
        .drop("tallest", "peak")
    )


def box_summary(
    df: DataFrame,
    column: str,
    *,
    iqr_factor: float = 1.5,
    tail_percent: int | None = None,
    by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Compute box plot statistics per series, including the outlier counts ``n_below`` and ``n_above``.

    The fences lie ``iqr_factor`` interquartile ranges outside the box or, if ``tail_percent`` is set, exclude
    that percentage of the sorted values on each side. Each whisker ends at the most extreme value within its
    fence, and never inside the box.
    """
    sorted_values_df = (
        _values(df, column, by.keys)
        .groupBy(*by.keys)
        .agg(
            F.sort_array(F.collect_list("value")).alias("sorted"),
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean_value"),
        )
    )
    last_index = F.col("n_values") - 1
    quartiles_df = assign(
        sorted_values_df,
        {name: quantile("sorted", prob) for name, prob in QUARTILES.items()},
    )

    q1, q3 = F.col("q1"), F.col("q3")
    if tail_percent is None:
        n_below = F.size(
            F.filter("sorted", lambda value: value < q1 - iqr_factor * (q3 - q1))
        )
        n_above = F.size(
            F.filter("sorted", lambda value: value > q3 + iqr_factor * (q3 - q1))
        )
    else:
        n_below = n_above = F.ceil(last_index * tail_percent / 100)
    return quartiles_df.withColumns(
        {"n_below": n_below.cast("bigint"), "n_above": n_above.cast("bigint")}
    ).select(
        *by.keys,
        "n_values",
        "mean_value",
        _value_at(F.lit(0)).alias("min_value"),
        F.least(_value_at(F.col("n_below")), q1).alias("whisker_low"),
        *QUARTILES,
        F.greatest(_value_at(last_index - F.col("n_above")), q3).alias("whisker_high"),
        _value_at(last_index).alias("max_value"),
        "n_below",
        "n_above",
    )


def pooled_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles over all rows; ``df`` should be materialised.

    Spark's built-in exact percentile collects every distinct value in one task. This instead counts each
    distinct value and computes a running total of the counts across range partitions.
    """
    values_df = _values(df, column, ())
    last_index = values_df.count() - 1
    if last_index < 0:
        return [None] * len(probabilities)
    cumulative_df = with_global_running_total(
        values_df.groupBy("value").count(), ["value"], "count", "through"
    )
    ranks = {
        round_fn(prob * last_index)
        for prob in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    rank_values = cumulative_df.agg(
        *(F.min(F.when(F.col("through") > rank, F.col("value"))) for rank in ranks)
    ).first()
    interp_points = sorted(zip(ranks, rank_values, strict=True))
    return [
        float(np.interp(prob * last_index, *zip(*interp_points, strict=True)))
        for prob in probabilities
    ]


def pooled_box_summary(
    df: DataFrame, column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics over all rows, as defined in ``box_summary``; empty if there are no values."""
    quartiles = [
        F.lit(quartile).cast("double")
        for quartile in pooled_quantiles(df, column, list(QUARTILES.values()))
    ]
    value, (q1, _, q3) = F.col("value"), quartiles
    is_low_outlier = value < q1 - iqr_factor * (q3 - q1)
    is_high_outlier = value > q3 + iqr_factor * (q3 - q1)
    summary_df = _values(df, column, ()).agg(
        F.count("*").alias("n_values"),
        *(
            quartile.alias(name)
            for name, quartile in zip(QUARTILES, quartiles, strict=True)
        ),
        F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
        F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias("whisker_high"),
        F.count_if(is_low_outlier).alias("n_below"),
        F.count_if(is_high_outlier).alias("n_above"),
    )
    return summary_df.filter(F.col("n_values") > 0)


def _value_at(index: Column) -> Column:
    return F.get("sorted", index.cast("int"))
