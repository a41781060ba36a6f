"""Data-quality reports and summary statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.sql import assign, quantile, quoted
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.operators.columns import cells, column_name
from barloom.sources.scratch import create_small_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _include_all_columns(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure the report covers every column, even for empty input. Missing counts default to 0."""
    names_df = create_small_df(
        report.sparkSession, [(name,) for name in columns], "column_name string"
    )
    count_columns = [name for name in report.columns if name.startswith("n_")]
    return names_df.join(report, "column_name", "left").fillna(0, count_columns)


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return the row count (``n_rows``) and null count (``n_missing``) per series and column."""
    non_null_counts = F.expr(
        "array(" + ", ".join(f"count({quoted(name)})" for name in columns) + ")"
    )
    counts_df = df.groupBy(*by.keys).agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("present")
    )
    exploded_df = counts_df.select(
        *by.keys, "n_rows", F.posexplode("present").alias("column_no", "n_present")
    )
    null_count = F.col("n_rows") - F.col("n_present")
    return exploded_df.select(
        *by.keys, column_name(columns), "n_rows", null_count.alias("n_missing")
    )


def profile_nulls(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return null counts per column, plus the number of symbols with any nulls and with only nulls."""
    null_count = F.col("n_missing")
    profile = (
        count_nulls(df, columns, by)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(null_count).alias("n_missing"),
            F.count_if(null_count > 0).alias("n_symbols_affected"),
            F.count_if(null_count == F.col("n_rows")).alias("n_symbols_empty"),
        )
    )
    return _include_all_columns(profile, columns)


def find_missing_cells(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return one row per null or non-finite cell, with the ``reason``: 'null', 'nan' or 'infinite'."""
    value = F.col("value")
    reason = (
        F.when(value.isNull(), "null")
        .when(F.isnan(value), "nan")
        .when(F.abs(value) == math.inf, "infinite")
    )
    cells_df = cells(df, columns, by.columns).select(
        *by.columns, column_name(columns), reason.alias("reason")
    )
    return cells_df.filter(F.isnotnull("reason"))


def find_large_cells(
    df: DataFrame, columns: Sequence[str], threshold: float, by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return one row per finite cell above ``threshold``, with its ``value``."""
    large_cells_df = cells(df, columns, by.columns).filter(
        (F.col("value") > threshold) & (F.col("value") < math.inf)
    )
    return large_cells_df.select(*by.columns, column_name(columns), "value")


def build_range_report(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Report the min, max and count of values above ``threshold`` per column, plus an overall 'all' row."""
    # Keep the symbol only for cells above the threshold, so the rest aggregate directly to one row per column.
    large_symbol = F.when(F.col("value") > threshold, F.col("symbol")).alias(
        "large_symbol"
    )
    partial_agg_df = (
        cells(df, columns, ["symbol"], sliced=False)
        .groupBy("column_no", large_symbol)
        .agg(
            F.count("value").alias("count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    exploded_df = partial_agg_df.withColumn(
        "column_name", F.explode(F.array(column_name(columns), F.lit("all")))
    )
    report = exploded_df.groupBy("column_name").agg(
        F.sum("count").alias("n_values"),
        F.min("lowest").alias("min_value"),
        F.max("highest").alias("max_value"),
        F.sum(F.when(F.isnotnull("large_symbol"), F.col("count"))).alias("n_large"),
        F.count_distinct("large_symbol").alias("n_symbols_large"),
    )
    return _include_all_columns(report, [*columns, "all"])


def describe(
    df: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per series and column."""
    summary_exprs = [
        f"struct(count({x}) AS n_values, avg({x}) AS mean_value, stddev({x}) AS std_value, collect_list({x}) AS known)"
        for x in (f"double({quoted(name)})" for name in columns)
    ]
    # Partial aggregation does not reduce shuffle size for collect_list, so it is cheaper to repartition first.
    summary_df = (
        df.repartition(*by.keys)
        .groupBy(*by.keys)
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
    )
    exploded_df = summary_df.select(
        *by.keys, F.posexplode("summaries").alias("column_no", "summary")
    )
    sorted_df = exploded_df.select(
        *by.keys, column_name(columns), "summary.*"
    ).withColumn("known", F.sort_array("known"))
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    return assign(
        sorted_df,
        {name: quantile("known", prob) for name, prob in probabilities.items()},
    ).drop("known")


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles over all rows with mergeable sketches. Relative rank error is at most 1 / ``accuracy``."""
    percentile_expr = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    quantiles_df = (
        cells(df, columns)
        .groupBy("column_no")
        .agg(F.count("value").alias("n_values"), percentile_expr.alias("marks"))
    )
    exploded_df = _include_all_columns(
        quantiles_df.select(column_name(columns), "n_values", "marks"), columns
    ).select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
    return exploded_df.select(
        "column_name",
        "pct",
        "n_values",
        F.get("marks", F.col("index")).alias("estimate"),
    )
