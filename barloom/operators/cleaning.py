"""Clean and impute values within each series. These operators never add dates or carry values across series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.sql import (
    assign,
    count_matching_columns,
    double,
    finite,
    quoted,
    transform_columns,
)
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.operators.columns import drop_missing

# Replaces zero and negative values so that logarithms are defined.
POSITIVE_FLOOR = 1e-10


def _nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    float_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype in ("float", "double") and name in columns
    ]
    return transform_columns(rows, float_cols, finite)


def fill_gaps(
    rows: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Forward-fill gaps (null, NaN or infinite values), then backfill any leading gaps.

    Leading gaps always take the series' first non-null value, so a single sort serves both fills.
    """
    nullified_df = _nullify_non_finite(rows, columns)
    return transform_columns(
        nullified_df,
        columns,
        lambda x: f"coalesce(last({x}, true) {by.so_far}, first({x}, true) {by.whole})",
    )


def interpolate_gaps(
    rows: DataFrame,
    columns: Sequence[str],
    by: SeriesSpec = BY_SYMBOL,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Linearly interpolate gaps (null, NaN or infinite values) by row position, casting ``columns`` to double.

    Leading and trailing gaps take the nearest value. With ``sparse``, only rows with a gap and their neighbours go
    through the interpolation windows. The result is the same, and faster for a wide table with few gaps, but
    ``rows`` is scanned twice.
    """
    neighbour_exprs, fill_exprs = {}, {}
    for i, name in enumerate(columns):
        x, prev_col, next_col = f"double({quoted(name)})", f"_before_{i}", f"_after_{i}"
        point = f"if({x} IS NULL, NULL, named_struct('row', _row, 'value', {x}))"
        neighbour_exprs |= {
            prev_col: f"last({point}, true) {by.so_far}",
            next_col: f"lead({point}) IGNORE NULLS {by.over()}",
        }
        interpolated = f"{prev_col}.value + try_divide(({next_col}.value - {prev_col}.value) * (_row - {prev_col}.row), {next_col}.row - {prev_col}.row)"
        fill_exprs[name] = (
            f"coalesce({x}, {interpolated}, {prev_col}.value, {next_col}.value)"
        )

    def interpolate(numbered_df: DataFrame) -> DataFrame:
        return reduce(assign, [neighbour_exprs, fill_exprs], numbered_df).drop(
            "_row", *neighbour_exprs
        )

    nullified_df = _nullify_non_finite(rows, columns)
    if not sparse:
        return interpolate(assign(nullified_df, {"_row": by.row_number}))
    flag_exprs = [
        {
            "_has_gap": " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
            or "false"
        },
        {
            "_row": by.row_number,
            "_near_gap": f"max(_has_gap) {by.over('ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING')}",
        },
    ]
    interpolated_df = (
        interpolate(reduce(assign, flag_exprs, nullified_df).filter("_near_gap"))
        .filter("_has_gap")
        .drop("_has_gap", "_near_gap")
    )
    return transform_columns(
        drop_missing(nullified_df, columns), columns, lambda x: f"double({x})"
    ).unionByName(interpolated_df)


def floor_nonpositive(
    rows: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Replace non-positive values with ``POSITIVE_FLOOR``, optionally counting them per row in ``count_as``."""
    if count_as:
        rows = rows.withColumn(
            count_as, count_matching_columns(columns, lambda x: f"{x} <= 0")
        )
    return transform_columns(
        rows, columns, lambda x: f"if({x} <= 0, {double(POSITIVE_FLOOR)}, double({x}))"
    )


def nullify_large_values(
    rows: DataFrame, columns: Sequence[str], limit: float, count_as: str | None = None
) -> DataFrame:
    """Replace infinities, NaN and values above ``limit`` with null, for later filling or interpolation.

    Finite negative values are kept. NaN is treated as missing rather than too large, so the optional count excludes it.
    """
    if count_as:
        n_too_large = count_matching_columns(
            columns, lambda x: f"NOT ({_is_within_limit(x, limit)} OR isnan({x}))"
        )
        rows = rows.withColumn(count_as, n_too_large)
    return transform_columns(
        rows,
        columns,
        lambda x: f"if({_is_within_limit(x, limit)}, double({x}), double(NULL))",
    )


def _is_within_limit(x: str, limit: float) -> str:
    return f"{x} > double('-inf') AND {x} <= {double(limit)}"
