"""Pearson correlation matrices in long format, using pairwise-complete observations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import varies
from barloom.functions.sql import to_double_array
from barloom.functions.timeline import BY_SYMBOL, SeriesSpec
from barloom.kernels.regression import centre_masked
from barloom.operators.grouped import apply_per_group, to_matrix

# Columns with a standard deviation below this are treated as constant and get a null correlation.
FLAT = 1e-9


def series_correlations(
    rows: DataFrame, columns: Sequence[str], by: SeriesSpec = BY_SYMBOL
) -> DataFrame:
    """Return ``n_obs`` and ``correlation`` per series and column pair, with ``column_a`` < ``column_b``.

    Processing each series as a matrix avoids exploding every row into hundreds of column pairs.
    """
    names = sorted(columns)
    a_idx, b_idx = np.triu_indices(len(names), k=1)

    def compute_correlations(series: pa.Table) -> dict:
        values = np.ascontiguousarray(to_matrix(series["values"]).T)
        column_results = [
            _correlate(values[index], values[index + 1 :])
            for index in range(len(names))
        ]
        counts, correlations = map(np.concatenate, zip(*column_results, strict=True))
        labels = pa.array(names)
        return {
            "column_a": labels.take(a_idx),
            "column_b": labels.take(b_idx),
            "n_obs": counts,
            "correlation": correlations,
        }

    result_schema = "column_a string, column_b string, n_obs bigint, correlation double"
    return apply_per_group(
        rows.select(*by.keys, to_double_array(names).alias("values")),
        by.keys,
        compute_correlations,
        result_schema,
    )


def _correlate(
    column: np.ndarray, other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    valid_mask = ~np.isnan(column) & ~np.isnan(other_columns)
    n_obs = valid_mask.sum(axis=1)
    a = centre_masked(column, valid_mask)
    b = centre_masked(other_columns, valid_mask)
    sum_sq_a = np.vecdot(a, a)
    sum_sq_b = np.vecdot(b, b)
    has_variance = (n_obs >= 2) & (np.minimum(sum_sq_a, sum_sq_b) >= FLAT**2 * n_obs)
    return n_obs, np.clip(
        np.vecdot(a, b) / np.sqrt(np.where(has_variance, sum_sq_a * sum_sq_b, np.nan)),
        -1,
        1,
    )


def pooled_correlations(
    long_df: DataFrame, key_col: str, name_col: str, value_col: str
) -> DataFrame:
    """Compute one correlation matrix from long-format input of any size, with one value per row key and column name.

    ``column_a`` sorts before ``column_b``. The aggregates are partially computed before the shuffle. The
    correlation is null if either column is constant over the pairwise-complete rows.
    """
    left_df, right_df = (
        long_df.select(key_col, name_col, value_col).toDF(
            f"key_{side}", f"column_{side}", side
        )
        for side in "ab"
    )
    pairs_df = left_df.join(right_df, F.expr("key_a <=> key_b AND column_a < column_b"))
    both_not_null = F.isnotnull("a") & F.isnotnull("b")
    both_vary = varies(F.when(both_not_null, F.col("a"))) & varies(
        F.when(both_not_null, F.col("b"))
    )
    pearson_r = F.try_divide(
        F.regr_sxy("a", "b"), F.sqrt(F.regr_sxx("a", "b") * F.regr_syy("a", "b"))
    )
    matrix_df = pairs_df.groupBy("column_a", "column_b").agg(
        F.count_if(both_not_null).alias("n_obs"),
        F.when(both_vary, pearson_r).alias("r"),
    )
    return matrix_df.withColumn(
        "correlation", F.when(F.abs("r") > 1, F.signum("r")).otherwise(F.col("r"))
    ).drop("r")
