"""Stationarity and cointegration tests.

Each series is packed once into a single row of arrays. Pairwise tests split targets and partners into blocks
and process them as tiles, where a tile is one target block and one partner block. Series are shuffled rather
than pairs, and tile size is bounded regardless of input size, so no broadcast is needed.
"""

import math
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.sql import assign, double
from barloom.functions.timeline import SeriesSpec
from barloom.kernels.unit_root import engle_granger_test, adf_test
from barloom.operators.grouped import apply_per_group

Alignment = Literal["date", "tail"]

# MacKinnon (2010) critical values as polynomial coefficients in 1 / T, keyed by number of series.
CRITICAL_VALUES = {
    1: {
        "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
        "crit_5": (-2.86154, -2.8903, -4.234, -40.04),
        "crit_10": (-2.56677, -1.5384, -2.809),
    },
    2: {
        "crit_1": (-3.89644, -10.9519, -33.527),
        "crit_5": (-3.33613, -6.1101, -6.823),
        "crit_10": (-3.04445, -4.2412, -2.72),
    },
}
# Output columns for each tested pair, with their Spark SQL types.
MEASURES = {
    "n_obs": "bigint",
    "lags": "int",
    "t_stat": "double",
    "p_value": "double",
    "n_mismatched": "bigint",
}
TEST_COLUMNS = ("n_obs", "lags", "t_stat", "p_value", "crit_1", "crit_5", "crit_10")
SERIES_PREFIX = "exo:"
# A fit is treated as perfect at or below this residual variance ratio; its spread is only rounding noise.
PERFECT_FIT = 1.49e-6

# Average number of series per block. With six years of closes, a full tile is about 40 MB and takes two minutes.
BLOCK_SERIES = 1024
# Number of partners per batch, chosen so that their arrays fit in the CPU cache.
BATCH_SERIES = 48
MAX_TASKS = 100_000
# Series replicated to more tiles than this are repartitioned before being fully exploded.
MAX_COPIES_PER_TASK = 256


def pack_closes(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Collect each series' non-null closes into one row of ``name`` and date-sorted ``days`` and ``closes`` arrays.

    ``df`` has one row per series and date, so array length is bounded by the number of dates.
    """
    point = F.when(
        F.isnotnull("close"), F.struct(F.unix_date("trade_date").alias("day"), "close")
    )
    packed_df = df.groupBy(key).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return packed_df.select(key, "points.day", "points.close").toDF(
        "name", "days", "closes"
    )


def with_series_prefix(series_df: DataFrame) -> DataFrame:
    """Prefix the names of packed external series to avoid collisions with stock symbols."""
    return series_df.withColumn("name", F.concat(F.lit(SERIES_PREFIX), "name"))


def _with_critical_values(
    results_df: DataFrame, n_series: int, sample_size_sql: str
) -> DataFrame:
    size_sql = f"if(p_value IS NOT NULL, {sample_size_sql}, NULL)"
    critical_value_exprs = {
        name: " + ".join(
            f"{double(coef)} * pow({size_sql}, {-power})"
            for power, coef in enumerate(coefs)
        )
        for name, coefs in CRITICAL_VALUES[n_series].items()
    }
    return assign(results_df, critical_value_exprs)


def run_adf_tests(series_df: DataFrame) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each packed series, with a constant and AIC lag selection.

    Series that are too short, constant or perfectly predictable are returned with null results.
    """

    @F.arrow_udf("array<double>")
    def adf_udf(closes: pa.Array) -> pa.Array:
        results = [
            adf_test(series_closes.values.to_numpy()) for series_closes in closes
        ]
        return pa.array(results, pa.list_(pa.float64()), from_pandas=True)

    result_col = F.col("outcome")
    results_df = series_df.withColumn("outcome", adf_udf("closes")).select(
        "name",
        F.size("closes").cast("bigint").alias("n_obs"),
        result_col[0].cast("int").alias("lags"),
        result_col[1].alias("t_stat"),
        result_col[2].alias("p_value"),
    )
    return _with_critical_values(results_df, 1, "n_obs - 1 - lags")


def run_cointegration_tests(
    targets: DataFrame,
    partners: DataFrame,
    *,
    align: Alignment = "date",
    below: float | None = None,
    sizes: tuple[int, int] | None = None,
    block_series: int = BLOCK_SERIES,
) -> DataFrame:
    """Run Engle-Granger tests of each packed target (the dependent series) against each differently named partner.

    ``align='date'`` matches closes by date. ``align='tail'`` matches them by position from the end and
    reports the number of date mismatches in ``n_mismatched``. If ``below`` is set, each task returns only
    pairs with a smaller p-value. Both inputs are counted unless ``sizes`` provides their row counts.
    """
    if align not in ("date", "tail"):
        raise ValueError(f"align must be 'date' or 'tail', not {align!r}")
    n_targets, n_partners = sizes or (targets.count(), partners.count())
    parallelism = targets.sparkSession.sparkContext.defaultParallelism
    grid_cols = max(math.ceil(n_partners / block_series), 1)
    grid_rows = max(math.ceil(n_targets / block_series), 1)
    # Create at least one tile per core. Halving the longer side of each tile minimises replication.
    while grid_rows * grid_cols < parallelism:
        grid_rows, grid_cols = (
            (2 * grid_rows, grid_cols)
            if n_targets / grid_rows > n_partners / grid_cols
            else (grid_rows, 2 * grid_cols)
        )

    target_tiles_df = assign(
        _replicate_blocks(targets, grid_rows, grid_cols),
        {"tile": f"block * {grid_cols} + copy", "is_target": "true"},
    )
    partner_tiles_df = assign(
        _replicate_blocks(partners, grid_cols, grid_rows),
        {"tile": f"copy * {grid_cols} + block", "is_target": "false"},
    )
    # The tests are CPU-bound, so distribute tiles round-robin instead of letting Spark size partitions by bytes.
    n_tasks = min(grid_rows * grid_cols, MAX_TASKS)
    tiles_df = assign(
        target_tiles_df.unionByName(partner_tiles_df),
        {"task": f"int(tile % {n_tasks})"},
    ).repartitionById(n_tasks, "task")

    name_type = targets.schema["name"].dataType.simpleString()
    result_schema = f"target {name_type}, partner {name_type}, " + ", ".join(
        map(" ".join, MEASURES.items())
    )
    results_df = apply_per_group(
        tiles_df,
        ["task", "tile"],
        lambda tile: _test_tile(tile, align, below),
        result_schema,
    )
    return _with_critical_values(results_df.drop("task", "tile"), 2, "n_obs - 1")


def _replicate_blocks(series_df: DataFrame, blocks: int, copies: int) -> DataFrame:
    """Hash each series to a ``block`` and replicate it with a zero-based ``copy`` index."""
    chunk_start_sql = (
        f"explode(sequence(0L, {copies - 1}L, {MAX_COPIES_PER_TASK}L)) AS first"
    )
    chunks_df = series_df.selectExpr(
        "name",
        "days",
        "closes",
        f"pmod(xxhash64(name), {blocks}) AS block",
        chunk_start_sql,
    )
    if copies > MAX_COPIES_PER_TASK:
        chunks_df = chunks_df.repartition(
            min(blocks * math.ceil(copies / MAX_COPIES_PER_TASK), MAX_TASKS),
            "name",
            "first",
        )
    copy_index_sql = (
        f"explode(sequence(first, least(first + {MAX_COPIES_PER_TASK}, {copies}) - 1))"
    )
    return assign(chunks_df, {"copy": copy_index_sql}).drop("first")


class _Series(NamedTuple):
    """A series as NumPy arrays. ``slots`` is the alignment key: the day, or the offset from the end."""

    slots: np.ndarray
    days: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(
        cls, days: pa.ListScalar, closes: pa.ListScalar, align: Alignment
    ) -> "_Series":
        epoch_days = days.values.to_numpy()
        return cls(
            epoch_days if align == "date" else np.arange(-len(epoch_days), 0),
            epoch_days,
            closes.values.to_numpy(),
        )


def _test_batch(
    targets: list[_Series], partners: list[_Series], align: Alignment
) -> np.ndarray:
    """Test every target against a batch of partners, returning ``MEASURES`` indexed by (measure, target, partner)."""
    slots = np.unique(np.concatenate([partner.slots for partner in partners]))
    days, closes = np.full((2, len(partners), len(slots)), np.nan)
    for row, partner in enumerate(partners):
        slot_idx = slots.searchsorted(partner.slots)
        days[row, slot_idx], closes[row, slot_idx] = partner.days, partner.closes

    results = np.zeros((len(MEASURES), len(targets), len(partners)))
    for row, target in enumerate(targets):
        _, partner_idx, target_idx = np.intersect1d(
            slots, target.slots, assume_unique=True, return_indices=True
        )
        results[:-1, row] = engle_granger_test(
            target.closes[target_idx], closes.take(partner_idx, axis=1)
        )
        if align == "tail":
            results[-1, row] = np.sum(
                abs(days[:, partner_idx] - target.days[target_idx]) > 0, axis=1
            )
    return results


def _test_tile(tile: pa.Table, align: Alignment, below: float | None) -> dict:
    series = [
        _Series.of(days, closes, align)
        for days, closes in zip(tile["days"], tile["closes"], strict=True)
    ]
    is_target = tile["is_target"].to_numpy()
    target_rows = np.flatnonzero(is_target)
    # Sort partners by length to minimise padding within each batch.
    partner_rows = np.array(
        sorted(np.flatnonzero(~is_target), key=lambda row: len(series[row].days)),
        dtype=int,
    )

    targets = [series[row] for row in target_rows]
    partners = [series[row] for row in partner_rows]
    results = np.zeros((len(MEASURES), len(targets), len(partners)))
    for start in range(0, len(partners), BATCH_SERIES):
        batch = slice(start, start + BATCH_SERIES)
        results[:, :, batch] = _test_batch(targets, partners[batch], align)

    measures = dict(zip(MEASURES, results, strict=True))
    names = tile["name"].to_numpy()
    pair_mask = names[target_rows, None] != names[partner_rows]
    if below is not None:
        pair_mask &= measures["p_value"] < below
    target_idx, partner_idx = pair_mask.nonzero()
    pairs = {
        "target": names[target_rows[target_idx]],
        "partner": names[partner_rows[partner_idx]],
    }
    return pairs | {name: values[pair_mask] for name, values in measures.items()}


def with_cointegrated_flag(
    results_df: DataFrame, significance: float = 0.05
) -> DataFrame:
    """Add a ``cointegrated`` flag, which is false if the test could not be run."""
    return results_df.withColumn(
        "cointegrated", F.coalesce(F.col("p_value") < significance, F.lit(False))
    )


def with_mutual_flag(pairs_df: DataFrame) -> DataFrame:
    """Add a ``mutual`` flag that is true if the reversed pair is also present. The test is not symmetric."""
    pair_window = Window.partitionBy(
        F.least("target", "partner"), F.greatest("target", "partner")
    )
    return pairs_df.withColumn("mutual", F.count("*").over(pair_window) == 2)


def compute_pair_spreads(pairs_df: DataFrame) -> DataFrame:
    """Return both closes, the OLS fit of ``src`` on ``dst``, and the spread and z-score per pair and common date.

    ``pairs_df`` contains ``src`` and ``dst``, each with its packed ``_days`` and ``_closes`` arrays.
    """
    close_maps = (
        F.map_from_arrays(f"{side}_days", f"{side}_closes") for side in ("src", "dst")
    )
    closes_by_day = F.map_zip_with(
        *close_maps,
        lambda _, src, dst: F.struct(src.alias("src_close"), dst.alias("dst_close")),
    )
    daily_df = pairs_df.select(
        "src", "dst", F.explode(closes_by_day).alias("day", "closes")
    )
    aligned_df = daily_df.select(
        "src", "dst", F.date_from_unix_date("day").alias("trade_date"), "closes.*"
    ).dropna()

    pair_window = SeriesSpec(("src", "dst")).whole
    ols_exprs = {
        "hedge_ratio": f"regr_slope(src_close, dst_close) {pair_window}",
        "intercept": f"regr_intercept(src_close, dst_close) {pair_window}",
    }
    spreads_df = assign(
        assign(aligned_df, ols_exprs),
        {"spread": "src_close - intercept - hedge_ratio * dst_close"},
    )
    has_residual_variance = f"var_pop(spread) {pair_window} > {double(PERFECT_FIT)} * var_pop(src_close) {pair_window}"
    return assign(
        spreads_df,
        {
            "z_score": f"if({has_residual_variance}, try_divide(spread, stddev_pop(spread) {pair_window}), NULL)"
        },
    )
