"""Incremental updates to a stored indicator panel, without recomputing its full history.

A new or restated bar only affects its symbol's rows from that date onward. Rolling windows need only a short
lookback before that date, and running values resume from the last lookback row. The stored panel therefore
keeps each bar's ``fetched_at`` and running state alongside the indicators.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions import indicators as formulas
from barloom.functions.sql import assign
from barloom.functions.timeline import BY_SYMBOL
from barloom.kernels.smoothing import exponential_moving_average
from barloom.names import BAR_COLUMNS, BAR_KEY, PANEL_COLUMNS
from barloom.operators.bars import latest_versions
from barloom.operators.grouped import with_series_columns
from barloom.operators.indicators import (
    MACD_SPANS,
    IndicatorWindows,
    indicator_panel,
    with_formulas,
)
from barloom.sources.scratch import materialize

BAR_FIELDS = (*BAR_KEY, *BAR_COLUMNS, "fetched_at")
EMA_STATE_COLUMNS = ("ema", "ema_fast", "ema_slow", "macd_signal")
# Row number within the series, row number of the last non-null close, and OBV carried forward over null volumes.
RUNNING_TOTAL_COLUMNS = ("n_bars", "last_close_no", "obv_total")


def compute_panel_changes(
    stored_df: DataFrame | None,
    incoming_df: DataFrame,
    columns: Sequence[str] = PANEL_COLUMNS,
    windows: IndicatorWindows = IndicatorWindows(),
) -> DataFrame:
    """Return the panel rows to upsert for deduplicated incoming bars; ``action`` is 'insert' or 'update'.

    ``stored_df`` holds this function's previous results, versioned by ``part_no``, or is None on the initial load.
    An incoming bar never overwrites a newer stored version, so loads are idempotent and may arrive out of order.
    """
    if stored_df is None:
        null_state = dict.fromkeys(EMA_STATE_COLUMNS, "double(NULL)") | dict.fromkeys(
            RUNNING_TOTAL_COLUMNS, "bigint(NULL)"
        )
        bars_df = assign(
            incoming_df.select(*BAR_FIELDS), {"action": "'insert'"} | null_state
        )
    else:
        bars_df = _get_rows_to_recompute(stored_df, incoming_df, windows.lookback)

    resume_emas = partial(_resume_emas, ema_span=windows.ema_span)
    ema_df = with_series_columns(
        bars_df,
        BY_SYMBOL,
        resume_emas,
        ", ".join(f"{name} double" for name in EMA_STATE_COLUMNS),
    )
    running_window = BY_SYMBOL.so_far
    obv_delta_sql = f"sum(if(action IS NOT NULL, coalesce(direction * volume, 0), 0)) {running_window}"
    state_formulas = [
        {
            "macd": "ema_fast - ema_slow",
            "n_bars": f"coalesce(max(n_bars) {running_window}, 0) + count(action) {running_window}",
        },
        {
            "macd_hist": "macd - macd_signal",
            "last_close_no": f"max(coalesce(last_close_no, if(close IS NOT NULL, n_bars, 0))) {running_window}",
            "obv_total": f"coalesce(last(obv_total, true) {running_window}, 0) + {obv_delta_sql}",
        },
    ]
    output_columns = list(
        dict.fromkeys(
            [
                "action",
                *BAR_COLUMNS,
                *columns,
                "fetched_at",
                *EMA_STATE_COLUMNS,
                *RUNNING_TOTAL_COLUMNS,
            ]
        )
    )
    panel_df = indicator_panel(
        with_formulas(ema_df, formulas.on_balance_volume(), state_formulas),
        output_columns,
        windows,
    )
    return assign(panel_df, {"obv": "if(volume IS NOT NULL, obv_total, NULL)"}).filter(
        F.isnotnull("action")
    )


def first_dates(df: DataFrame) -> DataFrame:
    """Return each symbol's earliest date as ``since``.

    The result is materialised so that Spark knows its size up front and can plan a join without shuffling the panel.
    """
    return materialize(
        df.groupBy("symbol").agg(F.min("trade_date").alias("since")), "first-dates"
    )


def _get_rows_to_recompute(
    stored_df: DataFrame, incoming_df: DataFrame, lookback: int
) -> DataFrame:
    """Return each affected symbol's bars from its earliest incoming date onward, plus the stored lookback rows."""
    history_df = stored_df.select(
        *BAR_FIELDS, *EMA_STATE_COLUMNS, *RUNNING_TOTAL_COLUMNS, "part_no"
    ).join(first_dates(incoming_df), "symbol")
    is_affected = F.col("trade_date") >= F.col("since")

    # Spark pushes this rank limit into every scan task, so older history is never shuffled.
    recency_rank = F.dense_rank().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    recent_df = (
        history_df.filter(~is_affected)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= lookback)
    )
    lookback_df = latest_versions(recent_df, BAR_KEY, "part_no")

    versions_df = history_df.filter(is_affected).select(
        *BAR_FIELDS, F.lit(True).alias("is_saved")
    )
    versions_df = versions_df.unionByName(
        incoming_df.select(*BAR_FIELDS, F.lit(False).alias("is_saved"))
    )
    action = F.when(F.bool_or("is_saved"), "update").otherwise("insert").alias("action")
    affected_df = latest_versions(versions_df, BAR_KEY, "fetched_at", action).drop(
        "is_saved"
    )
    return lookback_df.drop("since", "age", "part_no").unionByName(
        affected_df, allowMissingColumns=True
    )


def _resume_emas(series: pa.Table, ema_span: int) -> dict:
    n_lookback = series["action"].null_count
    state = {
        name: series[name][n_lookback - 1].as_py() if n_lookback else None
        for name in (*EMA_STATE_COLUMNS, *RUNNING_TOTAL_COLUMNS)
    }
    n_trailing_nulls = state["n_bars"] - state["last_close_no"] if n_lookback else 0
    closes, (fast_span, slow_span, signal_span) = (
        series["close"].to_numpy()[n_lookback:],
        MACD_SPANS,
    )

    spans = {"ema": ema_span, "ema_fast": fast_span, "ema_slow": slow_span}
    emas = {
        name: exponential_moving_average(closes, span, state[name], n_trailing_nulls)
        for name, span in spans.items()
    }
    emas["macd_signal"] = exponential_moving_average(
        emas["ema_fast"] - emas["ema_slow"], signal_span, state["macd_signal"]
    )
    return {
        name: np.concatenate([series[name].to_numpy()[:n_lookback], values])
        for name, values in emas.items()
    }
