"""Incrementally update current bars, monthly candles and latest signals from a stream of downloads.

A bar may be restated years later, so there is no watermark. Since state never expires, it is kept in tables
rather than in the executors' state store. Each sink upserts a micro-batch into the stored bars, keeping the
latest version, and recomputes the affected derived rows. The sinks are idempotent, so replaying an
interrupted micro-batch causes neither data loss nor duplicates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.indicators import rsi_zone
from barloom.names import BAR_KEY
from barloom.operators.bars import get_current_bars, latest_versions
from barloom.operators.incremental import BAR_FIELDS, compute_panel_changes
from barloom.operators.indicators import IndicatorWindows
from barloom.operators.resampling import resample_monthly
from barloom.session import temporary_write_conf
from barloom.sources.landing import SCHEMAS
from barloom.sources.scratch import scratch_scope
from barloom.sources.store import MergedTable

SIGNAL_COLUMNS = ("close", "sma", "ema", "rsi", "macd", "macd_signal", "obv")

# A callback that receives the deduplicated bars of one micro-batch.
Sink = Callable[[DataFrame], object]


def read_download_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Read landed stock bars as a stream. ``path`` may be a directory that receives new files, or a single file."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    # The file source accepts a single file only as a glob pattern.
    pattern = f"{parent or '.'}/{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS["daily_bars"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start(
    downloads_df: DataFrame, checkpoint: str, *sinks: Sink, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch to the sinks. Restarts resume from ``checkpoint``.

    The query stops after processing all available data, unless given a trigger interval such as ``every='1 minute'``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_write_conf(batch_df.sparkSession), _cached(
            get_current_bars(batch_df).select(*BAR_FIELDS)
        ) as updates_df:
            for sink in sinks:
                sink(updates_df)

    writer = downloads_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def _upsert(table: MergedTable, rows: DataFrame) -> None:
    table.merge(rows)
    table.compact()


def make_bar_sink(bars_table: MergedTable) -> Sink:
    """Return a sink that upserts into a bars table versioned by ``fetched_at``, without looking up existing rows."""
    return lambda updates_df: _upsert(bars_table, updates_df)


def make_candle_sink(bars_table: MergedTable, candles_table: MergedTable) -> Sink:
    """Return a sink that upserts bars and recomputes the affected months, so no stale high or low remains."""

    def update_candles(updates_df: DataFrame) -> None:
        _upsert(bars_table, updates_df)
        join_keys = ["symbol", "month_end"]
        month_end = F.last_day("trade_date")
        affected_months_df = (
            updates_df.withColumn("month_end", month_end).select(join_keys).distinct()
        )
        versions_df = (
            bars_table.versions_for(updates_df)
            .withColumn("month_end", month_end)
            .join(affected_months_df, join_keys, "left_semi")
        )
        _upsert(candles_table, resample_monthly(bars_table.resolve(versions_df)))

    return update_candles


def make_latest_signals_sink(
    panel_table: MergedTable,
    signals_table: MergedTable,
    windows: IndicatorWindows = IndicatorWindows(),
) -> Sink:
    """Return a sink that incrementally updates the signal panel and upserts each affected symbol's latest row."""

    def update_signals(updates_df: DataFrame) -> None:
        existing_df = (
            panel_table.versions_for(updates_df) if panel_table.exists() else None
        )
        with scratch_scope():
            panel_table.merge(
                compute_panel_changes(
                    existing_df, updates_df, SIGNAL_COLUMNS, windows
                ).drop("action")
            )
        latest_df = latest_versions(panel_table.newest_part(), ["symbol"], "trade_date")
        _upsert(
            signals_table,
            latest_df.select(
                *BAR_KEY, "n_bars", *SIGNAL_COLUMNS, rsi_zone().alias("zone")
            ),
        )
        panel_table.compact()

    return update_signals


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so executor loss only recomputes the lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
