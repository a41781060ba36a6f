"""Streaming jobs. Each processes all available input files and returns its output table.

With a fixed ``output_dir``, the next run resumes from the checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.names import BAR_KEY
from barloom.plans.registry import saving_job
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.landing import table_path
from barloom.sources.store import Outputs
from barloom.streaming import bars as streaming


def _process_available_downloads(
    outputs: Outputs,
    stream_name: str,
    data_dir: str,
    settings: Settings,
    sink: streaming.Sink,
) -> None:
    downloads = streaming.read_download_stream(
        outputs.spark, table_path(data_dir, "daily_bars"), settings.files_per_batch
    )
    streaming.start(
        downloads, f"{outputs.path}/{stream_name}/checkpoint", sink
    ).awaitTermination()


@saving_job
def stream_bar_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert incoming downloads into a table of current bars, handling late and out-of-order data."""
    outputs = Outputs(spark, settings.output_dir)
    bars_table = outputs.merged("live_bars/bars", BAR_KEY, "fetched_at")
    _process_available_downloads(
        outputs, "live_bars", data_dir, settings, streaming.make_bar_sink(bars_table)
    )
    return bars_table.read()


@saving_job
def stream_monthly_candles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain monthly candles as downloads arrive, recomputing a month when one of its daily bars is restated."""
    outputs = Outputs(spark, settings.output_dir)
    bars_table = outputs.merged("live_candles/bars", BAR_KEY, "fetched_at")
    candles_table = outputs.merged("live_candles/candles", ["symbol", "month_end"])
    _process_available_downloads(
        outputs,
        "live_candles",
        data_dir,
        settings,
        streaming.make_candle_sink(bars_table, candles_table),
    )
    return candles_table.read()


@saving_job
def stream_latest_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a table of each symbol's latest indicators and RSI zone as downloads arrive."""
    outputs = Outputs(spark, settings.output_dir)
    # Each window configuration has its own tables and checkpoint, so a new one reprocesses all input files.
    stream_name = "live_signals/" + "-".join(map(str, settings.windows))
    panel_table = outputs.merged(f"{stream_name}/panel", BAR_KEY)
    signals_table = outputs.merged(f"{stream_name}/board", ["symbol"])
    _process_available_downloads(
        outputs,
        stream_name,
        data_dir,
        settings,
        streaming.make_latest_signals_sink(
            panel_table, signals_table, settings.windows
        ),
    )
    return signals_table.read()
