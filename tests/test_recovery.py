"""Tests that restarted and rerun jobs produce the same output as a single uninterrupted run."""

import dataclasses
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from barloom.names import BAR_KEY
from barloom.plans import indicators, live_sql
from barloom.settings import Settings
from barloom.sources.landing import table_path
from barloom.sources.store import MergedTable, Outputs
from barloom.streaming import bars as streaming
from tests.compare import assert_same_rows, column, run_sql
from tests.market import (
    FETCHED_AT,
    make_bar_rows,
    make_downloads,
    append_landing_file,
    random_walk,
)


def power_cut(*_, **__) -> None:
    raise OSError("power cut")


def test_stream_handles_sink_failure_late_data_and_duplicates(
    spark, tmp_path, monkeypatch
):
    outputs = Outputs(spark, str(tmp_path / "out"))
    data_dir = tmp_path / "in"
    bars_table = outputs.merged("bars", BAR_KEY, "fetched_at")
    candles_table = outputs.merged("candles", ["symbol", "month_end"])
    panel_table = outputs.merged("panel", BAR_KEY)
    signals_table = outputs.merged("board", ["symbol"])

    def run_stream() -> None:
        stream_df = streaming.read_download_stream(
            spark, table_path(data_dir, "daily_bars"), files_per_batch=1
        )
        sinks = streaming.make_candle_sink(
            bars_table, candles_table
        ), streaming.make_latest_signals_sink(panel_table, signals_table)
        streaming.start(
            stream_df, str(tmp_path / "checkpoint"), *sinks
        ).awaitTermination()

    initial_rows = [
        *make_bar_rows("A", [*random_walk(0, 10), 900.0, *random_walk(1, 60)]),
        *make_bar_rows("B", random_walk(2, 20)),
    ]
    append_landing_file(data_dir, "daily_bars", make_downloads(initial_rows))
    run_stream()

    restated_rows = make_bar_rows("A", [100.0, None], first=10) * 2
    append_landing_file(
        data_dir, "daily_bars", make_downloads(restated_rows, FETCHED_AT + timedelta(1))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(signals_table, "merge", power_cut)
        run_stream()

    stale_and_new_rows = [
        *make_bar_rows("A", [1.0], first=10),
        *make_bar_rows("C", [5.0], first=200),
    ]
    append_landing_file(
        data_dir,
        "daily_bars",
        make_downloads(stale_and_new_rows, FETCHED_AT - timedelta(300)),
    )
    run_stream()

    assert_same_rows(bars_table.read(), run_sql(live_sql.STREAM_BAR_UPSERT, data_dir))
    assert_same_rows(
        candles_table.read(), run_sql(live_sql.STREAM_MONTHLY_CANDLES, data_dir)
    )
    assert_same_rows(
        signals_table.read(), run_sql(live_sql.STREAM_LATEST_SIGNALS, data_dir)
    )


def test_running_stream_ingests_new_landing_files(spark, tmp_path):
    bars_table = Outputs(spark, str(tmp_path / "out")).merged(
        "bars", BAR_KEY, "fetched_at"
    )
    append_landing_file(
        tmp_path, "daily_bars", make_downloads(make_bar_rows("A", [1.0, 2.0]))
    )
    stream_df = streaming.read_download_stream(
        spark, table_path(tmp_path, "daily_bars"), files_per_batch=1
    )
    query = streaming.start(
        stream_df,
        str(tmp_path / "checkpoint"),
        streaming.make_bar_sink(bars_table),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        append_landing_file(
            tmp_path,
            "daily_bars",
            make_downloads(make_bar_rows("A", [3.0]), FETCHED_AT + timedelta(1)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(bars_table.read(), "close") == [3.0, 2.0]


@pytest.mark.parametrize("run", [indicators.incremental_indicators])
def test_rerun_is_idempotent_and_writes_nothing(market, monkeypatch, run):
    first_result = market.result(run.__name__)
    monkeypatch.setattr(MergedTable, "_write", power_cut)
    assert_same_rows(
        run(market.spark, market.data_dir, market.settings(run.__name__)), first_result
    )


def test_long_window_updates_write_only_changed_rows_and_match_full_rebuild(
    spark, tmp_path
):
    settings = Settings(
        output_dir=str(tmp_path / "out"), sma_rows=100, ema_span=100, rsi_rows=120
    )
    table = Outputs(spark, settings.output_dir).merged("incremental_panel", BAR_KEY)
    initial_fetched_at = settings.second_load_from - timedelta(9)
    append_landing_file(
        tmp_path,
        "daily_bars",
        make_downloads(
            [
                *make_bar_rows("A", random_walk(0, 200)),
                *make_bar_rows("B", random_walk(1, 200)),
            ],
            initial_fetched_at,
        ),
    )
    append_landing_file(
        tmp_path,
        "daily_bars",
        make_downloads(make_bar_rows("A", random_walk(2, 40), first=180)),
    )
    indicators.incremental_indicators(spark, str(tmp_path), settings)
    append_landing_file(
        tmp_path,
        "daily_bars",
        make_downloads(
            make_bar_rows("A", random_walk(3, 8), first=217),
            initial_fetched_at + timedelta(1),
        ),
    )
    indicators.incremental_indicators(spark, str(tmp_path), settings)

    assert [spark.read.parquet(part).count() for part in table.locations()] == [
        400,
        40,
        5,
    ]
    rebuilt_df = indicators.indicator_panel(spark, str(tmp_path), settings)
    assert_same_rows(table.read().select(rebuilt_df.columns), rebuilt_df, tolerance=0)
    assert column(rebuilt_df, "sma")[98:100] == [
        None,
        pytest.approx(random_walk(0, 200)[:100].mean()),
    ]
