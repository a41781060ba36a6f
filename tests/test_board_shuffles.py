"""Tests that the latest-signals table is updated without shuffling or caching the underlying panel."""

from pyspark.sql import functions as F

from barloom.names import BAR_KEY
from barloom.sources.store import Outputs
from barloom.streaming.bars import make_latest_signals_sink
from tests.market import FETCHED_AT, bars
from tests.plans import get_operator_columns, get_plan_text


def test_latest_signals_are_read_from_newly_written_part(spark, tmp_path, writes):
    outputs = Outputs(spark, str(tmp_path))
    panel_table = outputs.merged("panel", BAR_KEY)
    signals_table = outputs.merged("board", ["symbol"])
    make_latest_signals_sink(panel_table, signals_table)(
        bars(spark, A=[1, 2], B=[3]).withColumn("fetched_at", F.lit(FETCHED_AT))
    )
    assert len(
        get_operator_columns(writes[0])
    ) == 1 and "InMemoryRelation" not in get_plan_text(writes[0])
    assert sorted(
        signals_table.read().select("symbol", "n_bars", "close").collect()
    ) == [("A", 2, 2), ("B", 1, 3)]
