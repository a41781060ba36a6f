"""Tests that a stored panel is written and updated without shuffling its wide rows."""

from pyspark.sql import functions as F

from barloom.names import BAR_KEY
from barloom.operators.incremental import compute_panel_changes
from barloom.sources.store import MergedTable
from tests.market import FETCHED_AT, bars
from tests.plans import get_operator_columns


def test_initial_load_shuffles_bars_once_and_never_shuffles_indicators(
    spark, tmp_path, writes
):
    incoming_df = bars(spark, A=[1, 2], B=[3]).withColumn(
        "fetched_at", F.lit(FETCHED_AT)
    )
    assert (
        MergedTable(spark, str(tmp_path), BAR_KEY)
        .replace(compute_panel_changes(None, incoming_df))
        .count()
        == 3
    )
    (shuffled_columns,) = get_operator_columns(writes[-1])
    assert "rsi" not in shuffled_columns
