"""Tests that batched table writes are atomic and need scratch space for only one batch at a time."""

from functools import partial

import pytest
from pyspark.sql import DataFrame

from barloom.operators import ridge
from barloom.plans import inputs
from barloom.plans.feature_tables import FeatureTables
from barloom.settings import Settings
from barloom.sources import buckets, scratch
from barloom.sources.store import Outputs, Table
from tests.compare import assert_same_rows
from tests.market import make_bar_rows, make_downloads, append_landing_file, random_walk

SYMBOLS = "ABCDEF"


@pytest.fixture
def six_stocks(tmp_path) -> str:
    """Create a data directory with daily bars for six synthetic stocks and return its path."""
    rows = [
        row
        for seed, symbol in enumerate(SYMBOLS)
        for row in make_bar_rows(symbol, random_walk(seed, 70))
    ]
    append_landing_file(tmp_path / "data", "daily_bars", make_downloads(rows))
    return str(tmp_path / "data")


def force_two_batches(spark, monkeypatch) -> None:
    monkeypatch.setattr(
        inputs, "bucket_count", lambda *_: 2 * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("per_core", "n_turns"), [(1, 1), (3, 3), (1000, buckets.MAX_BATCHES)]
)
def test_every_symbol_belongs_to_exactly_one_batch(spark, per_core, n_turns):
    batch_filters = buckets.get_bucket_batch_filters(
        spark, per_core * spark.sparkContext.defaultParallelism
    )
    match_flags = (
        spark.range(200)
        .selectExpr("string(nullif(id, 0)) AS symbol")
        .select(*batch_filters)
        .collect()
    )
    assert len(batch_filters) == n_turns and {sum(row) for row in match_flags} == {1}


def test_failure_between_batches_preserves_previous_table_version(spark, tmp_path):
    def raise_os_error() -> DataFrame:
        raise OSError("power cut")

    table = Table(spark, str(tmp_path))
    table.replace(
        [
            partial(spark.range, 0, 2),
            partial(spark.range, 0),
            partial(spark.range, 2, 5),
        ],
        tag="whole",
    )
    with pytest.raises(OSError, match="power cut"):
        table.replace([partial(spark.range, 7, 9), raise_os_error], tag="half")
    assert table.tag() == "whole" and sorted(
        row.id for row in table.read().collect()
    ) == [0, 1, 2, 3, 4]


def test_unscaled_table_materializes_one_panel_batch_at_a_time(
    spark, six_stocks, tmp_path, monkeypatch
):
    def build_unscaled(output_name: str) -> DataFrame:
        outputs = Outputs(spark, str(tmp_path / output_name))
        return FeatureTables(
            outputs, six_stocks, Settings(targets=("A",)), "secondary"
        ).unscaled()

    def materialize_and_count(*args) -> DataFrame:
        materialized_df = buckets.materialize_by_symbol(*args)
        scratch_row_counts.append(
            spark.read.parquet(*map(str, tmp_path.glob("barloom-panel-*/rows"))).count()
        )
        return materialized_df

    # Clean only two features to keep the query plans small.
    monkeypatch.setattr(
        "barloom.plans.feature_tables.FEATURE_COLUMNS", ("close_lag_1", "rsi_lag_std")
    )
    single_batch_df = build_unscaled("at_once")
    scratch_row_counts = []
    force_two_batches(spark, monkeypatch)
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(inputs, "materialize_by_symbol", materialize_and_count)
    assert_same_rows(build_unscaled("in_turns"), single_batch_df, tolerance=0)
    assert max(scratch_row_counts) < sum(scratch_row_counts) == 5 * 70 and not list(
        tmp_path.glob("barloom-panel-*")
    )
