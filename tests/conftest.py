"""Shared fixtures: a Spark session, a small market dataset with edge cases, and cached job results."""

import contextlib
import os
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.plans import JOBS
from barloom.session import session_builder
from barloom.settings import Settings
from barloom.sources import scratch, store
from barloom.sources.store import Outputs
from tests.compare import run_sql
from tests.market import (
    make_bar_rows,
    build_market_data,
    make_downloads,
    append_landing_file,
    random_walk,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    builder = (
        session_builder()
        .master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "3")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
    )
    # Start Spark outside the repository so that workers cannot import the library, as on a real cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sql_settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the session configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def writes(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames passed to ``parquet_writer`` for stored and plain scratch tables during one test."""
    captured_dfs = []
    original_writer = scratch.parquet_writer
    for module in (scratch, store):
        monkeypatch.setattr(
            module,
            "parquet_writer",
            lambda rows: captured_dfs.append(rows) or original_writer(rows),
        )
    return captured_dfs


@pytest.fixture
def two_stocks(tmp_path: Path) -> str:
    """Return a data directory with daily bars for two synthetic stocks."""
    rows = [
        (symbol, date(2020, 1, 1) + timedelta(day), *row[2:])
        for seed, symbol in enumerate("AB")
        for day, row in enumerate(make_bar_rows(symbol, random_walk(seed, 90)))
    ]
    append_landing_file(tmp_path / "data", "daily_bars", make_downloads(rows))
    return str(tmp_path / "data")


class Market:
    """Runs each job at most once, so tests of its result and its saved outputs share a single run."""

    def __init__(self, spark: SparkSession, data_dir: Path, output_dir: Path):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._output_dir = output_dir
        self._results: dict[str, pa.Table] = {}

    def settings(self, job: str) -> Settings:
        return Settings(output_dir=str(self._output_dir / job))

    def result(self, job: str) -> pa.Table:
        if job not in self._results:
            self._results[job] = JOBS[job](
                self.spark, self.data_dir, self.settings(job)
            ).toArrow()
        return self._results[job]

    def frame(self, job: str) -> pd.DataFrame:
        return self.result(job).to_pandas()

    def outputs(self, job: str) -> Outputs:
        self.result(job)
        return Outputs(self.spark, self.settings(job).output_dir)

    def saved(self, job: str, table: str) -> pd.DataFrame:
        return self.outputs(job).table(table).read().toArrow().to_pandas()

    def sql(self, sql: str) -> pd.DataFrame:
        return run_sql(sql, self.data_dir).to_pandas()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the path of the smallest sample dataset."""
    if not (test_data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(test_data_dir) / "sf0.001"


@pytest.fixture(scope="session")
def market(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> Market:
    data_dir = tmp_path_factory.mktemp("market")
    build_market_data(samples, data_dir)
    return Market(spark, data_dir, tmp_path_factory.mktemp("outputs"))
