"""Tests that table writes compress their output and clean up shuffle files."""

import time
from pathlib import Path

import pyarrow.parquet as pq

from barloom.session import WRITE_CONF
from barloom.sources.store import Table


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_write_uses_zstd_and_cleans_up_shuffle_files(spark, tmp_path):
    original_conf = [spark.conf.get(name, None) for name in WRITE_CONF]
    existing_files = list_shuffle_files(spark)
    Table(spark, str(tmp_path)).replace(spark.range(1000).repartition(2))
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert [spark.conf.get(name, None) for name in WRITE_CONF] == original_conf
