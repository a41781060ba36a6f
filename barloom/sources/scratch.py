"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, supports column pruning, and gives the
optimizer accurate size statistics, so Spark broadcasts it only when it really is small.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.errors import SettingsError
from barloom.session import codegen_method_limit, temporary_write_conf
from barloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

QUICK_PAGES = {"parquet.compression.codec.zstd.level": 1}
# Parquet compresses each page independently. Prices and derived values repeat at long distances, so finding the
# matches takes large pages and a high compression level. Parquet's page size limit in bytes still applies.
DENSE_PAGES = {
    "parquet.compression.codec.zstd.level": 9,
    "parquet.page.row.count.limit": 2**20,
}

_scoped_folders: ContextVar[list[Folder]] = ContextVar("scratch_scope")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="barloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = Folder(
        spark, f"{shared_root(spark)}/barloom-{label}-{uuid.uuid4().hex}"
    ).create()
    folder.discard(at_exit=True)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, for long-lived sessions. Consume results inside the block."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that dictionary-encodes only key columns; encoding measures triples the write time."""
    key_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "date", "timestamp")
    ]
    options = {"parquet.enable.dictionary": False} | {
        f"parquet.enable.dictionary#{key}": True for key in key_cols
    }
    return rows.write.format("parquet").options(**options, **QUICK_PAGES)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    with temporary_write_conf(rows.sparkSession):
        return write_scratch(rows, label)


def write_scratch(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but leave the write configuration to the caller."""
    path = f"{create_scratch_folder(rows.sparkSession, label).path}/rows"
    with codegen_method_limit(rows.sparkSession):
        parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small driver-side collection, such as one row per feature."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
