"""Scratch tables bucketed by symbol, so that windows, aggregations and joins by symbol need no shuffle."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.names import BAR_KEY
from barloom.session import temporary_write_conf
from barloom.sources.scratch import DENSE_PAGES, parquet_writer, create_scratch_folder

# Each task reads one bucket. This many rows can be sorted in memory even with all feature columns added.
ROWS_PER_BUCKET = 250_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
# Each batch rescans its input and repeats codegen, so the batch count must not grow with the input size.
MAX_BATCHES = 4


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of buckets for ``n_rows``: at least one per core, capped at ``MAX_BUCKETS``."""
    return min(
        max(math.ceil(n_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )


def get_bucket_batch_filters(spark: SparkSession, n_buckets: int) -> list[Column]:
    """Return filters that split all symbols into batches of whole buckets, each with at least one bucket per core."""
    n_batches = min(
        max(n_buckets // spark.sparkContext.defaultParallelism, 1), MAX_BATCHES
    )
    return [
        F.pmod(F.hash("symbol"), n_buckets) % n_batches == batch_index
        for batch_index in range(n_batches)
    ]


def materialize_by_symbol(df: DataFrame, label: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` to a scratch table bucketed by symbol and return a scan of that table.

    Input already hash-partitioned by symbol into ``n_buckets`` partitions is written without a shuffle.
    """
    spark = df.sparkSession
    table_name = f"barloom_{uuid.uuid4().hex}"
    writer = (
        parquet_writer(df.repartition(n_buckets, "symbol"))
        .bucketBy(n_buckets, "symbol")
        .sortBy(*BAR_KEY)
    )
    try:
        with temporary_write_conf(spark):
            writer.saveAsTable(
                table_name,
                path=f"{create_scratch_folder(spark, label).path}/rows",
                **DENSE_PAGES,
            )
        return spark.table(table_name)
    finally:
        # The catalog entry only supplies the bucket spec to the scan. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
