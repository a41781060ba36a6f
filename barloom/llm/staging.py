"""Staging tables for corpus jobs, and global row numbering without a single-partition bottleneck."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import release_freed_memory
from barloom.sources.scratch import scratch_scope, write_scratch

# Clean up shuffle files as soon as a table is written, optimize skewed joins even at the cost of an extra shuffle, and
# keep Arrow batches small so that Python workers leave the executor's memory to Spark.
WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


@contextmanager
def frugal_writing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``WHILE_WRITING`` settings for one write. They do not affect results."""
    previous_conf = {key: spark.conf.get(key, None) for key in WHILE_WRITING}
    try:
        for key, value in WHILE_WRITING.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and return a DataFrame that reads them back.

    Stage an aggregate before joining it back on a potentially skewed key. Spark only splits a skewed partition
    across tasks if both sides of the join come directly from a shuffle.
    """
    with frugal_writing(rows.sparkSession):
        staged_df = write_scratch(rows, label)
    release_freed_memory(rows.sparkSession)
    return staged_df


def stage_and_clean_up(build_fn: Callable[[], DataFrame], label: str) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, build_fn(), label)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def array_literal(values: Sequence[int | None]) -> Column:
    """Build a constant array column whose query plan does not grow with the array's length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def doc_id_key() -> Column:
    """Return ``doc_id`` as a non-null join key. Null ids map to the largest bigint, so they sort last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))


def unpack_struct(rows: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of ``struct_col`` plus ``extra_cols``, which replace any fields of the same name.

    Operators pack the caller's columns into a struct to avoid name collisions with their own temporary columns.
    """
    fields = rows.schema[struct_col].dataType.names
    columns = {
        name.lower() if name.lower() in extra_cols else name: F.col(struct_col)[name]
        for name in fields
    } | extra_cols
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def stage_sorted_ranges(
    rows: DataFrame, order: Sequence[Column | str], label: str
) -> DataFrame:
    """Sort and stage ``rows``, adding ``range`` (the partition id) and ``mark`` (an increasing id with gaps)."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "mark": F.monotonically_increasing_id()}
        ),
        label,
    )


def numbered(rows: DataFrame, order: Sequence[Column | str]) -> tuple[DataFrame, int]:
    """Add ``number`` (consecutive from 0 in the given order) and ``range``; return the result and its row count.

    Only one summary row per partition is collected. The ordering is materialized, so losing an executor cannot
    change the row numbers.
    """
    staged_df = stage_sorted_ranges(rows, order, "numbered")
    stats = {
        row[0]: row[1:]
        for row in staged_df.groupBy("range").agg(F.count("*"), F.min("mark")).collect()
    }
    sizes, min_ids = zip(
        *(
            stats.get(partition, (0, 0))
            for partition in range(max(stats, default=0) + 1)
        ),
        strict=True
    )
    offsets = [
        start - min_id
        for start, min_id in zip(accumulate(sizes, initial=0), min_ids, strict=False)
    ]
    return staged_df.withColumn(
        "number", F.col("mark") + array_literal(offsets)[F.col("range")]
    ).drop("mark"), sum(sizes)
