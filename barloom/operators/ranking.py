"""Global row numbers, running totals and top-N ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.sources.scratch import materialize, create_small_df


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number. ``order_by`` must not have ties.

    Each range partition is sorted and numbered independently, then offset by the row count of the preceding
    partitions. Range partitioning reads ``df`` twice, so materialize expensive input first.
    """
    partitioned_df = _materialize_range_partitions(df, order_by)
    offset_df = _with_partition_offset(
        partitioned_df, size=F.count("*"), start=F.min("_id") - 1
    )
    return offset_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def with_global_running_total(
    df: DataFrame, order_by: Sequence[Column | str], count: str, output_col: str
) -> DataFrame:
    """Add a global running total of the ``count`` column, using per-partition sums and offsets."""
    offset_df = _with_partition_offset(
        _materialize_range_partitions(df, order_by), size=F.sum(count), start=F.lit(0)
    )
    partition_running_total = F.sum(count).over(
        Window.partitionBy("_range").orderBy("_id")
    )
    return offset_df.select(
        *df.columns, (partition_running_total + F.col("_shift")).alias(output_col)
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize, so the sampled boundaries cannot change after an executor loss."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns), "ranked")


def _with_partition_offset(
    partitioned_df: DataFrame, size: Column, start: Column
) -> DataFrame:
    """Add the offset ``_shift``: the total ``size`` of all preceding partitions minus this partition's ``start``."""
    offsets, cumulative_size = [], 0
    for partition_id, partition_size, partition_start in sorted(
        partitioned_df.groupBy("_range").agg(size, start).collect()
    ):
        offsets.append((partition_id, cumulative_size - partition_start))
        cumulative_size += partition_size
    return partitioned_df.join(
        create_small_df(
            partitioned_df.sparkSession, offsets, "_range int, _shift bigint"
        ),
        "_range",
    )


def get_top_n(
    df: DataFrame, score_col: str, tiebreak_col: str, count: int, output_col: str
) -> DataFrame:
    """Return the top ``count`` rows by score, ranked from 1. Ties are broken by ascending ``tiebreak_col``.

    Each task emits at most ``count`` rows, and only the overall top ``count`` are ranked together.
    """
    top_df = df.orderBy(F.desc(score_col), tiebreak_col).limit(count)
    sort_struct = F.struct(
        (-F.col(score_col)).alias("order"),
        F.col(tiebreak_col),
        F.struct(*df.columns).alias("row"),
    )
    sorted_df = top_df.agg(F.sort_array(F.collect_list(sort_struct)).alias("entries"))
    exploded_df = sorted_df.select(F.posexplode("entries").alias("offset", "entry"))
    return exploded_df.select("entry.row.*", (F.col("offset") + 1).alias(output_col))
