"""A single-hash Bloom filter that drops most non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.staging import stage

# The filter allocates one 64-bit cell per key, up to this limit.
MAX_CELLS = 1 << 19


def might_contain(key: Column, keys: DataFrame) -> Column:
    """Test whether the 64-bit hash ``key`` may be in ``keys``, a materialized single-column DataFrame.

    There are no false negatives. The filter size is capped and the false positive rate rises as it fills, so the
    test must be followed by an exact join.
    """
    num_cells = min(keys.count() + 1, MAX_CELLS)
    key_bits = keys.select(
        F.pmod(keys.columns[0], F.lit(64 * num_cells)).cast("int").alias("bit")
    )
    bitmasks = key_bits.selectExpr(
        "bit div 64 AS cell", "shiftleft(1L, bit & 63) AS bits"
    )
    empty_cells = keys.sparkSession.range(num_cells).selectExpr(
        "id AS cell", "0L AS bits"
    )
    cells = (
        bitmasks.union(empty_cells).groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = stage(
        cells.agg(
            F.sort_array(F.collect_list(F.struct("cell", "bits")))["bits"].alias(
                "cells"
            )
        ),
        "filter",
    )
    bit_index = F.pmod(key, F.lit(64 * num_cells)).cast("int")
    return (
        F.bit_get(
            F.get(bitmap.scalar(), F.shiftright(bit_index, 6)), bit_index.bitwiseAND(63)
        )
        == 1
    )
