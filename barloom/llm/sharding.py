"""Deterministic shuffling into equally sized shards, using a keyed permutation of row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, 2002). No lookup table is needed: given
the seed and the row count, a data loader can compute the shard and slot of any row, and the row in any slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.hashing import mix64, salt_hashes
from barloom.llm.staging import numbered, unpack_struct

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return salt_hashes(
            mix64(np.full(FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)),
            np.arange(FEISTEL_ROUNDS),
        )

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the network over the next power of four, cycle walking until every value is below ``size``."""
        values = np.array(numbers).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a ``row_number`` sorted by ``order``, and the ``shard`` and ``slot`` that the permutation maps it to.

    Shard sizes differ by at most one row and slots are consecutive from 0. Duplicate rows are kept, nulls sort
    first, and ties in ``order`` are broken arbitrarily. An empty input gives an empty result.
    Other columns pass through, but existing columns with one of the three new names are overwritten.
    """
    if num_shards < 1:
        raise SettingsError("shards must be at least 1")
    packed_df = df.select(F.struct("*").alias("row"))
    numbered_df, row_count = numbered(packed_df, [F.col("row")[name] for name in order])
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return unpack_struct(
        numbered_df.withColumn("position", permute("number")),
        "row",
        row_number=F.col("number"),
        shard=(F.col("position") % num_shards).cast("int"),
        slot=F.expr(f"position div {num_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard and sorted by slot.

    Range partitioning spreads a large shard across multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
