"""Helpers for processing text with numpy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
# Added to each row's text size, so that batches of very short texts also have a bounded row count.
ROW_OVERHEAD_BYTES = 512


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most ``limit`` plus the size of their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def map_text_batches(
    docs_df: DataFrame,
    init_fn: Callable[[], Callable[[pa.Array], Mapping]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Map each row of ``docs_df`` to its ``keys`` and the columns of ``schema``, without a shuffle.

    Each task calls ``init_fn`` once to get the function that computes those columns from a batch of texts.
    """
    output_schema = StructType(
        [*docs_df.select(*keys).schema, *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = init_fn()
        for batch in rebatch_by_text_size(batches, max_bytes):
            columns = {key: batch[key] for key in keys} | batch_fn(batch["text"])
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return docs_df.select(*keys, text_or_empty().alias("text")).mapInArrow(
        process_partition, output_schema
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's segment index and position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists, and their offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
