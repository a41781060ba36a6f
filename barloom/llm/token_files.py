"""Distributed reader and writer for token ids, stored as one stream of range-coded blocks in ``doc_id`` order.

A token directory contains ``segments/``, Parquet files used only as containers, and ``manifest.json``, which is
written last. A segment holds consecutive whole documents: their ids and lengths, the offset of its first token within
its partition, and its blocks in the ``range_coder`` format. The manifest records each partition's start offset.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.errors import NoDataError
from barloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_text_size,
    text_or_empty,
)
from barloom.llm.range_coder import decode_block, encode_block
from barloom.llm.staging import frugal_writing
from barloom.llm.text_encoder import TextEncoder
from barloom.sources.folders import Folder

MANIFEST_FILE = "manifest.json"
SEGMENT_SCHEMA = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
# Blocks are already compressed. Segments are large, so the row group size is checked after every row.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
SEGMENT_TEXT_BYTES = 3 << 20
IDS_PER_BLOCK = 3 << 19


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int, id_bits: int
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in rebatch_by_text_size(batches, SEGMENT_TEXT_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        blocks = [
            encode_block(chunk, id_bits)
            for chunk in np.array_split(ids, -(-len(ids) // IDS_PER_BLOCK))
        ]
        doc_fields = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "lengths": np.diff(offsets) + 1,
        }
        yield {
            "part": partition_id,
            "offset": offset,
            "n_ids": len(ids),
            **doc_fields,
            "blocks": blocks,
        }
        offset += len(ids)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, eos_id: int
) -> None:
    """Tokenize each full text without special tokens, append ``eos_id``, and write the ids to a new token directory.

    Null or empty text produces only ``eos_id``. Every row is written: null ids sort first, and rows with duplicate
    ids are ordered by text. Other columns are ignored. An empty input produces a valid, empty token directory.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bits = max(TextEncoder(tokenizer_json).vocabulary_size - 1, eos_id).bit_length()
    # Python workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )
        for segment in _encode_segments(
            batches, broadcast_state.value["encoder"], eos_id, id_bits
        ):
            yield pa.RecordBatch.from_pylist([segment], schema)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with frugal_writing(docs.sparkSession):
        sorted_df.mapInArrow(encode_partition, SEGMENT_SCHEMA).write.options(
            **PARQUET_OPTIONS
        ).parquet(f"{path}/segments")

    sizes = dict(
        _read_segments(docs.sparkSession, path).groupBy("part").sum("n_ids").collect()
    )
    starts = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    manifest = {
        "id_bits": id_bits,
        "end_id": eos_id,
        "n_ids": starts.pop(),
        "part_starts": starts,
    }
    Folder(docs.sparkSession, path).write_text(MANIFEST_FILE, json.dumps(manifest))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``packed_ids`` (little-endian uint32).

    Every block's checksums are verified. No shuffle is needed.
    """
    if not (manifest_json := Folder(spark, path).read_text(MANIFEST_FILE)):
        raise NoDataError(f"no finished token files in {path}")
    manifest = json.loads(manifest_json)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids = np.concatenate(
                [
                    decode_block(block, manifest["id_bits"])
                    for block in segment["blocks"]
                ]
            )
            offsets = sizes_to_offsets(segment["lengths"])
            packed_ids = to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": manifest["part_starts"][segment["part"]]
                    + segment["offset"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "packed_ids": packed_ids.cast(pa.binary()),
                }
            )

    return _read_segments(spark, path).mapInArrow(
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )
