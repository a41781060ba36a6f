"""Maximum inner product search on randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

The index consists of blocks of bounded size. For each vector, a block stores the sign bits of its rotated residual
from the block centroid, and two scalars: one makes the inner product with the signs an unbiased estimate, the other
scales the estimate's error bound. Only vectors whose upper bound can reach a query's top k are scored exactly.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.batches import slice_by_size, to_list_array
from barloom.llm.staging import get_shuffle_partitions, stage

# Number of values per vector block, and per matrix of estimates that a task holds in memory at once.
VALUES_PER_BLOCK = 1 << 19
# Width of the error bound in standard deviations. A true neighbour exceeds it with probability below 1%.
CONFIDENCE = 2.5
# Shorter vectors are zero-padded before rotation, since the error decreases with the square root of the code length.
MIN_CODE_BITS = 256

BLOCK_SCHEMA = "dimension int, block bigint, ids array<bigint>, vectors array<double>"
INDEX_SCHEMA = f"{BLOCK_SCHEMA}, seed bigint, centre array<double>, bits binary, gain array<double>, error array<double>"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    vectors_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return the rows of a random rotation matrix that apply to a vector's non-padding components."""
    q, r = np.linalg.qr(
        np.random.RandomState(seed).randn(max(dimension, MIN_CODE_BITS), dimension)
    )
    return (q * np.sign(np.diag(r))).T


def _group_into_blocks(df: DataFrame, block_values: int) -> GroupedData:
    """Group vectors by dimension and id hash. Hashing the id also spreads duplicate vectors across blocks."""
    vectors_df = filter_valid_vectors(df).withColumn("dimension", F.size("embedding"))
    block_counts_df = vectors_df.groupBy("dimension").agg(
        F.ceil(F.sum("dimension") / block_values).alias("blocks")
    )
    joined_df = vectors_df.join(stage(block_counts_df, "block-counts"), "dimension")
    return joined_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    ).groupBy("dimension", "block")


def _to_single_row_list(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), np.array([0, values.size]))


def _pack_block(group: pa.Table) -> pa.Table:
    group = group.sort_by("vec_id")
    ids = group["vec_id"].to_numpy()
    vectors = group["embedding"].combine_chunks().flatten().to_numpy()
    keys = {name: group[name][:1] for name in ("dimension", "block")}
    return pa.table(
        keys
        | {"ids": _to_single_row_list(ids), "vectors": _to_single_row_list(vectors)}
    )


def _quantise_block(block: pa.Table, seed: int) -> pa.Table:
    dimension = block["dimension"][0].as_py()
    vectors = block["vectors"][0].values.to_numpy().reshape(-1, dimension)
    centroid = vectors.mean(axis=0)
    rotated = (vectors - centroid) @ _random_rotation(dimension, seed)
    squared_norm = np.square(rotated).sum(axis=1)
    l1_norm = np.abs(rotated).sum(axis=1)
    gain = np.divide(
        squared_norm, l1_norm, out=np.zeros_like(squared_norm), where=l1_norm > 0
    )
    # The quantisation error of gain * signs is orthogonal to the residual, and the rotation randomises its direction.
    error = np.sqrt(
        np.maximum(gain**2 * rotated.shape[1] - squared_norm, 0)
        / (rotated.shape[1] - 1)
    )
    codes = {
        "centre": _to_single_row_list(centroid),
        "bits": [np.packbits(rotated > 0).tobytes()],
        "gain": _to_single_row_list(gain),
    }
    return pa.table(
        dict(zip(block.column_names, block.columns))
        | {"seed": [seed], **codes, "error": _to_single_row_list(error)}
    )


def build_index(
    df: DataFrame, seed: int = 0, block_values: int = VALUES_PER_BLOCK
) -> DataFrame:
    """Quantise all valid (``vec_id``, ``embedding``) rows into an index. Needs no training and can be saved as is."""
    return _group_into_blocks(df, block_values).applyInArrow(
        lambda group: _quantise_block(_pack_block(group), seed), INDEX_SCHEMA
    )


def _exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, summing in component order so identical vectors tie exactly across tasks."""
    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T, vectors.T, strict=True):
        scores += query_component[query_idx] * vector_component[vector_idx]
    return scores


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    margins: np.ndarray,
    count: int,
):
    """Return query indices, vector indices and exact scores of each query's top matches. A -inf estimate excludes a pair."""
    count = min(count, len(vectors))
    query_idx = np.repeat(np.arange(len(queries)), count)
    vector_idx = np.argpartition(estimates, -count, axis=1)[:, -count:].ravel()
    initial_scores = np.where(
        estimates[query_idx, vector_idx] > -np.inf,
        _exact_scores(queries, vectors, query_idx, vector_idx),
        -np.inf,
    )
    thresholds = initial_scores.reshape(-1, count).min(axis=1, keepdims=True)

    is_candidate = estimates + margins >= thresholds
    is_candidate[query_idx, vector_idx] = True
    query_idx, vector_idx = np.nonzero(is_candidate & (estimates > -np.inf))
    scores = _exact_scores(queries, vectors, query_idx, vector_idx)
    query_idx, vector_idx, scores = (
        values[scores >= thresholds[query_idx, 0]]
        for values in (query_idx, vector_idx, scores)
    )
    order = np.lexsort((vector_idx, -scores, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < count
    ]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]


def _search_tile(
    tile: dict, rotation: np.ndarray, count: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    ids, query_ids, centroid, gain, error, vectors, all_queries = (
        tile[name].values.to_numpy()
        for name in (
            "ids",
            "query_ids",
            "centre",
            "gain",
            "error",
            "vectors",
            "queries",
        )
    )
    vectors = np.asfortranarray(vectors.reshape(len(ids), -1))
    all_queries = all_queries.reshape(len(query_ids), -1)
    bits = np.unpackbits(
        np.frombuffer(tile["bits"].as_buffer(), np.uint8),
        count=len(ids) * rotation.shape[1],
    )
    # Inverse-rotate the codes instead of rotating the queries, so the product below skips the padded dimensions.
    codes = (2.0 * bits.reshape(len(ids), -1) - 1) @ rotation.T * gain[:, None]
    n_duplicates = len(ids) - len(np.unique(ids))
    for chunk in slice_by_size(np.full(len(query_ids), len(ids)), VALUES_PER_BLOCK):
        queries = all_queries[chunk]
        estimates = queries @ codes.T + (queries @ centroid)[:, None]
        estimates[query_ids[chunk, None] == ids] = -np.inf
        margins = np.outer(
            np.linalg.norm(queries, axis=1),
            confidence * error + 1e-9 * (gain + np.abs(centroid).sum()),
        )
        query_idx, vector_idx, scores = _rerank(
            queries, vectors, estimates, margins, count + n_duplicates
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[chunk][query_idx],
                "vec_id": ids[vector_idx],
                "score": scores,
            }
        )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], count: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    get_rotation = lru_cache(1)(_random_rotation)
    for batch in batches:
        for row_idx in range(batch.num_rows):
            tile = {name: batch[name][row_idx] for name in batch.column_names}
            matches = _search_tile(
                tile,
                get_rotation(tile["dimension"].as_py(), tile["seed"].as_py()),
                count,
                confidence,
            )
            # All rows with the same id share a block, so deduplicating pairs within each tile is sufficient.
            pairs = pa.Table.from_batches(matches).group_by(
                ["query_id", "vec_id"], use_threads=False
            )
            yield from pairs.aggregate([("score", "max")]).rename_columns(
                {"score_max": "score"}
            ).to_batches()


def _replicate_per_block(
    blocks_df: DataFrame, other_df: DataFrame, block_col: str
) -> DataFrame:
    max_block_df = stage(
        other_df.groupBy("dimension").agg(F.max(block_col).alias("last")),
        "block-counts",
    )
    replicated_df = blocks_df.join(max_block_df, "dimension").withColumn(
        block_col, F.explode(F.sequence(F.lit(0), "last"))
    )
    return replicated_df.drop("last").repartition(
        get_shuffle_partitions(blocks_df), "dimension", "block", "query_block"
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    confidence: float = CONFIDENCE,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's ``count`` approximate nearest neighbours.

    Every query block is joined with every index block of the same dimension. Ties are broken by the smaller
    ``vec_id``, and self-matches are excluded. Rows rejected by ``filter_valid_vectors`` are skipped. Duplicate ids
    are deduplicated, keeping the highest score. Other columns are ignored; empty input gives an empty result.
    """
    if count < 1:
        raise SettingsError("count must be at least 1")
    index_df = stage(index_df, "vector-index")
    packed_df = _group_into_blocks(queries_df, block_values).applyInArrow(
        _pack_block, BLOCK_SCHEMA
    )
    query_blocks_df = stage(
        packed_df.toDF("dimension", "query_block", "query_ids", "queries"),
        "vector-queries",
    )
    tiles_df = _replicate_per_block(index_df, query_blocks_df, "query_block").join(
        _replicate_per_block(query_blocks_df, index_df, "block").hint("merge"),
        ["dimension", "block", "query_block"],
    )
    search_fn = partial(_search_tiles, count=count, confidence=confidence)
    matches_df = tiles_df.mapInArrow(
        search_fn, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )
