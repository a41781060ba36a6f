"""Cluster near-duplicate documents using DartMinHash, LSH banding, exact verification and connected components.

Identical texts map to a single node. Nodes that share a band fall into the same bucket, and buckets are resolved in
two steps, neither of which materializes all pairs:

1. Every member is compared with the bucket's pivot, its smallest node. This connects a duplicate group of any size.
2. If a bucket still has multiple components, members outside the largest one are compared with all other members in
   tiles of bounded size, so that no edge is missed because the pivot was a poor match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.batches import (
    BATCH_BYTES,
    ROW_OVERHEAD_BYTES,
    slice_by_size,
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
    text_or_empty,
)
from barloom.llm.components import label_connected_components
from barloom.llm.darts import (
    dart_minhash_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from barloom.llm.key_filter import might_contain
from barloom.llm.staging import doc_id_key, stage, stage_and_clean_up

TILE_KEY = ["bucket", "first", "second"]
# The band index is stored in the low bits of the bucket id.
MAX_BANDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares a bucket with probability 99.995%. ``tile_nodes`` bounds the
    work per tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_nodes: int = 128

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_size, self.tile_nodes
        if not 0 < self.threshold <= 1 or min(sizes) < 1 or self.bands > MAX_BANDS:
            raise SettingsError(
                f"threshold must lie in (0, 1], sizes be positive and bands at most {MAX_BANDS}"
            )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """Minimum matching signature coordinates. A pair at the threshold has fewer with probability below 1e-4."""
        mean = self.coordinates * self.threshold
        return math.floor(mean - 4 * math.sqrt(mean * (1 - self.threshold)))

    def reached_by(self, similarity: np.ndarray) -> np.ndarray:
        return similarity >= self.threshold - 1e-12


def _key_columns() -> list[Column]:
    return [doc_id_key().alias("id"), F.xxhash64(text_or_empty()).alias("node")]


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``id``, ``node``, ``signature`` and ``mark``, a row id that is unique even for duplicates."""

    def compute_batch_signatures(texts: pa.Array) -> dict:
        signatures = dart_minhash_signatures(
            build_weighted_shingles(texts, config.shingle_words), config.coordinates
        )
        return {
            "signature": to_list_array(
                signatures.ravel(), np.arange(len(texts) + 1) * config.coordinates
            )
        }

    keyed = docs.select("doc_id", *_key_columns(), "text")
    with_signatures = map_text_batches(
        keyed,
        lambda: compute_batch_signatures,
        "signature array<int>",
        keys=("doc_id", "id", "node"),
    )
    return stage(
        with_signatures.withColumn("mark", F.monotonically_increasing_id()),
        "signatures",
    )


def _find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's smallest node) for buckets with multiple nodes."""
    band_size = config.band_size
    band_hashes = [
        F.xxhash64(F.slice("signature", 1 + band * band_size, band_size))
        for band in range(config.bands)
    ]
    buckets = F.array(
        *(
            band_hash.bitwiseAND(-MAX_BANDS) + band
            for band, band_hash in enumerate(band_hashes)
        )
    )
    banded = nodes.select("node", F.explode(buckets).alias("bucket"))
    pivots = (
        banded.groupBy("bucket")
        .agg(F.when(F.count("*") > 1, F.min("node")).alias("pivot"))
        .dropna()
    )
    return stage(banded.join(stage(pivots, "pivots"), "bucket"), "buckets")


def _select_candidates(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row with the ``signature`` and ``text`` of each node in a shared bucket.

    Most texts are not in a shared bucket, so a Bloom filter drops them before the join's shuffle.
    """
    candidate_nodes = stage(
        nodes.join(members.select("node").distinct(), "node", "left_semi"), "wanted"
    )
    texts = docs.select(
        F.struct(*_key_columns()).alias("key"), text_or_empty().alias("text")
    )
    texts = texts.filter(
        might_contain(F.col("key.node"), candidate_nodes.select("node"))
    )
    matched = texts.join(
        candidate_nodes.select(F.struct("id", "node").alias("key"), "signature"), "key"
    ).dropDuplicates(["key"])
    return stage(matched.select("key.node", "signature", "text"), "candidates")


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                sum(
                    pc.binary_length(batch[column]).to_numpy()
                    for column in ("text", "pivot_text")
                )
                + ROW_OVERHEAD_BYTES
            )
            for pairs in (
                batch[row_slice] for row_slice in slice_by_size(row_sizes, BATCH_BYTES)
            ):
                shingles = (
                    build_weighted_shingles(pairs[column], config.shingle_words)
                    for column in ("text", "pivot_text")
                )
                yield pairs.select(["node", "pivot"]).filter(
                    config.reached_by(weighted_jaccard(*shingles))
                )

    texts = candidates.select("node", "text")
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    with_texts = pairs.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    return with_texts.mapInArrow(verify_pairs, "node bigint, pivot bigint")


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _find_unmatchable_nodes(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find nodes with too many unique signature values to match any other, such as long texts sharing one passage."""
    signature_values = candidates.select(
        "node", F.posexplode("signature").alias("coordinate", "dart")
    )
    value_counts = signature_values.groupBy("coordinate", "dart").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = value_counts.filter("holders = 1").groupBy("node").count()
    return unique_counts.filter(
        F.col("count") > config.coordinates - config.least_agreement
    )


def _build_unresolved_tiles(
    members: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return one row per tile, a pair of a bucket's chunks that may span different components, with its ``members``.

    Nodes outside the bucket's largest component fill the first chunks, and only those chunks are paired with all others.
    """
    matchable = members.join(
        _find_unmatchable_nodes(candidates, config), "node", "left_anti"
    )
    labelled = stage(
        _with_labels(matchable, labels).select("bucket", "node", "label"),
        "open-buckets",
    )
    component_sizes = labelled.groupBy("bucket", "label").count()
    bucket_sizes = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("nodes")
    )
    layout = bucket_sizes.filter("nodes > main.count").select(
        "bucket",
        F.col("main.label").alias("main_label"),
        F.ceil(F.expr("nodes - main.count") / config.tile_nodes).alias("outer"),
        F.ceil(F.col("main.count") / config.tile_nodes).alias("inner"),
    )
    num_outer_chunks = F.col("outer")
    num_inner_chunks = F.col("inner")
    in_main_component = F.col("label") == F.col("main_label")
    chunk = F.when(
        in_main_component, num_outer_chunks + F.pmod("node", num_inner_chunks)
    ).otherwise(F.pmod("node", num_outer_chunks))
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(in_main_component, num_outer_chunks).otherwise(
            num_outer_chunks + num_inner_chunks
        )
        - 1,
    )
    with_layout = labelled.join(stage(layout, "layout"), "bucket").join(
        candidates.select("node", "signature"), "node"
    )
    replicated = with_layout.withColumn("chunk", chunk).withColumn(
        "other", F.explode(paired_chunks)
    )
    chunk_pair = F.least("chunk", "other").alias("first"), F.greatest(
        "chunk", "other"
    ).alias("second")
    tiles = replicated.groupBy("bucket", *chunk_pair)
    return tiles.agg(
        F.collect_list(F.struct("node", "label", "chunk", "signature")).alias("members")
    )


def _candidate_pair_mask(
    members: pa.StructArray, band: int, is_diagonal: bool, config: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the cross-component pairs that have similar signatures and share no earlier band."""
    labels = members.field("label").to_numpy()
    chunks = members.field("chunk").to_numpy()
    signatures = (
        members.field("signature").flatten().to_numpy().reshape(len(members), -1)
    )
    left, right = np.nonzero(
        (labels[:, None] < labels) & (is_diagonal | (chunks[:, None] != chunks))
    )
    matches = signatures[left] == signatures[right]
    similar_pairs = np.flatnonzero(matches.sum(axis=1) >= config.least_agreement)
    matches_by_band = matches[similar_pairs].reshape(-1, config.bands, config.band_size)
    new_pairs = similar_pairs[~matches_by_band[:, :band].all(axis=2).any(axis=1)]
    pair_mask = np.zeros((len(members), len(members)), bool)
    pair_mask[left[new_pairs], right[new_pairs]] = True
    return pair_mask


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between component labels. Each text is shuffled once per tile that needs it, not once per pair."""

    def find_candidate_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, member_list in zip(
                batch.select(TILE_KEY).to_pylist(), batch["members"], strict=True
            ):
                members = member_list.values
                is_diagonal = tile["first"] == tile["second"]
                pair_mask = _candidate_pair_mask(
                    members, tile["bucket"] % MAX_BANDS, is_diagonal, config
                )
                if pair_mask.any():
                    nodes = members.field("node").to_numpy()
                    partners = to_list_array(
                        nodes[np.nonzero(pair_mask)[1]],
                        sizes_to_offsets(pair_mask.sum(axis=1)),
                    )
                    key_columns = {
                        name: np.full(len(nodes), value) for name, value in tile.items()
                    }
                    node_columns = {
                        "node": nodes,
                        "label": members.field("label"),
                        "partners": partners,
                    }
                    rows = pa.record_batch(key_columns | node_columns)
                    yield rows.filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        texts = tile["text"].combine_chunks()
        labels = tile["label"].to_numpy().copy()
        shingles = [
            build_weighted_shingles(texts[row : row + 1], config.shingle_words)
            for row in range(len(texts))
        ]
        node_to_row = {node: row for row, node in enumerate(tile["node"].to_pylist())}
        edges = []
        for row, partners in enumerate(tile["partners"].to_pylist()):
            for other_row in map(node_to_row.get, partners):
                if labels[row] != labels[other_row] and config.reached_by(
                    weighted_jaccard(shingles[row], shingles[other_row])
                ):
                    edges.append((labels[row], labels[other_row]))
                    labels[labels == labels[other_row]] = labels[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "label"]
        )

    schema = "bucket bigint, first bigint, second bigint, node bigint, label bigint, partners array<bigint>"
    with_texts = tiles.mapInArrow(find_candidate_pairs, schema).join(
        candidates.select("node", "text"), "node"
    )
    return stage(
        with_texts.groupBy(TILE_KEY).applyInArrow(
            verify_pairs, "node bigint, label bigint"
        ),
        "tile-links",
    )


def _cluster_rows(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = _compute_signatures(docs, config)
    nodes = stage(
        signatures.select("id", "node", "signature").dropDuplicates(["node"]), "nodes"
    )
    members = _find_shared_buckets(nodes, config)
    candidates = _select_candidates(docs, nodes, members)
    labels = label_connected_components(_find_pivot_edges(members, candidates, config))
    tile_edges = _find_tile_edges(
        _build_unresolved_tiles(members, candidates, labels, config), candidates, config
    )
    if not tile_edges.isEmpty():
        labels = label_connected_components(labels.union(tile_edges))

    labelled = _with_labels(signatures.drop("signature"), labels)
    representative = F.min(F.struct("id", "node", "mark", "doc_id")).alias("head")
    clusters = stage(
        labelled.groupBy("label").agg(representative, F.count("*").alias("class_size")),
        "classes",
    )
    return labelled.join(clusters, "label").withColumn(
        "kept", F.col("mark") == F.col("head.mark")
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` per document.

    Two texts share an edge if the weighted Jaccard similarity of their word shingles meets the threshold, and each
    connected component is a cluster. Exactly one row per cluster is kept, the one with the smallest id, even if the
    input has duplicate rows. Null ids sort last. Texts shorter than a shingle match only texts with the same words,
    and null and blank texts form one cluster. Other columns are ignored. Empty input produces empty output.
    """
    class_id = F.col("head.doc_id").alias("class_id")
    return _cluster_rows(docs, config).select("doc_id", class_id, "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as ``kept``, with all input columns."""
    representative_keys = stage_and_clean_up(
        lambda: _cluster_rows(docs, config).filter("kept").select("id", "node"), "kept"
    )
    packed = docs.select(F.struct("*").alias("row"), *_key_columns())
    return (
        packed.join(representative_keys, ["id", "node"], "left_semi")
        .dropDuplicates(["id", "node"])
        .select("row.*")
    )
