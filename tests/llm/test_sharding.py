"""Tests that the shuffle is a reproducible permutation and shards are balanced with contiguous slots."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import documents, sort_null_safe


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    np.testing.assert_array_equal(np.sort(permutation.forward(indices)), indices)
    np.testing.assert_array_equal(
        permutation.backward(permutation.forward(indices)), indices
    )


def test_permutation_supports_large_sizes_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 10**15 - 1])
    np.testing.assert_array_equal(
        permutation.backward(permutation.forward(indices)), indices
    )
    with pytest.raises(ValueError):
        permutation.forward(np.array([10**15]))


def test_permutation_is_uncorrelated_with_input_neighbours_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    for left, right in ((indices, first), (first[1:], first[:-1]), (first, second)):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_shard_assignment_follows_id_rank_regardless_of_partitioning(
    spark, sql_settings
):
    sql_settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs_df = documents(spark, [(3 * rank - 50, "") for rank in range(103)])
    positions = FeistelPermutation(103, seed=9).forward(np.arange(103)).tolist()
    actual = (
        assign_shards(docs_df, 10, seed=9).select("doc_id", "shard", "slot").collect()
    )
    assert sort_null_safe(actual) == sort_null_safe(
        (3 * rank - 50, pos % 10, pos // 10) for rank, pos in enumerate(positions)
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(odd_documents):
    sharded_df = assign_shards(odd_documents, 4)
    assert sorted(4 * row.slot + row.shard for row in sharded_df.collect()) == list(
        range(odd_documents.count())
    )
    passthrough_df = sharded_df.drop("row_number", "shard", "slot")
    assert sort_null_safe(passthrough_df.collect()) == sort_null_safe(
        odd_documents.drop("slot").collect()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 4).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(doc_id, "x") for doc_id in range(30)]), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def test_shard_manifest_query_assigns_every_sample_document(spark, samples):
    actual = queries.shard_manifest(spark, samples).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{samples}/documents.parquet").to_pylist()
    }
    assert sort_null_safe(row[:4] for row in actual) == sort_null_safe(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    )
    shard_sizes = Counter(row.shard for row in actual)
    assert (
        set(shard_sizes) == set(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
