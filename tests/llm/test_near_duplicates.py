"""Tests that MinHash signatures estimate weighted Jaccard similarity and clusters match an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.llm import queries
from barloom.llm.components import label_connected_components
from barloom.llm.darts import (
    dart_minhash_signatures,
    weighted_jaccard,
    build_weighted_shingles,
)
from barloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barloom.sources.scratch import create_small_df
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    make_edge_case_rows,
    generate_text,
)


def weights(text: str) -> Counter:
    words = text.encode().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(texts: dict[int, str]) -> dict:
    shingles = {doc_id: weights(text) for doc_id, text in texts.items()}
    return connected_components(
        texts,
        (
            (a, b)
            for a, b in combinations(texts, 2)
            if jaccard_similarity(shingles[a], shingles[b]) >= 0.8
        ),
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_signature_match_rate_estimates_weighted_jaccard():
    rng = random.Random(0)
    base = generate_text(rng, 300)
    repeated_phrase = generate_text(rng, 12) + " "
    pairs = [
        (base, apply_random_edits(rng, base, num_edits))
        for num_edits in (0, 3, 20, 300)
    ]
    pairs += [(repeated_phrase * 2, repeated_phrase * 30), ("a b", "a  b")]
    shingle_batches = [
        build_weighted_shingles(pa.array(texts), 5) for texts in zip(*pairs)
    ]
    expected = [
        jaccard_similarity(weights(left), weights(right)) for left, right in pairs
    ]
    assert weighted_jaccard(*shingle_batches) == pytest.approx(expected)
    left, right = (dart_minhash_signatures(batch, 2_000) for batch in shingle_batches)
    assert (left == right).mean(axis=1) == pytest.approx(expected, abs=0.035)


def test_signature_is_independent_of_batch():
    texts = ["one", generate_text(random.Random(0), 3_000), ""]
    unbatched = [
        dart_minhash_signatures(build_weighted_shingles(pa.array([text]), 5), 125)[
            0
        ].tolist()
        for text in texts
    ]
    assert (
        dart_minhash_signatures(
            build_weighted_shingles(pa.array(texts), 5), 125
        ).tolist()
        == unbatched
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1_000, 1_000), 300)
    edges = [
        *zip(nodes[:100], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:200]),
    ]
    edges += [tuple(rng.choices(nodes[200:], k=2)) for _ in range(70)]
    expected = {
        node: label
        for node, label in connected_components(nodes, edges).items()
        if node != label
    }
    actual = label_connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sort_null_safe(actual) == sort_null_safe(expected.items())


@pytest.mark.parametrize("tile_nodes", [3, 128])
def test_clusters_match_brute_force_near_threshold(spark, tile_nodes):
    rng = random.Random(1)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    texts = [generate_text(rng, 120)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(50)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 90))}" for _ in range(40)]
    texts += [generate_text(rng, 60)] * 60 + [generate_text(rng, 60) for _ in range(20)]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    cluster_sizes = Counter(expected.values())
    actual = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_nodes=tile_nodes)
    ).collect()
    assert sort_null_safe(actual) == sort_null_safe(
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_keeps_one_edge_case_row_per_cluster_and_preserves_columns(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    expected = {
        row for row in make_edge_case_rows() if row[0] == 0 or (row[1] or "").strip()
    }
    assert deduped_df.columns == odd_documents.columns and sort_null_safe(
        row[:4] for row in deduped_df.collect()
    ) == sort_null_safe(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []


def test_duplicate_classes_query_matches_brute_force(spark, samples):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{samples}/documents.parquet").to_pylist()
    }
    actual = {
        row.doc_id: row.class_id
        for row in queries.duplicate_classes(spark, samples).collect()
    }
    assert actual == brute_force_clusters(texts) and len(set(actual.values())) < len(
        set(texts.values())
    )
