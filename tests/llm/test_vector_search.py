"""Tests that vector search recalls the brute-force nearest neighbours and returns exact scores."""

import math

import numpy as np
import pytest

from barloom.llm import queries, queries_sql
from barloom.llm.vector_search import build_index, search_index
from barloom.sources.scratch import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.llm.duck import run_sql


def embeddings(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def recall(actual: list, expected: set) -> float:
    return len({(row.query_id, row.vec_id) for row in actual} & expected) / len(
        expected
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return clustered vectors that are offset from the origin and vary widely in norm."""
    rng = np.random.default_rng(0)
    centroids = 1 + rng.standard_normal((6, 48))
    return (
        centroids[rng.integers(0, 6, 3_000)] + rng.standard_normal((3_000, 48))
    ) * rng.uniform(0.5, 2, (3_000, 1))


def test_recall_is_high_across_blocks_and_drops_without_error_bound(spark, vectors):
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, block_values=48_000)
    query_df = embeddings_df.filter("vec_id < 100")
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(100)
        for vec_id in np.argsort(-scores[query_id])[:10].tolist()
    }

    actual = search_index(index, query_df, 10, block_values=2_000).collect()
    assert len(actual) == 1_000 and recall(actual, expected) >= 0.99
    np.testing.assert_allclose(
        [row.score for row in actual],
        [scores[row.query_id, row.vec_id] for row in actual],
    )
    assert (
        recall(
            search_index(
                build_index(embeddings_df), query_df, 10, confidence=0
            ).collect(),
            expected,
        )
        < 0.95
    )


def test_ties_between_many_duplicate_vectors_are_broken_by_id(spark, vectors):
    embeddings_df = embeddings(
        spark,
        [
            (vec_id, (vectors[vec_id] if vec_id % 3 else 9 * vectors[0]).tolist())
            for vec_id in range(600)
        ],
    )
    actual = (
        search_index(
            build_index(embeddings_df, block_values=5_000),
            embeddings_df.filter("vec_id = 6"),
            5,
        )
        .orderBy("rank")
        .collect()
    )
    assert [(row["rank"], row.vec_id) for row in actual] == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    duplicate_id_rows = [(2, [2.0, 1.0]), (2, [2.0, 1.0]), (2, [0.5, 0.0])]
    valid_rows = [
        (1, [1.0, 0.0]),
        *duplicate_id_rows,
        (3, [-1.0, 5.0]),
        (4, [3.0]),
        (5, [2.0]),
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(edge_case_vectors, 10), (None, [9.0, 9.0])]
        )
    )
    actual = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (2, 3)"), 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (4, 1, 5, 6.0),
        (5, 1, 4, 6.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df, 3).collect() == []
    assert search_index(build_index(single_row_df), empty_df, 3).collect() == []


def test_nearest_embeddings_query_matches_exact_neighbours(spark, samples):
    exact_scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in run_sql(
            queries_sql.EXACT_NEIGHBOURS_SQL, samples
        )
    }
    actual = queries.nearest_embeddings(spark, samples).collect()
    assert (
        len(actual) == len(exact_scores) and recall(actual, set(exact_scores)) >= 0.98
    )
    assert all(
        row.score
        == pytest.approx(
            exact_scores.get((row.query_id, row.vec_id), row.score), abs=1e-12
        )
        for row in actual
    )
