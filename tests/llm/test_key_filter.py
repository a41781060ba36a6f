"""Test that the key filter has no false negatives and prunes texts with no near-duplicate before the shuffle."""

import random

import pytest
from pyspark.sql import functions as F

from barloom.llm import key_filter
from barloom.llm.near_duplicates import (
    SimilarityConfig,
    _select_candidates,
    _compute_signatures,
)
from tests.llm.corpus import documents, generate_text
from tests.plans import get_plan_text


@pytest.mark.parametrize(("cells", "most"), [(1 << 19, 900), (2, 10_000)])
def test_no_false_negatives_even_when_saturated(spark, monkeypatch, cells, most):
    monkeypatch.setattr(key_filter, "MAX_CELLS", cells)
    df = spark.range(10_000).withColumn("key", F.xxhash64("id"))
    filtered_df = df.filter(
        key_filter.might_contain(F.col("key"), df.filter("id < 500").select("key"))
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(500)) and len(matched_ids) <= most


def test_filters_texts_before_join(spark, writes):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(random.Random(doc_id), 30), "aa")
            for doc_id in range(20)
        ],
    )
    nodes_df = _compute_signatures(docs_df, SimilarityConfig()).select(
        "id", "node", "signature"
    )
    assert _select_candidates(docs_df, nodes_df, nodes_df.filter("id < 2")).count() == 2
    assert "bit_get" in get_plan_text(writes[-1])
