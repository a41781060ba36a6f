"""Tests that matching rules take precedence and the classifier generalises from labelled URLs. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from barloom.llm import queries, queries_sql
from barloom.llm.url_filter import (
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from barloom.sources.scratch import create_small_df
from tests.llm.corpus import sort_null_safe, generate_text, with_conflicting_columns
from tests.llm.duck import run_sql

EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "https://A.Example.NET/en/x?y=/de/#z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
    ),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "http://planet/": ("planet", "/", None),
    "://É.org/fr/\nx://example.com/de/": (
        "É.org",
        "/fr/\nx://example.com/de/",
        "org/fr/",
    ),
    "http://example.com/de/"
    + "a" * 100_000: ("example.com", "/de/" + "a" * 100_000, "example.com/de/"),
}


def make_labelled_urls(spark, seed: int):
    """Generate allowed article URLs, article URLs blocked only for their TLD, and blocked machine-generated URLs."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        rows.append(
            (
                f"https://{generate_text(rng, 1)}.example/{generate_text(rng, 3).replace(' ', '/')}",
                "allow",
            )
        )
        rows.append(
            (
                f"https://{generate_text(rng, 1)}.invalid/{generate_text(rng, 3).replace(' ', '/')}",
                "block",
            )
        )
        rows.append(
            (
                f"https://{rng.getrandbits(48):x}.example/?id={rng.getrandbits(30)}&r={rng.random()}",
                "block",
            )
        )
    return create_small_df(spark, rows, "url string, verdict string")


@pytest.fixture(scope="module")
def classifier(spark) -> UrlClassifier:
    return UrlClassifier.fit(make_labelled_urls(spark, 0), training_urls=300, trees=4)


def test_classifier_is_accurate_on_held_out_urls(spark, classifier):
    predictions = classify_urls(
        make_labelled_urls(spark, 1).withColumnRenamed("verdict", "truth"),
        {},
        classifier,
    ).collect()
    assert (
        sum(row.verdict == row.truth for row in predictions) / len(predictions) >= 0.97
    )


def test_lexical_features_of_single_url(spark):
    url = "http://a-1.b.org/x/y%20z?p=12&q=r#s"
    features = spark.range(1).withColumns(lexical_features(F.lit(url))).first()
    assert (features.length, features.host_depth, features.path_depth) == (
        len(url),
        3,
        2,
    )
    assert (features.parameters, features.numeric_parameters) == (2, 1)
    assert features.digit_ratio == pytest.approx(5 / 35)
    assert features.entropy == pytest.approx(
        -sum(math.log2(url.count(character) / 35) for character in url) / 35
    )


def test_parses_and_classifies_edge_case_urls_and_preserves_columns(spark, classifier):
    pages_df = with_conflicting_columns(
        create_small_df(
            spark,
            [(None, url) for url in [*EDGE_CASE_URLS] * 2],
            "page_id bigint, url string",
        )
    )
    predictions = classify_urls(pages_df, queries.URL_RULES, classifier).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_URLS)
    for row in predictions:
        assert (row.host, row.path, row.rule) == EDGE_CASE_URLS[
            row.url
        ] and row.features == "features"
        assert row.verdict == queries.URL_RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


@pytest.mark.parametrize(
    ("urls", "verdict"),
    [([], "allow"), (["http://a.net/"], "block"), (["http://org/fr/"], "allow")],
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, urls, verdict):
    pages_df = create_small_df(spark, [(url,) for url in urls], "url string")
    prior_only = UrlClassifier.fit(apply_rules(pages_df, queries.URL_RULES))
    assert classify_urls(pages_df, queries.URL_RULES, prior_only).count() == len(urls)
    assert (
        classify_urls(spark.sql("SELECT 'http://other/' AS url"), {}, prior_only)
        .first()
        .verdict
        == verdict
    )


def test_url_verdicts_query_applies_rules_to_every_sample_page(spark, samples):
    actual = queries.url_verdicts(spark, samples).collect()
    assert sort_null_safe(row[:4] for row in actual) == sort_null_safe(
        run_sql(queries_sql.MATCHED_URL_RULES_SQL, samples)
    )
    assert all(row.verdict == queries.URL_RULES[row.rule] for row in actual if row.rule)
    assert {row.verdict for row in actual} == {"allow", "block"}
