"""Classify URLs as allowed or blocked using host/path rules, falling back to boosted trees on lexical features."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.staging import stage, unpack_struct

ALLOW, BLOCK = "allow", "block"
# Maximum number of labelled URLs used for training. Scoring still covers every URL.
MAX_TRAINING_URLS = 100_000
# Suffix statistics for training URLs are computed out-of-fold to prevent target leakage.
NUM_FOLDS = 5
# Captures the host, path and query after the first "://".
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def parse_url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Return the host (ASCII lower-cased), path and query. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path,
        query,
    )


def apply_rules(pages_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add or replace ``host``, ``path``, the longest ``rule`` matching ``url``, and that rule's ``verdict``.

    A rule such as ``"example.org/news/": "allow"`` matches the host and its subdomains if the path starts with
    ``/news/``. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise SettingsError(f"rules must map host/path to {ALLOW} or {BLOCK}")

    def matches_rule(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(f"/{path}")

    host, path, _ = parse_url_parts(F.col("url"))
    null_string = F.lit(None).cast("string")
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))
    longest_match = F.coalesce(
        *(F.when(matches_rule(rule), rule) for rule in sorted_rules), null_string
    )
    verdict = F.coalesce(
        *(F.when(F.col("rule") == rule, rules[rule]) for rule in rules), null_string
    )
    return (
        pages_df.withColumns({"host": host, "path": path})
        .withColumn("rule", longest_match)
        .withColumn("verdict", verdict)
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character. Characters are sorted so a single scan can count each run."""
    sorted_chars = F.array_join(
        F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0)), ""
    )
    counts = F.transform(
        F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0),
        lambda run: F.length(run),
    )
    length = F.greatest(F.length(text), F.lit(1))
    return (
        F.log2(length)
        - F.aggregate(
            counts, F.lit(0.0), lambda acc, count: acc + count * F.log2(count)
        )
        / length
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical URL features the model uses alongside the suffix block rates. Features are never null."""
    url = F.coalesce(url, F.lit(""))
    host, path, query = parse_url_parts(url)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphens": _count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, r"[^&]+"),
        "numeric_parameters": _count_matches(query, r"=[0-9]+(?:&|$)"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def suffixes(url: Column) -> dict[str, Column]:
    """Extract the top-level domain, the domain (last two host labels) and the path's file extension."""
    host, path, _ = parse_url_parts(url)
    return {
        "top_level": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
        "extension": F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
    }


def _with_features(
    df: DataFrame, counts_df: DataFrame, prior: float, held_out_fold: Column
) -> DataFrame:
    """Add the ``features`` vector. Suffix block rates are smoothed towards the prior and exclude ``held_out_fold``."""
    features = list(lexical_features(F.col("url")).values())
    for kind, suffix in suffixes(F.col("url")).items():
        lookup_df = counts_df.filter(F.col("kind") == kind).select(
            F.struct("suffix", "fold", "urls", "blocked").alias(kind)
        )
        stats = F.col(kind)
        # Safe to broadcast: the lookup table has at most a few fixed-width rows per training URL.
        df = df.join(
            F.broadcast(lookup_df),
            (F.xxhash64(suffix) == stats.suffix) & (held_out_fold == stats.fold),
            "left",
        )
        n_urls = F.coalesce(stats.urls, F.lit(0))
        n_blocked = F.coalesce(stats.blocked, F.lit(0))
        features += [F.length(suffix), F.round((n_blocked + prior) / (n_urls + 1), 1)]
    return df.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )


def _sample_by_hash(labelled_df: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a sample with ``url``, ``label`` and ``fold``. A loose hash threshold pre-filters rows before the shuffle."""
    url_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "url"), 1)
    fraction = (2 * count + 100) / max(
        labelled_df.agg(F.approx_count_distinct("url")).first()[0], 1
    )
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    candidates_df = labelled_df.filter(url_hash / 2.0**63 <= fraction).select(
        "url", label
    )
    sample_df = candidates_df.distinct().orderBy(url_hash, "url", "label").limit(count)
    return stage(
        sample_df.withColumn("fold", (url_hash % NUM_FOLDS).cast("int")), "url-sample"
    )


def _count_suffixes(sample_df: DataFrame) -> DataFrame:
    """Count labelled and blocked URLs per suffix, out-of-fold. Fold ``NUM_FOLDS`` is empty, so its counts are the totals."""
    suffix_structs = [
        F.struct(F.lit(kind), F.xxhash64(suffix))
        for kind, suffix in suffixes(F.col("url")).items()
    ]
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(NUM_FOLDS)), F.col("fold"))
    suffixes_df = sample_df.select(
        "label", "fold", F.inline(F.array(*suffix_structs)).alias("kind", "suffix")
    )
    grouped = suffixes_df.withColumn("fold", F.explode(other_folds)).groupBy(
        "kind", "suffix", "fold"
    )
    return stage(
        grouped.agg(F.count("*").alias("urls"), F.sum("label").alias("blocked")),
        "url-suffixes",
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees and their training suffix counts. Falls back to the prior if either class is missing."""

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame | None
    prior: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        training_urls: int = MAX_TRAINING_URLS,
        trees: int = 15,
        max_depth: int = 3,
        seed: int = 0,
    ) -> "UrlClassifier":
        """Train on the ``training_urls`` distinct (``url``, ``verdict``) pairs with the lowest URL hashes.

        Rows with a null URL, or a verdict other than allow or block, are ignored.
        """
        valid_df = labelled_df.filter(
            F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
        )
        sample_df = _sample_by_hash(valid_df, training_urls, seed)
        prior = sample_df.agg(F.avg("label")).first()[0] or 0.0
        if prior in (0.0, 1.0):
            return cls(None, None, prior)
        counts_df = _count_suffixes(sample_df)
        features_df = _with_features(sample_df, counts_df, prior, F.col("fold"))
        training_df = stage(features_df.select("features", "label"), "url-features")
        return cls(
            GBTClassifier(
                maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
            ).fit(training_df),
            counts_df,
            prior,
        )

    def score(self, pages_df: DataFrame) -> DataFrame:
        """Add or replace ``block_score``, the estimated probability that ``url`` should be blocked."""
        if self.trees is None:
            return pages_df.withColumn("block_score", F.lit(self.prior))
        packed_df = pages_df.select(F.struct("*").alias("row"), "url")
        scored_df = self.trees.transform(
            _with_features(packed_df, self.suffix_counts, self.prior, F.lit(NUM_FOLDS))
        )
        return unpack_struct(
            scored_df, "row", block_score=vector_to_array(F.col("probability"))[1]
        )


def classify_urls(
    pages_df: DataFrame, rules: Mapping[str, str], classifier: UrlClassifier
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    A matching rule sets the verdict; otherwise URLs scoring above 0.5 are blocked. Null or malformed URLs get an
    empty host and path and fall back to the classifier. Returns one row per input row, including duplicates,
    without a shuffle. Other columns pass through unless their names collide with an output column.
    """
    predicted_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return classifier.score(apply_rules(pages_df, rules)).withColumn(
        "verdict", F.coalesce("verdict", predicted_verdict)
    )
