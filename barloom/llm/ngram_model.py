"""A word trigram model per language with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Every word and n-gram that reaches a minimum count is stored, so the model grows with the corpus. Rarer words share the
remaining probability mass, and rarer n-grams back off to the next lower order, so every distribution still sums to
one.

The model is stored as entries whose weights sum to a word's log probability: a context holds its log backoff weight,
and an n-gram holds its log gain over the backoff estimate. Entries can therefore be looked up independently. The most
frequent ones are broadcast as sorted hash arrays of bounded size, and the rest are joined.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.batches import to_list_array, sizes_to_offsets, text_or_empty
from barloom.llm.hashing import HashLookup, SortedTable, HashedWords
from barloom.llm.near_duplicates import cluster_near_duplicates
from barloom.llm.key_filter import might_contain
from barloom.llm.ngram_counts import (
    BUCKET_BYTES,
    CONTEXT_TOTAL,
    ORDER,
    SEEN_TIMES,
    STORED,
    WAVE_BYTES,
    WORD_PART,
    context_key,
    count_ngrams,
    compute_entry_keys,
    ngram_key,
    get_ngram_words,
    count_of_counts,
)
from barloom.llm.staging import stage, stage_and_clean_up

MIN_COUNT = 20
PASSAGE_WORDS = 8
MAX_BROADCAST_ENTRIES = 1 << 21
# Maximum number of 64-bit cells in the Bloom filter over the entries that are not broadcast.
FILTER_CELLS = 3_000_000
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# For the lower orders and the top order: the sum of a text's broadcast weights, and the keys ``settle`` must join.
SCORE_COLUMN_TYPES = {
    "lower": "double",
    "lower_keys": "array<bigint>",
    "top": "double",
    "top_keys": "array<bigint>",
}


def language_key() -> Column:
    """Hash ``lang`` into the key that selects a row's model. Null is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string")).alias("language")


def content_key() -> Column:
    """Hash the language and text into a key that identifies exact duplicates."""
    return F.xxhash64("lang", text_or_empty()).alias("content")


def near_copies(docs: DataFrame) -> DataFrame:
    """Return the ``content`` keys of near duplicates, excluding one representative per cluster and language."""

    def find_duplicates() -> DataFrame:
        clusters = cluster_near_duplicates(
            docs.select(content_key().alias("doc_id"), "text")
        )
        members = (
            clusters.filter("class_size > 1")
            .selectExpr("doc_id AS content", "class_id")
            .distinct()
        )
        members = stage(
            members.join(
                docs.select(content_key(), language_key()).distinct(), "content"
            ),
            "members",
        )
        representatives = members.groupBy("class_id", "language").agg(
            F.min("content").alias("content")
        )
        return members.select("content").join(representatives, "content", "left_anti")

    return stage_and_clean_up(find_duplicates, "near-copies")


def _exclude_duplicates(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Drop texts whose ``content`` is in ``copies``, without repeating the join in every counting wave.

    Only the few possible duplicates are anti-joined, once, and the false positives are staged.
    """
    is_candidate = might_contain(F.col("content"), copies.select("content"))
    false_positives = stage(
        texts.filter(is_candidate).join(copies, "content", "left_anti"), "cleared"
    )
    return texts.filter(~is_candidate).unionByName(false_positives)


class ModelArrays(NamedTuple):
    """The broadcast part of a model: the frequent entries and a Bloom filter over the rest."""

    frequent: SortedTable
    rare_filter: np.ndarray

    def scorer(self) -> Callable[[HashedWords, np.ndarray], dict]:
        """Return a function that maps words and each text's language key to the ``SCORE_COLUMN_TYPES`` columns."""
        frequent = HashLookup(self.frequent, 0)
        has_rare = self.rare_filter.any()

        def look_up_weights(words: HashedWords, key_arrays: list[np.ndarray]) -> tuple:
            keys = np.stack(key_arrays, axis=1).ravel()
            weights = frequent[keys]
            missing = np.flatnonzero((weights == 0) & has_rare)
            bit = keys[missing].view(np.int64) % (64 * len(self.rare_filter))
            candidates = missing[self.rare_filter[bit >> 6] >> (bit & 63) & 1 == 1]
            sums = np.bincount(
                np.repeat(words.row, len(key_arrays)), weights, len(words.counts)
            )
            offsets = np.searchsorted(
                candidates, sizes_to_offsets(words.counts) * len(key_arrays)
            )
            return sums.astype(float), to_list_array(
                keys[candidates].view(np.int64), offsets
            )

        def score(words: HashedWords, languages: np.ndarray) -> dict:
            keys = compute_entry_keys(get_ngram_words(words, languages))
            return dict(
                zip(
                    SCORE_COLUMN_TYPES,
                    (
                        *look_up_weights(words, keys[:-2]),
                        *look_up_weights(words, keys[-2:]),
                    ),
                    strict=True,
                )
            )

        return score


@dataclass(frozen=True)
class NgramModel:
    """The ``arrays`` to broadcast, the ``rare`` entries to join, and the out-of-vocabulary weight per language."""

    arrays: ModelArrays
    rare: DataFrame
    unknown: DataFrame

    def settle(self, scored: DataFrame) -> DataFrame:
        """Finalize partial scores by adding the rare and out-of-vocabulary weights, and stage the result.

        ``scored`` needs ``language``, ``n_words`` and the ``SCORE_COLUMN_TYPES`` columns. The score columns are
        replaced by ``surprise``, the text's negative log probability, and ``backoff_surprise``, the same without the
        top order.
        """
        scored = stage(
            scored.withColumn("mark", F.monotonically_increasing_id()), "scores"
        )
        lookup_keys = scored.select(
            "mark", F.explode(F.concat("lower_keys", "top_keys")).alias("key")
        )
        lower_order_sum = F.sum(F.when(F.col("order") < ORDER, F.col("weight"))).alias(
            "lower_rest"
        )
        rare_weights = (
            lookup_keys.join(self.rare, "key")
            .groupBy("mark")
            .agg(F.sum("weight").alias("rest"), lower_order_sum)
        )
        joined = scored.join(self.unknown, "language", "left").join(
            rare_weights, "mark", "left"
        )
        base_log_prob = F.expr("lower + n_words * coalesce(unknown_weight, 0)")
        final_scores = {
            "surprise": -(base_log_prob + F.expr("top + coalesce(rest, 0)")),
            "backoff_surprise": -(base_log_prob + F.expr("coalesce(lower_rest, 0)")),
        }
        temp_columns = (
            "mark",
            "unknown_weight",
            "rest",
            "lower_rest",
            *SCORE_COLUMN_TYPES,
        )
        return stage(joined.withColumns(final_scores).drop(*temp_columns), "scores")


def _apply_discounts(counts: DataFrame, count_histogram: DataFrame) -> DataFrame:
    """Add the discounted count as ``kept``, estimating the discounts from each language's count-of-counts."""
    sums = (
        F.sum(F.when(F.col("times") == times, F.col("count"))).alias(f"n{times}")
        for times in range(1, 5)
    )
    estimates = [
        F.expr(f"{k} - {k + 1} * n1 / (n1 + 2 * n2) * n{k + 1} / n{k}")
        for k in range(1, 4)
    ]
    is_valid = F.least(
        *(
            F.coalesce((estimate > 0) & (estimate < k), F.lit(False))
            for k, estimate in enumerate(estimates, 1)
        )
    )
    discount_array = F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    discounts = stage(
        count_histogram.groupBy("language")
        .agg(*sums)
        .select("language", discount_array.alias("discounts")),
        "discounts",
    )
    discount = F.coalesce("discounts", F.lit(list(FALLBACK_DISCOUNTS)))[
        F.expr("int(least(count, 3)) - 1")
    ]
    return counts.join(discounts, "language", "left").withColumn(
        "kept", F.col("count") - discount
    )


def _build_unigram_entries(counts: DataFrame, min_count: int) -> DataFrame:
    """Build the unigram entries, plus an order-0 entry per language.

    The order-0 entry holds the uniform log probability assigned to each rare word and to one unseen word.
    """
    by_word = counts.filter(F.col("kind") == WORD_PART).groupBy("language", "word")
    words = stage(
        by_word.agg(F.sum("count").alias("count"), F.sum("times").alias("times")),
        "words",
    )
    words = _apply_discounts(words, count_of_counts(words))
    is_rare = F.col("times") < min_count
    uniform_prob = (1 - F.sum("kept") / F.sum("count")) / (F.count("*") + 1)
    rare_prob = (
        F.sum(F.when(is_rare, F.col("kept")).otherwise(0))
        / F.sum("count")
        / (F.count_if(is_rare) + 1)
    )
    aggregates = (
        F.sum("count").alias("total"),
        uniform_prob.alias("evenly"),
        (uniform_prob + rare_prob).alias("base"),
    )
    language_stats = stage(words.groupBy("language").agg(*aggregates), "languages")
    vocabulary = words.filter(~is_rare).join(language_stats, "language")
    entries = vocabulary.selectExpr(
        "word", "1", "times", "ln((kept / total + evenly) / base)"
    )
    entries = entries.union(
        language_stats.selectExpr("language", "0", "total", "ln(base)")
    )
    return entries.toDF("key", "order", "count", "weight")


def _add_ngram_order(entries: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Add the stored n-grams of one order, and their contexts, to the ``entries`` of all lower orders."""
    order_counts = counts.filter(F.col("order") == order)
    stored, count_histogram, totals = (
        order_counts.filter(F.col("kind") == kind)
        for kind in (STORED, SEEN_TIMES, CONTEXT_TOTAL)
    )
    entries = stage(entries, "entries")
    ngrams = stage(
        _apply_discounts(stored, count_histogram).join(
            totals.selectExpr("context", "count AS total"), "context"
        ),
        "ngrams",
    )
    backoff_weight = (1 - F.sum("kept") / F.col("total")).alias("passed")
    contexts = stage(ngrams.groupBy("context", "total").agg(backoff_weight), "contexts")
    ngrams = ngrams.join(contexts.drop("total"), "context").withColumn(
        "below", F.log("passed")
    )
    lower_order_keys = (
        key_fn(lower_order)
        for lower_order in range(2, order)
        for key_fn in (context_key, ngram_key)
    )
    for key in (F.col("language"), F.col("word"), *lower_order_keys):
        ngrams = ngrams.withColumn("key", key).join(
            entries.select("key", "weight"), "key", "left"
        )
        ngrams = ngrams.withColumn("below", F.expr("below + coalesce(weight, 0)")).drop(
            "weight"
        )
    ngram_entries = ngrams.select(
        ngram_key(order), "order", "count", F.expr("log1p(kept / total / exp(below))")
    )
    return entries.union(ngram_entries).union(
        contexts.select("context", F.lit(order), "total", F.log("passed"))
    )


def _build_entries(counts: DataFrame, min_count: int) -> DataFrame:
    """Build all model entries (``key``, ``order``, ``count``, ``weight``) from the output of ``count_ngrams``."""
    unigrams = _build_unigram_entries(counts, min_count)
    return reduce(
        lambda entries, order: _add_ngram_order(entries, counts, order),
        range(2, ORDER + 1),
        unigrams,
    )


def _find_frequency_cutoff(counts: DataFrame, limit: int) -> tuple[Column, int]:
    """Return a predicate on ``count`` that matches at most ``limit`` rows, and the number of rows it excludes.

    Only a histogram is collected to the driver, with 16 bins for each doubling of the count.
    """
    bins = (
        counts.groupBy(F.floor(16 * F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    max_counts, bin_sizes = (
        np.array(sorted((row[1:] for row in bins), reverse=True), np.int64)
        .reshape(-1, 2)
        .T
    )
    over_limit = np.cumsum(bin_sizes) > limit
    return F.col("count") > int(max_counts[over_limit].max(initial=0)), int(
        bin_sizes[over_limit].sum()
    )


def _collect_by_key(df: DataFrame, value_column: str) -> SortedTable:
    table = df.select("key", value_column).toArrow()
    keys = table["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], table[value_column].to_numpy()[order]


def _build_bloom_filter(entries: DataFrame, num_entries: int) -> np.ndarray:
    """Build a Bloom filter with one bit per key. A fuller filter has more false positives, but no false negatives."""
    cells = np.zeros(min(num_entries // 4 + 1, FILTER_CELLS), np.int64)
    bits = entries.select(
        F.pmod("key", F.lit(64 * len(cells))).cast("int").alias("bit")
    )
    cell_masks = bits.groupBy(F.shiftright("bit", 6).alias("key")).agg(
        F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits")
    )
    indices, values = _collect_by_key(cell_masks, "bits")
    cells[indices] = values
    return cells


def fit_ngram_model(
    docs: DataFrame,
    *,
    copies: DataFrame | None = None,
    min_count: int = MIN_COUNT,
    passage_words: int = PASSAGE_WORDS,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    wave_bytes: int = WAVE_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> NgramModel:
    """Fit one model per ``lang`` on all documents. Null texts are ignored, and empty input gives an empty model.

    Words and n-grams that reach ``min_count`` are stored. Duplicate texts count once, as do repeated passages from
    their ``passage_words``-th word on. So does each near-duplicate cluster, because ``copies`` (by default
    ``near_copies(docs)``) are excluded. This keeps the model from memorizing the documents it will score.
    ``broadcast_entries``, ``wave_bytes`` and ``bucket_bytes`` bound memory and disk usage and do not affect scores.
    """
    if passage_words <= ORDER:
        raise SettingsError(f"passage_words must be over {ORDER}")
    texts = docs.select(content_key(), language_key(), text_or_empty().alias("text"))
    texts = _exclude_duplicates(
        texts, near_copies(docs) if copies is None else copies
    ).drop("content")
    compute_counts = partial(
        count_ngrams, texts, min_count, passage_words, wave_bytes, bucket_bytes
    )
    entries = stage_and_clean_up(
        lambda: _build_entries(compute_counts(), min_count), "ngram-model"
    )
    unknown = entries.filter(F.col("order") == 0).selectExpr(
        "key AS language", "weight AS unknown_weight"
    )
    stored = entries.filter(F.col("order") > 0)
    is_frequent, num_rare = _find_frequency_cutoff(stored, broadcast_entries)
    rare = stored.filter(~is_frequent).drop("count")
    arrays = ModelArrays(
        _collect_by_key(stored.filter(is_frequent), "weight"),
        _build_bloom_filter(rare, num_rare),
    )
    return NgramModel(arrays, rare, unknown)
