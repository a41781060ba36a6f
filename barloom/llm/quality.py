"""Filter out documents that are too short, too repetitive, or atypical for their language.

Perplexity is bounded on both sides: noise and markup score too high, while lists and boilerplate score too low.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.batches import flatten_bytes, rebatch_by_text_size, text_or_empty
from barloom.llm.hashing import (
    HashedWords,
    hash_spans,
    word_byte_mask,
    runs,
    salt_hashes,
    split_words,
    hash_word_ngrams,
)
from barloom.llm.ngram_model import (
    SCORE_COLUMN_TYPES,
    ModelArrays,
    NgramModel,
    content_key,
    fit_ngram_model,
    language_key,
    near_copies,
)
from barloom.llm.staging import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Distance of the lower and upper bounds from a language's median, in deviations. The lower bound is further out
# because good text also gets a low perplexity when the corpus contains many duplicates of it.
BAND_DEVIATIONS = (5.5, 3.5)
# Floor on the deviation of log perplexity, for corpora in which most documents are the same.
MIN_DEVIATION = 0.2
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
DEVIATION_PER_MAD = 1.4826

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> np.ndarray:
    starts, ends = runs(data != ord("\n"), offsets)
    has_word = np.logical_or.reduceat(is_word_byte, starts)
    starts, ends = starts[has_word], ends[has_word]
    row = np.searchsorted(offsets, starts, "right") - 1
    _, first_indices = np.unique(
        salt_hashes(hash_spans(data, starts, ends), row), return_index=True
    )
    return np.bincount(np.delete(row, first_indices), minlength=len(offsets) - 1)


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    hashes, starts = hash_word_ngrams(words, REPEAT_WINDOW)
    window_keys = salt_hashes(hashes, words.row[starts])
    sorted_keys = np.sort(window_keys)
    repeated = np.flatnonzero(
        pc.is_in(
            window_keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
    )
    in_repeated_window = np.zeros(len(words.row), bool)
    in_repeated_window[starts[repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.row[in_repeated_window], minlength=len(words.counts))


def compute_text_counts(texts: pa.Array, words: HashedWords) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` of each text; see ``assess_quality`` for their definitions."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = word_byte_mask(data)
    is_continuation_byte = data >> 6 == 0b10
    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets)
        - _count_per_text(~is_word_byte | is_continuation_byte, offsets),
        "n_symbols": _count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        ),
        "n_dup_lines": _count_duplicate_lines(data, offsets, is_word_byte),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_metrics(docs: DataFrame, model: NgramModel) -> DataFrame:
    texts = docs.select(
        "doc_id", content_key(), language_key(), text_or_empty().alias("text")
    )
    column_types = dict.fromkeys(COUNT_COLUMNS, "bigint") | SCORE_COLUMN_TYPES
    metrics_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(tuple(model.arrays))

    def compute_batch_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        score = ModelArrays(*broadcast_arrays.value).scorer()
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            keys = {name: batch[name] for name in ("doc_id", "content", "language")}
            yield pa.record_batch(
                keys
                | compute_text_counts(batch["text"], words)
                | score(words, batch["language"].to_numpy())
            )

    return model.settle(
        texts.mapInArrow(
            compute_batch_metrics,
            StructType([*texts.drop("text").schema, *metrics_schema]),
        )
    )


def _compute_perplexity_bands(valid_docs: DataFrame) -> DataFrame:
    """Compute, per language, both median log perplexities, the robust deviation, and its per-word equivalent.

    Duplicates count once. The medians are exact; rounding first bounds the number of distinct values they must track.
    """
    texts = valid_docs.dropDuplicates(["content"])
    median_exprs = (
        F.median(F.round(name, 3)) for name in ("log_perplexity", "log_backoff")
    )
    medians = (
        texts.groupBy("language")
        .agg(*median_exprs)
        .toDF("language", "centre", "backoff_centre")
    )
    abs_deviation = DEVIATION_PER_MAD * F.abs(F.col("log_perplexity") - F.col("centre"))
    by_language = texts.join(stage(medians, "centres"), "language").groupBy(
        medians.columns
    )
    word_deviation = F.median(F.round(abs_deviation * F.sqrt("n_words"), 2)).alias(
        "word_deviation"
    )
    return by_language.agg(
        F.median(F.round(abs_deviation, 3)).alias("deviation"), word_deviation
    )


def _apply_quality_rules(
    docs: DataFrame, model: NgramModel | None, deviations: tuple[float, float]
) -> DataFrame:
    n_words = F.col("n_words")
    duplicates = near_copies(docs)
    metrics = _compute_metrics(
        docs, model or fit_ngram_model(docs, copies=duplicates)
    ).withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "log_perplexity": F.try_divide("surprise", n_words),
            "log_backoff": F.try_divide("backoff_surprise", n_words),
        }
    )
    bands = _compute_perplexity_bands(
        metrics.filter("NOT base_failed").join(duplicates, "content", "left_anti")
    )
    with_bands = metrics.join(stage(bands, "bands"), "language", "left")
    deviation = F.greatest(
        "deviation",
        F.try_divide("word_deviation", F.sqrt(n_words)),
        F.lit(MIN_DEVIATION),
    )
    lower = F.col("centre") - deviations[0] * deviation
    upper = F.col("centre") + deviations[1] * deviation
    log_perplexity = F.col("log_perplexity")
    log_backoff = F.expr("log_backoff - backoff_centre + centre")
    return with_bands.select(
        "doc_id",
        "content",
        *COUNT_COLUMNS,
        "base_failed",
        (
            ~F.col("base_failed")
            & F.when(log_perplexity < lower, log_backoff)
            .otherwise(log_perplexity)
            .between(lower, upper)
        ).alias("kept"),
        F.exp(log_perplexity).alias("perplexity"),
        F.exp(log_backoff).alias("backoff_perplexity"),
        F.exp(lower).alias("lower_band"),
        F.exp(upper).alias("upper_band"),
    )


def assess_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    deviations: tuple[float, float] = BAND_DEVIATIONS,
) -> DataFrame:
    """Compute quality metrics and a keep flag from each full text. If no ``model`` is given, fit one on ``docs``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the ``SYMBOLS``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in five-word
    windows that occur more than once. ``base_failed`` flags documents with under 10 words or over 20% repeated words.
    Any other document is ``kept`` if its ``perplexity`` lies between its language's ``lower_band`` and ``upper_band``,
    which are wider for short texts because their perplexity varies more.

    Exact and near duplicates count once in the model and in the bands. A text that the model has memorized anyway
    falls below the lower band and is evaluated on its ``backoff_perplexity`` instead. This is the perplexity under the
    lower orders, whose counts are not inflated by duplicates, rescaled to the same median.

    A null or empty text has zero counts, fails, and has a null perplexity. A null ``lang`` is treated as a separate
    language. Each input row produces one output row, even if its id is null or duplicated; other columns are ignored.
    """
    return _apply_quality_rules(docs, model, deviations).drop("content")


def filter_by_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    deviations: tuple[float, float] = BAND_DEVIATIONS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, with all their columns."""
    rejected = _apply_quality_rules(docs, model, deviations).filter("NOT kept")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id", content_key()).alias("key")
    )
    return keyed_docs.join(
        rejected.select(F.struct("doc_id", "content").alias("key")), "key", "left_anti"
    ).select("row.*")
