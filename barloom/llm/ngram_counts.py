"""Kneser-Ney counts of all unigrams, bigrams and trigrams in a corpus, with repeated passages counted once.

Each word is identified by a 64-bit hash of the word and its language, so no vocabulary or language list is needed.
Nearly every trigram occurs only once, so a full trigram table is several times the size of the text. However, n-grams
with different second-to-last words share no counts, so they are processed in separate passes (waves), each of which
retains only what smoothing needs.

For the same reason, each wave is shuffled into buckets by that word, with many occurrences packed into each row, and
each bucket is counted independently. A skewed context that is too frequent for one bucket is salted into several
splits, whose partial counts are merged afterwards.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from barloom.llm.hashing import HashLookup, HashedWords, mix64, salt_hashes, split_words
from barloom.llm.staging import stage, stage_and_clean_up

# The columns holding an n-gram's words, from last to first.
WORD_COLUMNS = ("word", "previous", "earliest")
ORDER = len(WORD_COLUMNS)
# An n-gram or context key is the XOR of its word hashes, each rotated by this many bits per position.
TURN_BITS = 21
OCCURRENCE_COLUMNS = ("language", *WORD_COLUMNS, "passage")
WAVE_BYTES = 1 << 25
# Every wave scans all texts. At this limit, one wave's packed occurrences are about two thirds the size of the text.
MAX_WAVES = 6
# Approximate bytes of input text per bucket.
BUCKET_BYTES = 3 << 20
# A split of a skewed context holds one occurrence per this many bucket bytes: a quarter of a bucket for prose.
SPLIT_DIVISOR = 24
SAMPLES_PER_SPLIT = 256
# A task packs and flushes its buffered occurrences once it holds this many.
PACK_BATCH_SIZE = 1 << 18

# The row kinds returned by ``count_ngrams``, plus ``NGRAM_PART``, which is internal to a wave.
STORED, CONTEXT_TOTAL, SEEN_TIMES, WORD_PART, NGRAM_PART = range(5)
COUNT_COLUMNS = (
    "kind",
    "order",
    "language",
    *WORD_COLUMNS,
    "context",
    "count",
    "times",
)


def get_ngram_words(words: HashedWords, languages: np.ndarray) -> list[np.ndarray]:
    """Return the ``WORD_COLUMNS`` of the n-gram ending at each word, padding text starts with the language hash."""
    padding = mix64(languages.view(np.uint64))[words.row]
    ngram_words = [mix64(words.hashes ^ padding)]
    for lag in range(1, ORDER):
        ngram_words.append(padding.copy())
        np.copyto(
            ngram_words[lag][lag:],
            ngram_words[0][:-lag],
            where=words.row[lag:] == words.row[:-lag],
        )
    return ngram_words


def compute_entry_keys(ngram_words: list[np.ndarray]) -> list[np.ndarray]:
    """Return the unigram key, followed by the context key and n-gram key of each higher order."""
    keys, context = [ngram_words[0]], np.uint64(0)
    for lag in range(1, len(ngram_words)):
        context = context ^ (
            ngram_words[lag] << lag * TURN_BITS
            | ngram_words[lag] >> 64 - lag * TURN_BITS
        )
        keys += [context, context ^ ngram_words[0]]
    return keys


def context_key(order: int) -> Column:
    """Return the context key of a row's last ``order`` words, matching ``compute_entry_keys``."""
    key = F.lit(0).cast("bigint")
    for lag, name in enumerate(WORD_COLUMNS[1:order], 1):
        bits = lag * TURN_BITS
        key = key.bitwiseXOR(
            F.shiftleft(name, bits).bitwiseOR(F.shiftrightunsigned(name, 64 - bits))
        )
    return key


def ngram_key(order: int) -> Column:
    """Return the n-gram key of a row's last ``order`` words, matching ``compute_entry_keys``."""
    return context_key(order).bitwiseXOR(F.col("word"))


def _hash_passages(
    words: HashedWords, trigrams: np.ndarray, indices: np.ndarray, passage_words: int
) -> np.ndarray:
    """Hash the passage ending at each word in ``indices``, salted with the word's position in that passage.

    Words too close to the start of their text to end a passage use the text's first passage instead.
    """
    offsets = sizes_to_offsets(words.counts)
    row = words.row[indices]
    lookback = passage_words - ORDER
    text_starts = offsets[row]
    is_near_start = indices - text_starts < passage_words - 1
    starts = np.where(is_near_start, text_starts, indices - lookback)
    ends = np.where(
        is_near_start,
        np.minimum(text_starts + passage_words, offsets[row + 1]),
        indices + 1,
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(trigrams))))
    return salt_hashes(prefix_sums[ends] - prefix_sums[starts], indices - starts)


def _estimate_context_splits(texts: DataFrame, split_size: int) -> HashLookup:
    """Estimate how many splits of up to ``split_size`` occurrences each context needs; 1 unless it is skewed.

    As in range partitioning, sampling affects only how balanced the splits are, never the counts.
    """

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            keys = compute_entry_keys(
                get_ngram_words(
                    split_words(batch["text"]), batch["language"].to_numpy()
                )
            )
            yield pa.record_batch(
                {"context": np.concatenate(keys[1::2]).view(np.int64)}
            )

    samples_per_split = min(SAMPLES_PER_SPLIT, split_size)
    sample = texts.sample(fraction=samples_per_split / split_size, seed=0).mapInArrow(
        extract_contexts, "context bigint"
    )
    skewed = stage(
        sample.groupBy("context").count().where(F.col("count") > samples_per_split),
        "frequent",
    ).toArrow()
    keys = skewed["context"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return HashLookup(
        (
            keys[order],
            np.ceil(skewed["count"].to_numpy()[order] / samples_per_split).astype(
                np.uint64
            ),
        ),
        1,
    )


class _PartitionLayout(NamedTuple):
    """The number of waves, buckets per wave, and splits (``pieces``) per context."""

    waves: int
    buckets: int
    pieces: HashLookup

    def bucket_of(self, occurrences: np.ndarray) -> np.ndarray:
        """Return the bucket id of each occurrence.

        Skewed contexts are salted by the value whose distinct count is taken (the preceding word for bigrams, the
        passage for trigrams), so the partial counts can be summed.
        """
        _, word, previous, earliest, passage = occurrences
        bigram_context, trigram_context = compute_entry_keys(
            [word, previous, earliest]
        )[1::2]
        salted_key = salt_hashes(previous, earliest % self.pieces[bigram_context])
        return (
            mix64(
                salted_key + trigram_context * (passage % self.pieces[trigram_context])
            )
            % self.buckets
        )

    def parcels(self, occurrences: np.ndarray) -> pa.RecordBatch:
        """Pack the ``OCCURRENCE_COLUMNS`` as binary values, one row per ``bucket``, dropping most duplicates."""
        bucket, (previous, earliest, passage) = (
            self.bucket_of(occurrences),
            occurrences[2:],
        )
        # Sorting clusters equal words, which improves shuffle compression and makes duplicates adjacent.
        order = np.argsort(
            bucket << 40 | previous >> 46 << 22 | earliest >> 54 << 12 | passage >> 52
        )
        columns = occurrences.take(order, axis=1)
        is_new = np.ones(len(order), bool)
        is_new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
        bucket = bucket[order][is_new].astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        offsets = 8 * np.append(starts, len(bucket))
        packed = [
            to_binary_array(column[is_new].view(np.uint8), offsets).cast(pa.binary())
            for column in columns
        ]
        return pa.record_batch(
            [bucket[starts], *packed], ["bucket", *OCCURRENCE_COLUMNS]
        )


def _extract_occurrences(
    texts: DataFrame, passage_words: int, layout: _PartitionLayout, wave: int
) -> DataFrame:
    def extract_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            languages = batch["language"].to_numpy().view(np.uint64)
            ngram_words = get_ngram_words(words, languages)
            indices = np.flatnonzero(ngram_words[1] % layout.waves == wave)
            passages = _hash_passages(
                words, compute_entry_keys(ngram_words)[-1], indices, passage_words
            )
            buffer.append(
                np.stack(
                    [
                        languages[words.row[indices]],
                        *(column[indices] for column in ngram_words),
                        passages,
                    ]
                )
            )
            if sum(chunk.shape[1] for chunk in buffer) >= PACK_BATCH_SIZE:
                yield layout.parcels(np.hstack(buffer))
                buffer = []
        if buffer:
            yield layout.parcels(np.hstack(buffer))

    return texts.mapInArrow(
        extract_and_pack,
        ", ".join(["bucket int", *(f"{name} binary" for name in OCCURRENCE_COLUMNS)]),
    )


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative row index, the row count and the sum of ``values`` for each distinct key."""
    group_ids, distinct_keys = pd.factorize(keys)
    group_rows, sums = np.zeros((2, len(distinct_keys)), np.int64)
    group_rows[group_ids] = np.arange(len(keys))
    np.add.at(sums, group_ids, values)
    return group_rows, np.bincount(group_ids), sums


def _count_bucket(
    packed: pa.Table, context_splits: HashLookup, min_count: int
) -> Iterator[tuple[int, int, dict]]:
    """Yield ``(kind, order, columns)`` for one bucket. N-grams of a split context appear only as ``NGRAM_PART``."""
    columns = {
        name: flatten_bytes(packed[name].combine_chunks())[0].view(np.int64)
        for name in OCCURRENCE_COLUMNS
    }
    keys = compute_entry_keys([columns[name].view(np.uint64) for name in WORD_COLUMNS])

    def take_ngrams(indices: np.ndarray, order: int) -> dict:
        return {
            name: columns[name][indices] for name in ("language", *WORD_COLUMNS[:order])
        }

    indices = np.flatnonzero(
        ~pd.Series(keys[-1] + columns["passage"].view(np.uint64)).duplicated()
    )
    times = np.ones(len(indices), np.int64)
    for order in range(ORDER, 1, -1):
        group_rows, count, times = _aggregate_by_key(
            keys[2 * order - 2][indices], times
        )
        indices = indices[group_rows]
        context = keys[2 * order - 3][indices]
        is_split = context_splits[context] > 1
        split = np.flatnonzero(is_split)
        unsplit = np.flatnonzero(~is_split)
        yield NGRAM_PART, order, take_ngrams(indices[split], order) | {
            "count": count[split],
            "times": times[split],
        }
        indices, count, times, context = (
            indices[unsplit],
            count[unsplit],
            times[unsplit],
            context[unsplit].view(np.int64),
        )
        stored = np.flatnonzero(count >= min_count)
        yield STORED, order, take_ngrams(indices[stored], order) | {
            "context": context[stored],
            "count": count[stored],
        }
        in_stored_context = np.flatnonzero(pc.is_in(context, pa.array(context[stored])))
        group_rows, _, totals = _aggregate_by_key(
            context[in_stored_context], count[in_stored_context]
        )
        yield CONTEXT_TOTAL, order, {
            "context": context[in_stored_context[group_rows]],
            "count": totals,
        }
        low_counts = pa.table(
            {"language": columns["language"][indices], "times": count}
        ).filter(count <= 4)
        histogram = low_counts.group_by(
            low_counts.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield SEEN_TIMES, order, {
            "language": histogram["language"],
            "times": histogram["times"],
            "count": histogram["count_all"],
        }
    group_rows, count, times = _aggregate_by_key(keys[0][indices], times)
    yield WORD_PART, 1, take_ngrams(indices[group_rows], 1) | {
        "count": count,
        "times": times,
    }


def _count_by_bucket(
    packed: DataFrame, layout: _PartitionLayout, min_count: int
) -> DataFrame:
    def count_group(bucket: pa.Table) -> pa.Table:
        tables = []
        for kind, order, columns in _count_bucket(bucket, layout.pieces, min_count):
            num_rows = len(columns["count"])
            tables.append(
                pa.table(
                    columns
                    | {
                        "kind": np.full(num_rows, kind),
                        "order": np.full(num_rows, order),
                    }
                )
            )
        return pa.concat_tables(tables, promote_options="default").select(COUNT_COLUMNS)

    buckets = packed.repartitionById(layout.buckets, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        count_group, ", ".join(f"`{name}` bigint" for name in COUNT_COLUMNS)
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _with_kind_and_order(df: DataFrame, kind: int, order: int) -> DataFrame:
    return df.withColumns({"kind": F.lit(kind), "order": F.lit(order)})


def count_of_counts(counts: DataFrame) -> DataFrame:
    """Return, per ``language``, the ``count`` of n-grams seen exactly one, two, three and four ``times``."""
    return (
        counts.where("count <= 4")
        .groupBy("language", F.col("count").alias("times"))
        .count()
    )


def _count_wave(
    texts: DataFrame,
    min_count: int,
    passage_words: int,
    layout: _PartitionLayout,
    wave: int,
) -> DataFrame:
    bucket_counts = stage(
        _count_by_bucket(
            _extract_occurrences(texts, passage_words, layout, wave), layout, min_count
        ),
        "buckets",
    )
    is_partial = F.col("kind").isin(WORD_PART, NGRAM_PART)
    sums = [F.sum(name).alias(name) for name in ("count", "times")]

    def merge_partial_counts(order: int, higher_order: list[DataFrame]) -> DataFrame:
        partial_counts = bucket_counts.where(is_partial & (F.col("order") == order))
        return (
            _union_all([partial_counts, *higher_order])
            .groupBy("language", *WORD_COLUMNS[:order])
            .agg(*sums)
        )

    results, higher_order = [bucket_counts.where(~is_partial)], []
    for order in range(ORDER, 1, -1):
        counts = stage(merge_partial_counts(order, higher_order), "ngrams").withColumn(
            "context", context_key(order)
        )
        stored = counts.where(F.col("count") >= min_count)
        totals = counts.groupBy("context").agg(F.sum("count").alias("count"))
        dfs_by_kind = {
            STORED: stored,
            CONTEXT_TOTAL: totals,
            SEEN_TIMES: count_of_counts(counts),
        }
        results += [
            _with_kind_and_order(df, kind, order) for kind, df in dfs_by_kind.items()
        ]
        higher_order = [counts.withColumn("count", F.lit(1))]
    return _union_all(
        [
            *results,
            _with_kind_and_order(merge_partial_counts(1, higher_order), WORD_PART, 1),
        ]
    )


def count_ngrams(
    texts: DataFrame,
    min_count: int,
    passage_words: int,
    wave_bytes: int = WAVE_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Count the n-grams of ``text`` per ``language``, returning rows with a ``kind``, an ``order`` and a ``count``.

    A trigram counts once per distinct passage of ``passage_words`` words that it ends, and a lower-order n-gram once
    per distinct preceding word. ``STORED`` rows are the bigrams and trigrams that reach ``min_count``, and
    ``CONTEXT_TOTAL`` rows hold the total count for each ``context`` of those n-grams. The other kinds are partial sums:
    ``SEEN_TIMES`` as in ``count_of_counts``, and ``WORD_PART`` of each word's count and number of occurrences
    (``times``).
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_waves = min(total_bytes // wave_bytes + 1, MAX_WAVES)
    context_splits = _estimate_context_splits(
        texts, max(bucket_bytes // SPLIT_DIVISOR, 1)
    )
    run_wave = partial(
        _count_wave,
        texts,
        min_count,
        passage_words,
        _PartitionLayout(
            num_waves, total_bytes // (num_waves * bucket_bytes) + 1, context_splits
        ),
    )
    return _union_all(
        stage_and_clean_up(partial(run_wave, wave), "counts")
        for wave in range(num_waves)
    )
