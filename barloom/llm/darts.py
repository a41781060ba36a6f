"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element defines a (weight, rank) plane. Hashing generates random points ("darts") on it as a unit-rate Poisson
process, identical for every text. A dart hits a text if it lies below the text's weight for that element. Each dart
is hashed to one signature coordinate, which keeps the hit with the minimum rank. The probability that two texts
match in a coordinate then equals their weighted Jaccard similarity. The cost is a few hashes per element plus about
k log k darts for k coordinates, rather than k hashes per element.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barloom.llm.batches import sizes_to_offsets, ragged_indices
from barloom.llm.hashing import mix64, salt_hashes, split_words, hash_word_ngrams

ELEMENT_BITS = 48
FIRST_REGION_RANKS = 0.25
EMPTY_RANK = ~np.uint64(0)


class Shingles(NamedTuple):
    """The distinct shingles of up to 65,536 texts, as sorted keys: row index in the high bits, hash in the low bits."""

    keys: np.ndarray
    weights: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return (self.keys >> ELEMENT_BITS).view(np.int64)

    @property
    def element(self) -> np.ndarray:
        return self.keys & (1 << ELEMENT_BITS) - 1


def build_weighted_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Build word n-gram shingles weighted by 1 + ln(count). A text shorter than ``ngram_size`` is a single shingle."""
    if len(texts) > 1 << 64 - ELEMENT_BITS:
        raise ValueError("too many texts for one batch")
    words = split_words(texts)
    hashes, ngram_starts = hash_word_ngrams(words, ngram_size)
    short_rows = np.flatnonzero(words.counts < ngram_size)
    idx, pos = ragged_indices(words.counts[short_rows])
    short_hashes = np.zeros(len(short_rows), np.uint64)
    np.add.at(
        short_hashes,
        idx,
        salt_hashes(
            words.hashes[sizes_to_offsets(words.counts)[short_rows][idx] + pos], pos
        ),
    )
    rows = np.concatenate((words.row[ngram_starts], short_rows)).astype(np.uint64)
    elements = np.concatenate((hashes, short_hashes)) >> 64 - ELEMENT_BITS
    keys, counts = np.unique(rows << ELEMENT_BITS | elements, return_counts=True)
    return Shingles(keys, 1 + np.log(counts))


def weighted_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between corresponding rows of ``left`` and ``right``."""
    idx = np.minimum(np.searchsorted(right.keys, left.keys), len(right.keys) - 1)
    intersection = np.bincount(
        left.row,
        np.minimum(left.weights, right.weights[idx]) * (right.keys[idx] == left.keys),
    )
    return intersection / (
        np.bincount(left.row, left.weights)
        + np.bincount(right.row, right.weights)
        - intersection
    )


def _poisson_thresholds(mean: float) -> np.ndarray:
    """Return the Poisson CDF scaled to 64 bits, for inverse transform sampling from a uniform hash."""
    k = np.arange(1, int(mean + 10 * mean**0.5) + 12)
    pmf = np.exp(np.concatenate(([0], np.cumsum(np.log(mean / k)))) - mean)
    return np.minimum(np.cumsum(pmf) * 2**32, 2**32 - 1).astype(np.uint64) << 32


def dart_minhash_signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Compute a signature of ``num_hashes`` 32-bit dart fingerprints for each text.

    The weight axis is split into unit-width cells, and the rank axis into regions that double in length. A text is
    complete once all its coordinates are filled at the end of a region, because all later darts have higher ranks.
    """
    shingle_idx, level = ragged_indices(np.ceil(shingles.weights).astype(np.int64))
    cell_hash = salt_hashes(shingles.element[shingle_idx], level)
    row = shingles.row[shingle_idx]
    hit_threshold = (
        np.minimum(shingles.weights[shingle_idx] - level, 1) * 2**32
    ).astype(np.uint64)
    min_ranks = np.full((row[-1] + 1, num_hashes), EMPTY_RANK)
    for region in count():
        draw = salt_hashes(cell_hash, region)
        cdf = _poisson_thresholds(FIRST_REGION_RANKS * 2 ** max(region - 1, 0))
        nonempty_cells = np.flatnonzero(draw >= cdf[0])
        cell_idx, dart_idx = ragged_indices(
            np.searchsorted(cdf, draw[nonempty_cells], "right")
        )
        cell_idx = nonempty_cells[cell_idx]
        rank = salt_hashes(draw[cell_idx], dart_idx)
        dart_hash = mix64(rank)
        hit_rank = np.where(
            dart_hash >> 32 < hit_threshold[cell_idx],
            region << 56 | rank >> 8,
            EMPTY_RANK,
        )
        coordinate = ((dart_hash & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            min_ranks.reshape(-1), row[cell_idx] * num_hashes + coordinate, hit_rank
        )
        pending = (min_ranks == EMPTY_RANK).any(axis=1)[row]
        if not pending.any():
            return min_ranks.astype(np.int32)
        cell_hash = cell_hash[pending]
        row = row[pending]
        hit_threshold = hit_threshold[pending]
