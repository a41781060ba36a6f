"""Vectorized 64-bit hashing of the words, word n-grams and lines in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barloom.llm.batches import flatten_bytes, sizes_to_offsets, ragged_indices

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SortedTable = tuple[np.ndarray, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive a new hash from each hash and its small integer salt."""
    return mix64(hashes + np.atleast_1d(salts).astype(np.uint64) * GOLDEN_GAMMA)


class HashLookup:
    """Lookup table over sorted hashes. Hashes are uniform, so their top bits index the start of a linear probe."""

    def __init__(self, table: SortedTable, default: float):
        hashes, values = table
        self._shift = 62 - len(hashes).bit_length()
        self._starts = np.searchsorted(
            hashes >> self._shift, np.arange(1 << 64 - self._shift, dtype=np.uint64)
        )
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._values = np.append(values, values.dtype.type(default))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        positions = self._starts[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < hashes[pending]]
        return self._values[np.where(self._hashes[positions] == hashes, positions, -1)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )

    def hash_chunks(
        positions: np.ndarray, remaining: np.ndarray, salts: np.ndarray | int
    ) -> np.ndarray:
        return salt_hashes(
            mix64(
                uint64_view[positions]
                << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            ),
            salts,
        )

    lengths = ends - starts
    hash_sums = hash_chunks(starts, lengths, 0)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    long_span_idx, chunk_idx = ragged_indices(extra_chunk_counts)
    span_idx = long_spans[long_span_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    chunk_hashes = hash_chunks(
        starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets, chunk_idx + 1
    )
    hash_sums[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
    )
    return salt_hashes(hash_sums, lengths)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of True in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class HashedWords(NamedTuple):
    """The hash and row index of each word in a batch, in text order, and the word count per row."""

    hashes: np.ndarray
    row: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word, preserving case and punctuation."""
    data, offsets = flatten_bytes(texts)
    starts, ends = runs(word_byte_mask(data), offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    return HashedWords(
        hash_spans(data, starts, ends), np.repeat(np.arange(len(texts)), counts), counts
    )


def hash_word_ngrams(
    words: HashedWords, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of each word n-gram. N-grams never cross text boundaries."""
    num_windows = max(len(words.hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += words.hashes[offset : offset + num_windows]
    starts = np.flatnonzero(words.row[:num_windows] == words.row[ngram_size - 1 :])
    return mix64(hashes[starts]), starts
