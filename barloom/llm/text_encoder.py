"""Batch text encoding with a ``tokenizers`` file, using a cache so that each distinct word is encoded only once."""

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barloom.llm.batches import (
    to_binary_array,
    slice_by_size,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
)
from barloom.llm.hashing import hash_spans, word_byte_mask

REMEMBERED_BYTES = 32 << 20
BYTES_PER_CALL = 1 << 16
WORDS_PER_LINE = 64
# Separator used to join words into a line, so that one tokenizer call encodes many of them.
DIVIDER = " ~ "
# Word-level encoding is enabled only if this text gets the same ids whole as it does word by word.
PROBE = "It's  one\tof 20,\nor\r\n two.\x0b\x0cÉtÉ 1 2 ! ! e.g., etc... x.5 a,b a.'s co-op f(x) a!! b*$ "
# Fast path: ASCII-letter words are lowercased and passed directly to the model, provided these words keep their ids.
LETTER_PROBE = ["a", "Tokenizer", "camelCaseWORD", string.ascii_letters]


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace and between an ASCII letter and any of ``!"#$%&()*+,-.``; return words and text offsets."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(~word_byte_mask(data), True)
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= (
        is_letter
        & (data[1:] > ord(" "))
        & (data[1:] <= ord("."))
        & (data[1:] != ord("'"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode`` without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        # The cache: words and their token ids, plus a sorted hash index that points to each word's position.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = ~np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)
        self._divider = self._encode_each([DIVIDER]).flatten().to_pylist()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE, *added_tokens])
        words = pre_tokenize(pa.array([probe]))[0].cast(pa.string()).to_pylist()
        expected_ids = self._encode_each([probe]).values
        self.by_words = (
            len(self._divider) == 1 and self._encode_words(words).values == expected_ids
        )
        fast_ids = self._encode_letters([word.lower() for word in LETTER_PROBE])
        self._skips_to_model = not any(
            map(str.isalpha, added_tokens)
        ) and fast_ids == self._encode_each(LETTER_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_words:
            return flatten_lists(
                pa.concat_arrays(
                    [self._encode_each(chunk) for chunk in _iter_text_chunks(texts)]
                )
            )
        words, text_offsets = pre_tokenize(texts)
        words = words.dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._recall(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return ids, word_offsets[text_offsets]

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return _to_id_list_array(
            [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )

    def _encode_letters(self, words: list[str]) -> pa.ListArray:
        return _to_id_list_array(
            [
                [token.id for token in tokens]
                for tokens in map(self._tokenizer.model.tokenize, words)
            ]
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        lines = [
            words[start : start + WORDS_PER_LINE]
            for start in range(0, len(words), WORDS_PER_LINE)
        ]
        ids = self._encode_each(
            [DIVIDER.join(line) + DIVIDER for line in lines]
        ).values.to_numpy()
        ends = np.flatnonzero(ids == self._divider[0])
        if len(ends) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using the cache for exact matches and encoding the misses."""
        normalized = pc.ascii_lower(pc.ascii_ltrim_whitespace(words))
        use_fast_path = (
            pc.ascii_is_alpha(normalized).to_numpy(zero_copy_only=False)
            & self._skips_to_model
        )
        data, offsets = flatten_bytes(
            words := pc.if_else(use_fast_path, normalized, words)
        )
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        hash_pos = np.searchsorted(self._hashes, hashes[order])
        cache_pos = np.empty(len(words), np.int32)
        cache_pos[order] = self._places[hash_pos]
        is_miss = pc.not_equal(self._words.take(cache_pos), words).to_numpy(
            zero_copy_only=False
        )
        fast_idx = np.flatnonzero(is_miss & use_fast_path)
        slow_idx = np.flatnonzero(is_miss & ~use_fast_path)
        misses = words.take(miss_idx := np.concatenate((fast_idx, slow_idx)))
        cache_pos[miss_idx] = len(self._words) + np.arange(len(misses))
        fast_ids = map(self._encode_letters, _iter_text_chunks(misses[: len(fast_idx)]))
        ids = pa.concat_arrays(
            [
                self._ids,
                *fast_ids,
                *map(self._encode_words, _iter_text_chunks(misses[len(fast_idx) :])),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            insert_pos = hash_pos[is_miss[order]]
            new_idx = order[is_miss[order]]
            index = np.insert(self._hashes, insert_pos, hashes[new_idx]), np.insert(
                self._places, insert_pos, cache_pos[new_idx]
            )
            self._words, self._ids, (self._hashes, self._places) = (
                pa.concat_arrays([self._words, misses]),
                ids,
                index,
            )
        return ids.take(cache_pos)


def _to_id_list_array(ids: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32),
        sizes_to_offsets(list(map(len, ids))),
    )


def _iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), BYTES_PER_CALL):
        yield texts[chunk].to_numpy(zero_copy_only=False).tolist()
