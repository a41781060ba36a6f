"""Token counting for a SentencePiece BPE model, vectorized over all pre-tokens in a batch.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each pass, every pre-token merges its
lowest-ranked pair. A pre-token is finished when no merge applies, and its remaining symbols give its token count.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from barloom.errors import SettingsError
from barloom.llm.batches import (
    to_binary_array,
    slice_by_size,
    flatten_bytes,
    map_text_batches,
    sizes_to_offsets,
)

SPACE_MARKER = "▁"
NO_MERGE = np.iinfo(np.int32).max
# Large batches deduplicate more words; merging then runs in chunks that fit in the CPU cache.
BATCH_BYTES = 8 << 20
MERGE_BYTES = 1 << 17
# Validation text: a model with unsupported normalization or splitting gives a different token count for it.
PROBE_TEXT = (
    f"  The ﬁrst\tCAFÉ  costs 1234 €;\r\n<s> \U0001f9ff{SPACE_MARKER}x{' ' * 203}y "
)


@dataclass(frozen=True)
class MergeTable:
    """A BPE model as lookup arrays. Symbols are piece ids, plus one symbol per UTF-8 length for unknown characters."""

    symbol_of: np.ndarray  # indexed by code point
    tokens_of: (
        np.ndarray
    )  # indexed by symbol: 1, or the byte-fallback length of an unknown character
    pairs: (
        np.ndarray
    )  # sorted keys (left * symbol count + right), terminated by a sentinel
    ranks: np.ndarray  # merge rank of each pair
    merged: np.ndarray  # resulting symbol of each pair
    longest_indent: int

    @classmethod
    def load(cls, model_file: str) -> "MergeTable":
        """Load a BPE model with byte fallback, identity normalization and a leading space; reject any other model."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocab_size = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            index
            for index in range(vocab_size)
            if not any(check(index) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(index).replace(SPACE_MARKER, " "): index
            for index in normal_ids
        }
        rank_by_id = np.unique(
            [-model.get_score(index) for index in range(vocab_size)],
            return_inverse=True,
        )[1]

        symbol_of = np.repeat(
            np.arange(vocab_size, vocab_size + 4, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, 0x110000]),
        )
        characters = [piece for piece in vocab if len(piece) == 1]
        symbol_of[[ord(piece) for piece in characters]] = [
            vocab[piece] for piece in characters
        ]
        merges = sorted(
            (
                vocab[piece[:split]] * (vocab_size + 4) + vocab[piece[split:]],
                rank_by_id[index],
                index,
            )
            for piece, index in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        pairs, ranks, merged = np.array(
            [*merges, ((vocab_size + 4) ** 2, NO_MERGE, 0)]
        ).T
        tokens_of = np.concatenate((np.ones(vocab_size, np.int64), [1, 2, 3, 4]))
        max_indent = max(
            (len(piece) for piece in vocab if not piece.strip(" ")), default=1
        )
        table = cls(
            symbol_of,
            tokens_of,
            pairs.copy(),
            ranks.astype(np.int32),
            merged.astype(np.int32),
            max_indent,
        )

        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or table.count(pa.array([PROBE_TEXT]))[0] != len(
            model.encode(PROBE_TEXT)
        ):
            raise SettingsError(
                f"{model_file} is not a word-bounded BPE model with byte fallback and no normalisation"
            )
        return table

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        texts, indent_tokens = self._shorten_indents(
            pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        )
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        distinct = pre_tokens.dictionary.cast(pa.large_string())
        counts = np.zeros(len(distinct), np.int64)
        for chunk in slice_by_size(pc.binary_length(distinct).to_numpy(), MERGE_BYTES):
            counts[chunk] = self._surviving_symbols(distinct[chunk])
        return (
            np.diff(
                sizes_to_offsets(counts[pre_tokens.indices.to_numpy()])[
                    np.searchsorted(boundaries, offsets)
                ]
            )
            + indent_tokens
        )

    def _shorten_indents(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray | int]:
        """Remove and count whole tokens inside long runs of spaces, where tied ranks allow only one merge per pass."""
        width = self.longest_indent
        if not pc.any(pc.match_substring(texts, " " * 4 * width)).as_py():
            return texts, 0
        long_run_pattern = re.compile(f"( {{{3 * width}}})(?: {{{width}}})+")
        shortened = pa.array(
            [long_run_pattern.sub(r"\1", text) for text in texts.to_pylist()],
            pa.string(),
        )
        return (
            shortened,
            pc.subtract(pc.binary_length(texts), pc.binary_length(shortened)).to_numpy()
            // width,
        )

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        sizes = pc.utf8_length(pre_tokens).to_numpy()
        code_points = np.frombuffer(
            flatten_bytes(pre_tokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self.symbol_of[code_points]
        counts = np.add.reduceat(self.tokens_of[symbols], sizes_to_offsets(sizes)[:-1])
        # ranks[i] is the merge rank of symbols i and i + 1.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[sizes_to_offsets(sizes)[1:] - 1] = NO_MERGE
        active = np.arange(len(sizes))
        while len(active):
            min_ranks = np.minimum.reduceat(ranks, sizes_to_offsets(sizes)[:-1])
            can_merge = min_ranks != NO_MERGE
            word_idx = np.repeat(np.arange(len(sizes)), sizes)
            keep = can_merge[word_idx]
            pos = self._merge(
                symbols,
                ranks,
                np.append(word_idx, -1),
                np.flatnonzero(keep & (ranks == min_ranks[word_idx])),
            )
            keep[pos + 1] = False
            num_merges = np.bincount(word_idx[pos], minlength=len(sizes))
            counts[active] -= num_merges
            symbols = symbols[keep]
            ranks = ranks[keep]
            sizes = (sizes - num_merges)[can_merge]
            active = active[can_merge]
        return counts

    def _merge(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        word_idx: np.ndarray,
        pos: np.ndarray,
    ) -> np.ndarray:
        """Merge the lowest-ranked pairs at ``pos`` in place and return the positions that were merged.

        The caller must discard the right symbol of each merged pair. Within a pre-token, merges apply left to right
        without overlap and stop after one that creates a pair of equal or lower rank. This is equivalent to
        applying them one at a time.
        """
        index = np.arange(len(pos))
        pos = pos[
            (
                index
                - np.maximum.accumulate(
                    np.where(np.diff(pos, prepend=-2) == 1, 0, index)
                )
            )
            % 2
            == 0
        ]
        merged = self.merged[
            np.searchsorted(self.pairs, self._key(symbols[pos], symbols[pos + 1]))
        ]
        pair_word_idx = word_idx[pos]
        has_left = word_idx[pos - 1] == pair_word_idx
        has_right = word_idx[pos + 2] == pair_word_idx
        is_adjacent = has_left & (np.diff(pos, prepend=-3) == 2)
        left_rank = np.where(
            has_left,
            self._rank(
                np.where(is_adjacent, np.roll(merged, 1), symbols[pos - 1]), merged
            ),
            NO_MERGE,
        )
        right_rank = np.where(
            has_right, self._rank(merged, symbols.take(pos + 2, mode="clip")), NO_MERGE
        )

        prior_stops = sizes_to_offsets(np.minimum(left_rank, right_rank) <= ranks[pos])[
            :-1
        ]
        is_valid = prior_stops == np.maximum.accumulate(
            np.where(np.diff(pair_word_idx, prepend=-1) != 0, prior_stops, 0)
        )
        symbols[pos[is_valid]], ranks[pos[is_valid]] = (
            merged[is_valid],
            right_rank[is_valid],
        )
        ranks[(pos - 1 - is_adjacent)[is_valid & has_left]] = left_rank[
            is_valid & has_left
        ]
        return pos[is_valid]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.tokens_of) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        pair_idx = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[pair_idx] == keys, self.ranks[pair_idx], NO_MERGE)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's full text, matching SentencePiece's count.

    No BOS or EOS token is added, and strings such as ``<s>`` are treated as plain text. Null or empty text counts as 0.
    Returns one row per input row, including null and duplicate ids. Other columns are ignored. No shuffle is needed.
    """
    # Safe to broadcast: the array sizes depend only on the vocabulary and the Unicode range.
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        vars(MergeTable.load(model_file))
    )

    def make_counter():
        table = MergeTable(**broadcast_table.value)
        return lambda texts: {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": table.count(texts),
        }

    return map_text_batches(
        docs, make_counter, "n_bytes bigint, n_tokens bigint", BATCH_BYTES
    )
