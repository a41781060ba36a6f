"""Byte-level BPE tokenization from a ranks file, backed by sentencepiece.

Each byte is mapped to a unique character, and each token becomes a piece whose score is its negated rank. With
identity normalisation, sentencepiece then applies the merges within a pre-token in exact rank order.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import SettingsError
from barloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
)

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKEN_CACHE_SIZE = 1 << 18
# A code point that Unicode will never assign.
UNASSIGNED_CHAR = "\uffff"
# Scan code points in batches, because scanning all of Unicode at once uses over 100 MB.
CODE_POINT_BATCH_SIZE = 1 << 12

# Map bytes to characters starting at U+0100, none of which has a special meaning in sentencepiece.
BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
CHAR_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_CHAR.items()}

# Field numbers and enum values of sentencepiece's ModelProto.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
TRAINER_MODEL_TYPE = 3
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
TYPE_UNKNOWN = 2
TYPE_CONTROL = 3
MODEL_TYPE_BPE = 2


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read a ranks file with one base64-encoded token and its rank per line."""
    lines = filter(None, Path(ranks_file).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise SettingsError(f"{ranks_file} must rank all 256 single bytes")
    return ranks


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model whose piece ids are the ranks. Unused ranks get placeholder pieces."""
    tokens = {rank: token for token, rank in ranks.items()}
    pieces = [
        (
            _encode_field(PIECE_TEXT, _bytes_to_chars(tokens[rank]).encode())
            + _encode_field(PIECE_SCORE, -float(rank))
            if tokens.get(rank)
            else _encode_field(PIECE_TEXT, b"<free %d>" % rank)
            + _encode_field(PIECE_TYPE, TYPE_CONTROL)
        )
        for rank in range(max(tokens) + 1)
    ]
    pieces.append(
        _encode_field(PIECE_TEXT, b"<unk>") + _encode_field(PIECE_TYPE, TYPE_UNKNOWN)
    )
    flags = (
        _encode_field(flag, 0)
        for flag in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    )
    return (
        b"".join(_encode_field(MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(
            MODEL_TRAINER, _encode_field(TRAINER_MODEL_TYPE, MODEL_TYPE_BPE)
        )
        + _encode_field(
            MODEL_NORMALIZER,
            _encode_field(NORMALIZER_NAME, b"identity") + b"".join(flags),
        )
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


@cache
def recent_characters() -> str:
    """Return the letters and digits known to ``regex`` but not to the tokenizer libraries' older Unicode tables."""
    remove_known = tokenizers.normalizers.Replace(
        tokenizers.Regex(r"[\p{L}\p{N}]"), ""
    ).normalize_str
    blocks = (
        "".join(map(chr, block))
        for block in batched(range(sys.maxunicode + 1), CODE_POINT_BATCH_SIZE)
    )
    return "".join(
        remove_known("".join(regex.findall(r"[\p{L}\p{N}]+", block)))
        for block in blocks
    )


class ByteBpeCodec:
    """Encodes and decodes batches with a model built by ``serialise_model``.

    Pre-tokenization treats ``recent_chars`` as unassigned, so upgrading ``regex`` does not change token ids.
    """

    def __init__(
        self, model_proto: bytes, recent_chars: str = "", pattern: str = SPLIT_PATTERN
    ):
        self._stand_ins = dict.fromkeys(map(ord, recent_chars), UNASSIGNED_CHAR)
        self._any_recent = f"[{UNASSIGNED_CHAR}{recent_chars}]"
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._pattern = regex.compile(pattern)
        self._packed_ids = lru_cache(PRE_TOKEN_CACHE_SIZE)(self._encode_pre_token)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._whole = {piece: rank for rank, piece in enumerate(pieces)}
        tokens = [
            None if piece.isascii() else piece.translate(CHAR_TO_BYTE).encode("latin-1")
            for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.large_binary())

    def _encode_pre_token(self, pre_token: str) -> bytes:
        chars = _bytes_to_chars(pre_token.encode())
        ids = self._model.encode(chars)
        # With ranks files, a pre-token in the vocabulary is a single token even if no merge sequence produces it.
        if len(ids) > 1 and chars in self._whole:
            ids = [self._whole[chars]]
        return struct.pack(f"<{len(ids)}i", *ids)

    def _pre_tokens(self, text: str, has_recent_chars: bool) -> list[str]:
        if not has_recent_chars:
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(text.translate(self._stand_ins))
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        splits = map(
            self._pre_tokens,
            texts.to_pylist(),
            pc.match_substring_regex(texts, self._any_recent).to_pylist(),
        )
        packed = [b"".join(map(self._packed_ids, pre_tokens)) for pre_tokens in splits]
        return to_list_array(
            np.frombuffer(b"".join(packed), "<i4"),
            sizes_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        values, offsets = flatten_lists(ids)
        if (
            not np.all((values >= 0) & (values < len(self._tokens)))
            or (tokens := self._tokens.take(values)).null_count
        ):
            raise ValueError("an id is null or not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _broadcast_model(df: DataFrame, ranks_file: str) -> Broadcast:
    """Broadcast the model. Its size depends only on the vocabulary: about 1 MB for 50,000 tokens."""
    return df.sparkSession.sparkContext.broadcast(
        (serialise_model(read_ranks(ranks_file)), recent_characters())
    )


def encode(
    docs_df: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, encoding each match of ``pattern`` independently.

    No special tokens are added. Null or empty text yields an empty list. Each input row produces one output row,
    even if its ``doc_id`` is null or duplicated; other columns are ignored. No shuffle is required.
    """
    model_bc = _broadcast_model(docs_df, ranks_file)

    def init_encoder():
        codec = ByteBpeCodec(*model_bc.value, pattern)
        return lambda texts: {"ids": codec.encode(texts)}

    return map_text_batches(docs_df, init_encoder, "ids array<int>")


def decode(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``ids``. A null list yields empty bytes; an unknown id raises."""
    model_bc = _broadcast_model(encoded_df, ranks_file)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(ByteBpeCodec(*model_bc.value).decode, batches)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs_df: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` (little-endian uint32) and ``decoded``."""
    model_bc = _broadcast_model(docs_df, ranks_file)

    def init_codec():
        codec = ByteBpeCodec(*model_bc.value, pattern)

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = codec.encode(texts)
            values, offsets = flatten_lists(ids)
            packed = to_binary_array(values.astype("<u4").view(np.uint8), 4 * offsets)
            return {
                "packed_ids": packed.cast(pa.binary()),
                "decoded": codec.decode(ids),
            }

        return encode_and_decode

    return map_text_batches(docs_df, init_codec, "packed_ids binary, decoded binary")
