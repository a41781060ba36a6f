"""Tests that token files round-trip the tokenizers library's exact ids, in order, and detect corruption."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.errors import NoDataError
from barloom.llm import queries, text_encoder
from barloom.llm.batches import to_list_array
from barloom.llm.inputs import resolve_tokenizer_path
from barloom.llm.range_coder import (
    IDS_PER_LANE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from barloom.llm.text_encoder import TextEncoder
from barloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows

BLOCK_IDS = 100_003


def encode_with_reference_tokenizer(
    tokenizer_file: str, texts: list[str]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def expected_stream(rows: list[tuple]) -> list[tuple]:
    ids_per_doc = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            queries.STORAGE_TOKENIZER_FILE, [text for _, text in rows]
        )
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for row, ids, offset in zip(rows, ids_per_doc, offsets)
    ]


@pytest.fixture(scope="module")
def blocks() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    # Every triple has 7 in the middle, so predicting its last id requires an order-2 context.
    triples = np.stack([np.arange(10, 26), np.full(16, 7), np.arange(30, 46)], axis=1)
    return {
        "noise": rng.integers(0, 1 << 20, BLOCK_IDS),
        "few": rng.choice(rng.integers(0, 1 << 20, 8), BLOCK_IDS),
        "cycle": np.resize(rng.permutation(500)[:50], BLOCK_IDS),
        "triples": triples[rng.integers(0, 16, BLOCK_IDS)].ravel()[:BLOCK_IDS],
        "unrelated triples": triples[
            rng.integers(0, 16, (BLOCK_IDS, 3)), range(3)
        ].ravel()[:BLOCK_IDS],
        "constant": np.full(BLOCK_IDS, (1 << 20) - 1),
        "short": np.array([5]),
        "empty": np.array([], int),
        **{
            f"runs of {run_length}": np.repeat(np.arange(BLOCK_IDS), run_length)[
                :BLOCK_IDS
            ]
            for run_length in (1, 5)
        },
        **{
            f"zipf {i}": np.minimum(rng.zipf(1.1 + i / 5, BLOCK_IDS), 99_999)
            for i in range(3)
        },
    }


@pytest.fixture(scope="module")
def coded(blocks) -> dict[str, bytes]:
    return {kind: encode_block(ids, 20) for kind, ids in blocks.items()}


def test_all_block_kinds_round_trip(blocks, coded):
    for kind, ids in blocks.items():
        np.testing.assert_array_equal(decode_block(coded[kind], 20), ids)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 7), max_size=400))
def test_arbitrary_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, int), 3), 3).tolist() == ids


@pytest.mark.parametrize(
    ("kind", "entropy"), [("constant", 0), ("cycle", 0), ("few", 3), ("noise", 20)]
)
def test_encoded_size_is_within_ten_percent_of_entropy_plus_lane_overhead(
    coded, kind, entropy
):
    """Per-lane overhead is a length byte, a final range coder digit and three ids coded with a nearly untrained model."""
    assert (
        8 * len(coded[kind]) / BLOCK_IDS
        < 1.1 * entropy + (8 + 32 + 3 * 22) / IDS_PER_LANE
    )


def test_order_two_context_saves_most_of_four_predictable_bits(coded):
    assert (
        8 * (len(coded["unrelated triples"]) - len(coded["triples"])) / (BLOCK_IDS / 3)
        > 2
    )


def test_model_adapts_to_repeats_late_in_large_block():
    ids = np.concatenate(
        (np.zeros(200_000, int), np.resize(np.arange(1, 502), 200_000))
    )
    block = encode_block(ids, 9)
    np.testing.assert_array_equal(decode_block(block, 9), ids)
    assert 8 * len(block) / len(ids) < 1


def test_rejects_corrupt_blocks_and_out_of_range_ids(coded):
    block = coded["cycle"]
    # Deliberately corrupted copies of a valid block.
    for corrupted in [
        block[:-4],
        b"",
        *(block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 5, 9, 20)),
    ]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted, 20)
    with pytest.raises(ValueError):
        encode_block(np.array([1 << 16]), 16)


@pytest.fixture(scope="module")
def encoders() -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER_FILE)
    ).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aZé's.,!*-\"~ \n1́<|>"), min_size=1, max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    assert encoder.by_words
    actual = to_list_array(*encoder.encode(pa.array(texts))).to_pylist()
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", queries.STORAGE_TOKENIZER_FILE])
def test_ids_match_reference_without_cache_and_with_space_preserving_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr(text_encoder, "REMEMBERED_BYTES", 0)
    encoder = TextEncoder(Path(resolve_tokenizer_path(name)).read_text())
    texts = EDGE_CASE_TEXTS[1:]
    assert to_list_array(
        *encoder.encode(pa.array(texts))
    ).to_pylist() == encode_with_reference_tokenizer(name, texts)


def test_edge_case_rows_round_trip_in_order(spark, odd_documents, tmp_path):
    write_token_files(
        odd_documents,
        str(tmp_path),
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER_FILE),
        2,
    )
    rows = sorted(
        ((doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()),
        key=lambda row: (row[0] is not None, *row),
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert list(map(tuple, actual)) == expected_stream(rows)


def test_empty_input_round_trips_and_incomplete_output_is_rejected(
    spark, no_documents, tmp_path
):
    with pytest.raises(NoDataError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        no_documents,
        str(tmp_path),
        resolve_tokenizer_path(queries.STORAGE_TOKENIZER_FILE),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_index_query_covers_every_sample_document(spark, samples):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{samples}/documents.parquet").to_pylist()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_stream(rows)]
    assert (
        sorted(map(tuple, queries.token_file_index(spark, samples).collect()))
        == expected
    )
