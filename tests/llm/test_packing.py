import struct
import zlib
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.differencing import (
    pack_windows_with_splitting,
    pack_windows,
    partition,
)
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, documents
from tests.support.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def encoders() -> list:
    tokenizer_json = Path(queries.get_word_tokenizer().path).read_text("utf-8")
    return [
        packing._create_encoder(tokenizer_json, word_by_word)
        for word_by_word in (False, True)
    ]


def tokenise_texts(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_word_tokenizer().path)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)}


def expected_ids(piece, ids) -> bytes:
    return struct.pack(
        f"<{piece.length}I", *ids[piece.doc_id][piece.start :][: piece.length]
    )


def assert_complete_and_contiguous(pieces, ids, capacity) -> dict[int, int]:
    """Assert pieces are contiguous and cover each token once. Return each sequence's length."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize(
    "sizes, ways, totals",
    [
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([8, 7, 6, 5, 4], 3, [8, 11, 11]),
        ([5, 5], 4, [5, 5]),
    ],
)
def test_differencing_matches_known_partitions(sizes, ways, totals):
    assert sorted(total for total, _ in partition(sizes, ways)) == totals


def test_window_count_increases_on_overflow():
    assert [len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_assigns_each_item_to_one_window_within_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(sum(windows, [])) == list(range(len(sizes)))
    assert all(sum(sizes[item] for item in window) <= 50 for window in windows)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_split_items_are_fully_packed_within_capacity(sizes):
    windows = pack_windows_with_splitting(sizes, 50)
    positions = [
        (item, start + n) for item, start, size in sum(windows, []) for n in range(size)
    ]
    assert sorted(positions) == [
        (item, n) for item, size in enumerate(sizes) for n in range(size)
    ]
    assert all(0 < sum(part.size for part in window) <= 50 for window in windows)


@pytest.mark.parametrize("size", [1, 900, 1400, 2100, 2500, 3000, 3900, 4096])
def test_equal_size_items_pack_with_little_padding(size):
    assert len(pack_windows_with_splitting([size] * 500, 4096)) <= size * 500 / 4096 + 3


@pytest.mark.parametrize("word_by_word", [True, False])
def test_edge_case_rows_are_fully_packed_regardless_of_row_order(spark, word_by_word):
    tokenizer = replace(queries.get_word_tokenizer(), word_by_word=word_by_word)
    result, reversed_result = (
        packing.pack_documents(
            documents(spark, rows), tokenizer, capacity=256, shard_bytes=100_000
        )
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    pieces = result.collect()
    ids = tokenise_texts(texts_by_id(EDGE_CASE_ROWS))
    assert_complete_and_contiguous(pieces, ids, 256)
    assert all(piece.ids == expected_ids(piece, ids) for piece in pieces)
    assert sorted(map(tuple, pieces)) == collect_sorted_rows(reversed_result)


def test_assembles_pieces_into_padded_sequences(spark):
    texts = {1: "a b", 2: "", 3: "c"}
    pieces_df = packing.pack_documents(
        documents(spark, texts.items()), queries.get_word_tokenizer(), capacity=8
    )
    ids = [*sum(tokenise_texts(texts).values(), []), 7, 7]
    sequences_df = packing.assemble_sequences(pieces_df, pad_id=7, capacity=8)
    assert collect_sorted_rows(sequences_df, "n_tokens", "ids") == [
        (6, struct.pack("<8I", *ids))
    ]


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(
        documents(spark, []), queries.get_word_tokenizer()
    ).isEmpty()


def test_query_packs_every_token_with_little_padding(spark, corpus_dir, corpus):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    ids = tokenise_texts(corpus)
    sequence_lengths = assert_complete_and_contiguous(pieces, ids, 4096)
    assert all(
        piece.ids_crc32 == zlib.crc32(expected_ids(piece, ids)) for piece in pieces
    )
    assert sum(sequence_lengths.values()) > 0.99 * 4096 * len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("JaIs't .,=<|>é1İΣ\n\x1c\xa0\u0301\u030c\u0338\u1100\u1161"), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    by_text, by_word = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert all(map(np.array_equal, by_text, by_word))
