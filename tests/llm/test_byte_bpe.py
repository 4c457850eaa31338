import struct
from hashlib import sha256
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import byte_bpe, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows

TRICKY_TEXT = st.text("as'tl1 \n\t.é漢。\x1c\x85 ́_😀", max_size=60)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXT, st.integers(1, 8))
def test_splitting_at_token_boundaries_preserves_tokens(
    plain_tiktoken, text, chunk_size
):
    chunks = map(
        plain_tiktoken.encode_ordinary,
        byte_bpe.split_at_token_boundaries(text, chunk_size),
    )
    assert sum(chunks, []) == plain_tiktoken.encode_ordinary(text)


def test_long_whitespace_runs_encode_as_one_pre_token_without_stack_overflow(
    rank_file, plain_tiktoken
):
    bpe = byte_bpe.ByteBpe(Path(rank_file).read_bytes())
    for text in (
        "a" + "\n" * 70_001 + "b",
        "\n \n" * 30_000 + " word",
        "a" + "\n" * 70_000,
    ):
        assert bpe.encode(text) == pack_ids(plain_tiktoken.encode_ordinary(text))
    too_long_for_tiktoken = "a" + " " * 1_100_000 + "b"
    assert (
        bpe.decode(bpe.encode(too_long_for_tiktoken)) == too_long_for_tiktoken.encode()
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, rank_file, plain_tiktoken):
    result = byte_bpe.decode(
        byte_bpe.encode(documents(spark, EDGE_CASE_ROWS), rank_file), rank_file
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = plain_tiktoken.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), pack_ids(ids), (text or "").encode()))
    assert_same_rows(result, expected)


def test_decode_preserves_partial_characters_and_nulls(
    spark, rank_file, plain_tiktoken
):
    partial_char_ids = pack_ids(plain_tiktoken.encode_ordinary("😀")[:1])
    encoded_df = spark.createDataFrame(
        [(partial_char_ids, 1), (None, 2)], "ids binary, decoded int"
    )
    decoded_df = byte_bpe.decode(encoded_df, rank_file)
    assert_same_rows(decoded_df, [(partial_char_ids, b"\xf0\x9f\x98"), (None, None)])


def test_empty_input_returns_no_tokens(spark, rank_file):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), rank_file), rank_file
    ).isEmpty()


def test_round_trip_query_returns_expected_digests(
    spark, corpus_dir, corpus, plain_tiktoken
):
    expected = []
    for doc_id, text in corpus.items():
        ids = plain_tiktoken.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest() for content in (pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus_dir), expected)
