from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_counts as counting
from tallyhouse.llm.byte_bpe import ByteBpe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_byte_bpe import TRICKY_TEXT
from tests.support.compare import assert_same_rows

EDIT_SCHEMA = "doc_id long, start int, length int, replacement string"
REQUEST = st.fixed_dictionaries(
    {
        "start": st.integers(-2, 70),
        "length": st.integers(-1, 30),
        "replacement": TRICKY_TEXT,
    }
)


@pytest.fixture(scope="module")
def bpe(rank_file) -> ByteBpe:
    return ByteBpe(Path(rank_file).read_bytes())


@settings(max_examples=400, deadline=None)
@given(
    TRICKY_TEXT, st.lists(st.lists(REQUEST, max_size=4), max_size=4), st.integers(1, 6)
)
def test_incremental_counts_match_full_recount(
    bpe, plain_tiktoken, text, edit_batches, leaf_chars
):
    tree = counting.SegmentTree.of(counting.measure_leaves(bpe, text, leaf_chars))
    for requests in edit_batches:
        edits = counting.resolve_overlapping_edits(requests, len(text))
        tree, _ = counting.recount_tokens(bpe, tree, text, edits, leaf_chars)
        text = counting.splice(text, edits)
        assert tree.chars[1] == len(text)
        assert tree.tokens[1] == len(plain_tiktoken.encode_ordinary(text))


def test_counts_edge_case_rows_and_reencodes_only_edited_region(
    spark, rank_file, plain_tiktoken
):
    index_df = counting.index_documents(documents(spark, EDGE_CASE_ROWS), rank_file)
    edits_df = spark.createDataFrame(
        [(doc_id, 1, 2, " new") for doc_id, _ in EDGE_CASE_ROWS], EDIT_SCHEMA
    )
    result = counting.apply_edit_table(index_df, edits_df, rank_file)
    expected = []
    for doc_id, text in ((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS):
        edited_text = text if doc_id is None else f"{text[:1]} new{text[3:]}"
        counts = (
            len(plain_tiktoken.encode_ordinary(version))
            for version in (text, edited_text)
        )
        expected.append((doc_id, edited_text, *counts))
    assert_same_rows(
        result.select("doc_id", "text", "tokens_before", "n_tokens"), expected
    )
    assert result.filter("length(text) > 200000").first().encoded_chars < 300


def test_handles_overlapping_duplicate_and_null_edits(spark, rank_file):
    index_df = counting.index_documents(
        documents(spark, [(1, "0123456789")]), rank_file
    )
    edits = [
        *[(1, 1, 3, "a")] * 2,
        (1, 1, 1, "shorter"),
        (1, 2, 4, "b"),
        (1, 7, 1, None),
        (1, 9, None, "c"),
        (1, 99, 5, "d"),
        (1, None, 1, "nowhere"),
        (2, 0, 1, "unknown"),
    ]
    result = counting.apply_edit_table(
        index_df, spark.createDataFrame(edits, EDIT_SCHEMA), rank_file
    )
    assert_same_rows(result.select("text", "n_edits"), [("0ab68c9d", 5)])


def test_saved_index_supports_successive_edit_batches(
    spark, rank_file, plain_tiktoken, tmp_path
):
    text = generate_text(8, 500)
    index_df = counting.index_documents(documents(spark, [(1, text)]), rank_file)
    for batch_id, (start, length, replacement) in enumerate(
        [(700, 0, generate_text(9, 900)), (10, 4000, "")]
    ):
        index_df.write.parquet(path := str(tmp_path / str(batch_id)))
        edits_df = spark.createDataFrame([(1, start, length, replacement)], EDIT_SCHEMA)
        index_df = counting.apply_edit_table(
            spark.read.parquet(path), edits_df, rank_file
        )
        text = text[:start] + replacement + text[start + length :]
    assert index_df.first().n_tokens == len(plain_tiktoken.encode_ordinary(text))


def test_empty_input_returns_no_rows(spark, rank_file):
    index_df = counting.index_documents(documents(spark, []), rank_file)
    assert counting.apply_edit_table(
        index_df, spark.createDataFrame([], EDIT_SCHEMA), rank_file
    ).isEmpty()
