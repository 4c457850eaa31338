import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import passage_dedup, queries, suffix_sort
from tallyhouse.llm.passage_dedup import find_repeats, remove_repeats
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, documents, generate_text
from tests.support.compare import assert_same_rows


def brute_force(texts: dict[int, str], window: int):
    seen = set()
    for doc_id, text in texts.items():
        content = text.encode()
        is_duplicate = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                is_duplicate[start : start + window] = True
            seen.add(substring)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(content, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(content), list(
            zip(boundaries[::2], boundaries[1::2])
        ), deduped_bytes


def test_difference_cover_generates_every_residue():
    differences = (
        np.subtract.outer(suffix_sort.DIFFERENCE_COVER, suffix_sort.DIFFERENCE_COVER)
        % suffix_sort.PERIOD
    )
    assert set(differences.ravel()) == set(range(suffix_sort.PERIOD))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\0abÿ", min_size=1, max_size=4), st.integers(1, 150)),
        max_size=5,
    ),
    st.integers(20, 400),
)
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(
    repeats, bucket_size
):
    text = "".join(pattern * count for pattern, count in repeats).encode() * 2
    sorter = suffix_sort.SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_size)
    suffix_array = [start for bucket in buckets for start in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


def test_edge_case_rows_and_boundary_lengths_match_brute_force(spark):
    shared = random.Random(0).randbytes(100).hex()
    edge_cases = [
        shared,
        f"<{shared[:99]}>",
        f"[{shared[50:150]}]",
        shared[:60],
        shared[60:120],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 100),
        (200, generate_text(1, 40_000)[30_000:70_000]),
    ]
    assert_same_rows(
        find_repeats(documents(spark, rows)), brute_force(texts_by_id(rows), 100)
    )


@pytest.mark.parametrize("window", [12, 100])
def test_splitting_skewed_anchors_does_not_change_result(spark, window):
    rng = random.Random(window)
    shared = generate_text(0, 30)[: window - 3]
    separators = ["".join(rng.choices("ab", k=6)) for _ in range(150)]
    rows = [
        (n, generate_text(n, 3) + shared + sep + shared)
        for n, sep in enumerate(separators)
    ]
    rows += [(n, generate_text(5, 40)) for n in range(150, 250)]
    result = find_repeats(documents(spark, rows), window, shard_bytes=window**2 * 4)
    assert_same_rows(result, brute_force(texts_by_id(rows), window))


def test_anchor_occurrences_are_packed_and_hot_anchor_does_not_skew_shards():
    texts = [(generate_text(n, 20) + " la" * 500).encode() for n in range(400)]
    batch = pa.record_batch(
        {"doc_id": np.arange(400), "start": [0] * 400, "content": texts}
    )
    (sharded_batch,) = passage_dedup._emit_anchor_occurrences(100, 33, 4, batch)
    shard_sizes = [len(packed) for packed in sharded_batch["sightings"].to_pylist()]
    assert len(shard_sizes) == 4 and max(shard_sizes) < 2 * min(shard_sizes)
    assert sum(shard_sizes) < sum(map(len, texts)) / 4


def test_many_repeats_in_one_long_text_match_brute_force(spark):
    rng = random.Random(1)
    passage = rng.randbytes(60).hex()
    rows = [
        (-7, "".join(rng.randbytes(140).hex() + passage for _ in range(500))),
        (3, passage),
    ]
    result = find_repeats(documents(spark, rows), shard_bytes=2**15)
    assert_same_rows(result, brute_force(texts_by_id(rows), 100))


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = generate_text(9, 40)
    rows = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, passage), (4, None), (5, "")]
    result = remove_repeats(documents(spark, rows)).select("doc_id", "text", "n_chars")
    expected = [(*rows[0], len(passage) + 2), (2, "©è", 2), (4, None, None), (5, "", 0)]
    assert_same_rows(result, expected)


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(corpus, 100)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)
