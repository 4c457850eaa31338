import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries, simhash
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, documents, generate_text
from tests.support.compare import assert_same_rows, collect_sorted_rows


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(texts: dict[int, str], max_distance: int = 3):
    fingerprints = np.array(list(map(fingerprint, texts.values())), np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    roots = np.arange(len(fingerprints))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    return zip(
        texts,
        fingerprints.view(np.int64).tolist(),
        np.array(list(texts))[roots].tolist(),
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ring_filter_has_no_false_negatives(distance):
    ring = simhash.Ring(distance)
    xor_masks = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    )
    unmatched = np.fromiter(xor_masks, np.uint64)
    for start, mask in ring.key_masks():
        is_candidate = unmatched & mask == 0
        for length in range(1, ring.size + 1):
            is_candidate &= np.bitwise_count(
                unmatched & ring.chain(start, length)
            ) <= ring.budget(length)
        unmatched = unmatched[~is_candidate]
    assert len(unmatched) == 0


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 1024), (3, 4), (5, 16)])
def test_edge_case_rows_and_many_near_duplicates_match_brute_force(
    spark, max_distance, tile_rows
):
    rng = random.Random(0)
    words = generate_text(0, 150).split()
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(100, 500):
        edit_positions = set(rng.sample(range(len(words)), rng.randint(0, 3)))
        edited_words = (
            str(doc_id) if pos in edit_positions else word
            for pos, word in enumerate(words)
        )
        rows.append((doc_id, " ".join(edited_words)))
    result = simhash.find_near_duplicates(
        documents(spark, rows), 3, max_distance, tile_rows
    )
    assert_same_rows(result, brute_force(texts_by_id(rows), max_distance))


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(0, 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (4, generate_text(1, 50)),
        (7, None),
        (8, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == rows[1:4]


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (n, f"{bits % 2**64:016x}", root) for n, bits, root in brute_force(corpus)
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)
