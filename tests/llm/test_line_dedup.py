import random
from itertools import groupby
from os.path import commonprefix

import pytest

from tallyhouse.llm import line_dedup, queries
from tallyhouse.llm.prefix_doubling import rank_suffixes, build_suffix_array
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, documents, split_words
from tests.support.compare import assert_same_rows


def brute_force_runs(texts: dict[int, str], min_lines: int = 1, min_chars: int = 50):
    seen = set()
    for doc_id, text in texts.items():
        numbered_lines = [
            (n, line) for n, line in enumerate(text.split("\n")) if split_words(line)
        ]
        lines = tuple(line for _, line in numbered_lines)
        deleted = set()
        for start, line in enumerate(lines):
            for length in {min_lines, 1 if len(line) >= min_chars else min_lines}:
                if len(run := lines[start : start + length]) == length:
                    deleted.update(range(start, start + length) if run in seen else ())
                    seen.add(run)
        for is_deleted, group in groupby(range(len(lines)), deleted.__contains__):
            if is_deleted:
                indices = list(group)
                yield doc_id, numbered_lines[indices[0]][0], numbered_lines[
                    indices[-1]
                ][0]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    base = rng.choices([5, 7], k=14)
    sequences = [
        base,
        base,
        base[:11] + [9],
        base[3:],
        [5] * 15,
        [7],
        rng.choices([5, 7], k=9),
    ]
    rows = [
        (n, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols_df = spark.createDataFrame(rows, "doc_id long, position int, symbol long")
    suffix_array_df = build_suffix_array(rank_suffixes(symbols_df)).orderBy("ranks")

    first_occurrence = {
        tuple(sequences[n][pos:]): (n, pos) for n, pos, _ in reversed(rows)
    }
    sorted_suffixes = sorted(first_occurrence)
    assert list(
        map(tuple, suffix_array_df.select("doc_id", "position", "lcp").collect())
    ) == [
        (*first_occurrence[suffix], len(commonprefix([suffix, previous])))
        for suffix, previous in zip(sorted_suffixes, [(), *sorted_suffixes])
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_random_and_edge_case_rows_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    choices = [*"abcdef", "", " ", "long line " * 5]
    rows = [
        (n, "\n".join(rng.choices(choices, k=rng.randint(1, 8))))
        for n in range(100, 250)
    ]
    rows += [
        (n, "a hot\ngroup of\nexact copies") for n in range(300, 400)
    ] + EDGE_CASE_ROWS
    result = line_dedup.find_repeated_runs(documents(spark, rows), min_lines)
    assert_same_rows(result, brute_force_runs(texts_by_id(rows), min_lines))


def test_removes_duplicate_short_lines_by_default(spark):
    # The header and licence line are synthetic test data.
    rows = [(n, f"Site header\nbody {n}\nFree to copy.") for n in range(3)]
    rows += [(3, "x\nonce\nx"), (4, "Site header")]
    result = line_dedup.remove_repeated_lines(documents(spark, rows))
    expected = [rows[0], (1, "body 1"), (2, "body 2"), (3, "x\nonce")]
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_min_lines_removes_duplicate_runs_but_keeps_single_short_lines(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "x\na\n\nb\ny\nc\n"),
        (3, "b\nc"),
        (4, "p\nq\np\nq"),
        (5, None),
    ]
    result = line_dedup.remove_repeated_lines(documents(spark, rows), min_lines=2)
    expected = [(1, "a\nb\nc", 5), (2, "x\ny\nc\n", 6), (4, "p\nq", 3), (5, None, None)]
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.deduplicate_lines_with_stats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    runs = list(brute_force_runs(corpus))
    expected = []
    for doc_id, text in corpus.items():
        doc_runs = [
            range(first, last + 1)
            for run_doc_id, first, last in runs
            if run_doc_id == doc_id
        ]
        lines, deleted = text.split("\n"), set().union(*doc_runs)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        expected.append((doc_id, len(lines), len(deleted), len(doc_runs), deduped_text))
    assert_same_rows(queries.deduplicated_lines(spark, corpus_dir), expected)
