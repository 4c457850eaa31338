from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tallyhouse.llm import quality, queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.isolation_forest import IsolationForest
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_edge_case_row_statistics_match_brute_force(spark):
    edge_case_labels = [
        (12, 1),
        (12, 1),
        (13, None),
        (None, 0),
        (50, 0),
        (50, 1),
        (999, 0),
    ]
    result = quality.evaluate_quality(
        documents(spark, EDGE_CASE_ROWS), labels(spark, "quality", edge_case_labels)
    )
    assert_same_rows(
        result.select(*BASE_COLUMNS, "base_failed"),
        [brute_force(*row) for row in EDGE_CASE_ROWS],
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result = queries.quality_verdicts(spark, corpus_dir).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert_same_rows(result, [brute_force(*row) for row in corpus.items()])


def test_predictions_match_held_out_labels(spark, large_corpus_dir):
    docs_df, labels_df = (
        read_table(spark, large_corpus_dir, name) for name in ("documents", "labels")
    )
    predictions_df = quality.evaluate_quality(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("NOT base_failed")
    held_out_df = predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.02


def test_labels_determine_whether_anomaly_is_rejected(spark):
    normal_rows = [(n, generate_text(n, 80 + n)) for n in range(200)]
    uppercase_text = generate_text(200, 60).upper() + generate_text(201, 140)
    symbol_text = generate_text(202, 99).replace(" ", " ||| ")
    docs_df = documents(
        spark, [*normal_rows, (200, uppercase_text), (201, symbol_text)]
    )
    for uppercase_label, expected_rejected in ((1, [(201,)]), (0, [(200,), (201,)])):
        label_rows = [*((n, 1) for n in range(200)), (200, uppercase_label), (201, 0)]
        predictions_df = quality.evaluate_quality(
            docs_df, labels(spark, "quality", label_rows)
        )
        assert (
            collect_sorted_rows(predictions_df.filter("NOT kept"), "doc_id")
            == expected_rejected
        )


def test_anomaly_scores_increase_with_distance_from_training_data():
    forest = IsolationForest.grow(np.random.default_rng(0).normal(size=(1000, 3)))
    scores = forest.scores(
        np.array([[distance, 0.0, 0.0] for distance in (0, 2, 4, 10, 1000)])
    )
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 and 0.9 < scores[-1] < 1


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(
        documents(spark, []), labels(spark, "quality", [])
    ).isEmpty()
