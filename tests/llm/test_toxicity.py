import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import fold, read_table
from tallyhouse.llm.label_model import LabelModel
from tallyhouse.llm.toxicity import train_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support.compare import collect_sorted_rows


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.3
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.05, 0.1, 0.1, 0.3, 0.8]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    vote_labels = np.array([1, 1, 1, 1, 0, 1])
    model = LabelModel.fit(
        patterns, counts, vote_labels, np.full(len(counts), np.nan), tolerance=1e-7
    )

    true_accuracies = [
        (y_true[votes[:, i]] == label).mean() for i, label in enumerate(vote_labels)
    ]
    assert model.prior == pytest.approx(0.3, abs=0.04)
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.08)
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.15
    baseline, with_correlated_vote = model.posterior(
        np.array([[1, 0, 0, 1, 0, 0], [1, 0, 0, 1, 0, 1]], bool)
    )
    assert with_correlated_vote == pytest.approx(baseline, abs=0.05)


def test_predictions_match_held_out_labels(spark, large_corpus_dir):
    scores_df = queries.toxicity_scores(spark, large_corpus_dir)
    rows = scores_df.join(
        read_table(spark, large_corpus_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    y_true, y_pred = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out]
    ).T
    assert y_true[y_pred == 1].mean() > 0.97 and y_pred[y_true == 1].mean() > 0.9


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, corpus_dir, tmp_path):
    flipped_label = when(fold(3) == 1, 1 - col("toxic")).otherwise(col("toxic"))
    overrides = {
        "labels": {"toxic": flipped_label},
        "documents": {"lang": lit("x"), "source": lit("")},
    }
    for name, columns in overrides.items():
        modified_df = read_table(spark, corpus_dir, name).withColumns(columns)
        modified_df.write.parquet(f"{tmp_path}/{name}.parquet")
    original_scores, modified_scores = (
        dict(
            collect_sorted_rows(
                queries.toxicity_scores(spark, data_dir), "doc_id", "score"
            )
        )
        for data_dir in (corpus_dir, str(tmp_path))
    )
    assert modified_scores == pytest.approx(original_scores, abs=1e-3)


def test_classifier_trained_on_weak_labels_only_handles_long_and_edge_case_texts(spark):
    # The abusive text is synthetic test data.
    toxic_text = " you idiot, shut up, worthless clown "
    rows = [
        (n, generate_text(n, 100) + toxic_text * (n % 5 == 0)) for n in range(100, 400)
    ]
    model, scores_df = train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "toxic", [])
    )
    scored_rows = scores_df.collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.7) == list(
        range(100, 400, 5)
    )
    toxic_suffix_result = model.score(
        documents(spark, [(1, generate_text(1, 20_000) + toxic_text * 100)])
    )
    assert toxic_suffix_result.first().score >= 0.7


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_no_usable_training_data(spark, rows):
    edge_case_labels_df = labels(spark, "toxic", [(1, None), (None, 1), (2, 0), (2, 1)])
    scored_rows = train_toxicity_model(documents(spark, rows), edge_case_labels_df)[
        1
    ].collect()
    assert [0 <= row.score < 0.7 for row in scored_rows] == [True] * len(rows)
