import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm import maxent, queries
from tallyhouse.llm.corpus import stored
from tallyhouse.llm.language_model import TrainingConfig, score_documents
from tallyhouse.llm.maxent import MaxEnt
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def brute_force(rows, is_held_out):
    tokenised = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenised
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokenised:
        base_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            map(counts.__contains__, tokens)
        ), total, base_score


def test_next_word_distribution_is_normalised_and_learns_skip_grams():
    rng, vocab_size = np.random.default_rng(0), 300
    first_ids = rng.integers(0, 20, 30_000)
    middle_ids = rng.integers(0, vocab_size, 30_000)
    ids = np.column_stack([first_ids, middle_ids, first_ids + 100]).ravel()
    untrained = MaxEnt.of_counts(np.bincount(ids) + 0.1, hash_bits=14)
    model = MaxEnt(
        untrained.classes, untrained.descend(ids, np.arange(0, len(ids) + 1, 3), 0.3)
    )

    trigrams = np.array([[7, 250, word] for word in range(vocab_size)]).ravel()
    trigram_log_probs = model.log10_probabilities(
        trigrams, np.arange(0, len(trigrams) + 1, 3)
    )
    probs = 10 ** (
        trigram_log_probs
        - model.log10_probabilities(np.array([7, 250]), np.array([0, 2]))
    )
    assert probs.sum() == pytest.approx(1, abs=1e-4) and probs[107] > 0.8


def test_equal_frequency_words_have_distinct_softmax_paths_and_normalised_probabilities():
    counts = np.array([900, 7, 1.0])
    sizes = np.array([1, 300, 70_000])
    untrained = MaxEnt.of_counts(counts, 14, sizes)
    ids = np.arange(sizes.sum())
    offsets = np.arange(len(ids) + 1)
    unigram_probs = np.repeat(counts, sizes) / (counts @ sizes)
    assert np.allclose(
        10 ** untrained.log10_probabilities(ids, offsets), unigram_probs, 1e-4, 0
    )

    weight_delta = untrained.descend(np.full(50, 70_000), offsets[:51], 0.3)
    probs = 10 ** MaxEnt(untrained.classes, weight_delta).log10_probabilities(
        ids, offsets
    )
    assert probs.sum() == pytest.approx(1, abs=1e-4)
    assert probs[70_000] > 10 * np.delete(probs, 70_000).max()


def test_cache_friendly_layout_does_not_change_scores(monkeypatch):
    sizes = np.array([1, 300, 400_000])
    ids = np.random.default_rng(0).integers(0, [5, 300, sizes.sum()], (3000, 3)).ravel()
    offsets = np.arange(0, len(ids) + 1, 30)

    def train_and_score():
        untrained = MaxEnt.of_counts(np.array([900, 7, 1.0]), 14, sizes)
        trained = MaxEnt(untrained.classes, untrained.descend(ids, offsets, 0.3))
        unpickled = pickle.loads(pickle.dumps(trained))
        assert unpickled._aligned_weights.ctypes.data % 64 == 0
        return unpickled.log10_probabilities(ids, offsets).tolist()

    default_layout_scores = train_and_score()
    monkeypatch.setattr(maxent, "_PART_SOFTMAXES", 10**6)
    monkeypatch.setattr(maxent, "_LISTED_IDS", 1)
    assert default_layout_scores == train_and_score()


def test_words_outside_broadcast_vocabulary_are_learnt_as_context_and_target(spark):
    rows = [(n, f"the the first{n % 32} second{n % 32}") for n in range(1600)]
    rows += [
        (-1, "the the first3 second3"),
        (-2, "the the first3 second4"),
        (-3, "new first3"),
    ]
    docs_df = stored(documents(spark, rows)).coalesce(1).sortWithinPartitions("doc_id")

    def score_held_out(frequent_words):
        config = TrainingConfig(frequent_words, hash_bits=14, mixing_steps=1)
        result = score_documents(docs_df, col("doc_id") < 0, config)
        return dict(result.filter("held_out").select("doc_id", "score").collect())

    joined_vocab_scores = score_held_out(frequent_words=1)
    assert joined_vocab_scores[-1] > joined_vocab_scores[-2] + 1
    assert joined_vocab_scores == pytest.approx(score_held_out(frequent_words=100))


def test_scores_edge_case_rows_with_many_shards_and_mostly_rare_words(spark):
    config = TrainingConfig(frequent_words=40, hash_bits=10, shard_tokens=5000)
    result = score_documents(
        documents(spark, EDGE_CASE_ROWS), col("doc_id").isin(1, 5, 12), config
    )
    assert_same_rows(
        result.select(*BASE_COLUMNS),
        brute_force(EDGE_CASE_ROWS, lambda n: n in (1, 5, 12)),
    )
    assert all(-math.inf < row.score < 0 for row in result.collect())


def test_zero_learning_rate_matches_unigram_model(spark):
    config = TrainingConfig(
        frequent_words=40, hash_bits=10, mixing_steps=1, learning_rate=0
    )
    result = score_documents(
        documents(spark, EDGE_CASE_ROWS), col("doc_id") == 6, config
    )
    for row in result.collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    config = TrainingConfig(hash_bits=8, mixing_steps=1)
    result = score_documents(documents(spark, rows), lit(True), config)
    assert_same_rows(result.select(*BASE_COLUMNS), brute_force(rows, lambda _: True))


def test_query_outperforms_exact_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus
):
    result = queries.language_model_scores(spark, corpus_dir)
    expected = brute_force(
        corpus.items(), lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    assert_same_rows(result.select(*BASE_COLUMNS), expected)
    gain_per_token = F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    assert result.filter("held_out").agg(gain_per_token).first()[0] > 0.15
