"""Quality filtering: two fixed rules, then an isolation forest on the rules' statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, greatest, lit, log1p
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.llm.batches import (
    Columns,
    Words,
    assign_dense_ids,
    lengths_to_offsets,
    first_occurrence_mask,
    flatten_bytes,
    map_slices,
)
from tallyhouse.llm.corpus import (
    select_valid_labels,
    sample_by_hash,
    deduplicate_by_id,
    stored,
    select_texts,
    exclude_documents,
)
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.operators.joins import filter_matched, lookup

_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Treat non-ASCII bytes as letters so that non-Latin scripts are not penalised.
_IS_LETTER = np.array([code > 127 or chr(code).isalpha() for code in range(256)])
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and training parameters for the isolation forest."""

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 64
    # Limits only the forest's training sample. All other steps use every row.
    max_training_rows: int = 16_384
    # Fallback anomaly score threshold, used when the labels lack either good or bad rows.
    default_threshold: float = 0.8


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute statistics over each document's full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by a trigram that occurs more than once in the text. A null text counts as empty.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_STATISTICS))
    return map_slices(select_texts(docs), _compute_batch_statistics, schema)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Extend :func:`compute_rule_statistics` with ``base_failed``, ``anomaly_score`` and ``kept``.

    A document that is too short or too repetitive fails the base rules, as do null and empty
    texts. The rest are kept if their anomaly score is below a threshold. The forest is trained on
    rows whose ``labels.quality`` is 1, or regardless of label if there are none, and the threshold
    is chosen to minimise misclassifications across all labelled rows.

    Returns one row per input row, including duplicates and null ids; other columns are ignored.
    Null and conflicting labels are not used. Identical texts get the same result.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    stats = stored(compute_rule_statistics(docs).withColumn("base_failed", base_failed))
    valid_labels = select_valid_labels(labels, "quality")

    forest = _fit_isolation_forest(
        stats.filter(~col("base_failed")), valid_labels, rules
    )
    scored = stored(_with_anomaly_scores(stats, forest))
    labelled = lookup(
        scored.filter(~col("base_failed")), valid_labels, "doc_id", "inner"
    )
    threshold = _calibrate_threshold(labelled, rules.default_threshold)
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < threshold)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all columns unchanged.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, evaluate_quality(docs, labels, rules).filter(~col("kept"))
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    vocab_bytes, offsets = flatten_bytes(words.vocabulary)

    def count_bytes_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(byte_mask[vocab_bytes])[offsets])

    yield {
        "doc_id": batch["doc_id"],
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(count_bytes_per_word(_IS_SYMBOL)),
        "n_repeat_words": words.count(_repeated_window_mask(words)),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.total(count_bytes_per_word(_IS_LETTER) == 0),
        **_count_lines(batch["text"]),
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    vocab_size = len(words.vocabulary)
    ids = words.ids
    docs = words.docs
    starts = np.flatnonzero(docs[:-2] == docs[2:])
    bigrams = assign_dense_ids(
        (docs[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams = assign_dense_ids(bigrams[is_repeated] * vocab_size + ids[starts + 2])
    is_covered = np.zeros(len(ids), bool)
    is_covered[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return is_covered


def _count_lines(texts: pa.Array) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    docs = pc.list_parent_indices(lines_by_doc).to_numpy()[has_word]
    is_first = first_occurrence_mask(
        assign_dense_ids(assign_dense_ids(lines)[has_word] * len(texts) + docs)
    )
    return {
        "n_lines": np.bincount(docs, minlength=len(texts)),
        "n_dup_lines": np.bincount(docs[~is_first], minlength=len(texts)),
    }


def _build_features() -> Column:
    """Build a feature vector of fractions and log ratios, where a difference of 1 is very large."""
    n_words = greatest("n_words", lit(1))
    n_lines = col("n_lines")
    return array(
        log1p(col("word_chars") / n_words),
        log1p(col("n_symbols") / n_words),
        col("n_repeat_words") / n_words,
        col("n_upper_words") / n_words,
        col("n_letterless_words") / n_words,
        # Smooth the ratio for short documents: one duplicate in three lines is a weak signal.
        col("n_dup_lines") / (n_lines + 5),
    ).alias("features")


def _fit_isolation_forest(
    passing: DataFrame, labels: DataFrame, rules: QualityRules
) -> IsolationForest:
    for df in (filter_matched(passing, labels.filter("label = 1"), "doc_id"), passing):
        sample = sample_by_hash(
            df.select("doc_id", _build_features()), rules.max_training_rows
        ).collect()
        if sample:
            return IsolationForest.grow(
                np.array([row.features for row in sample]), rules.trees
            )
    return IsolationForest.grow(np.zeros((1, 1)), trees=1)


def _with_anomaly_scores(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    broadcast_forest = stats.sparkSession.sparkContext.broadcast(forest)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
        scores = broadcast_forest.value.scores(features)
        yield dict(zip(batch.column_names, batch.columns), anomaly_score=scores)

    schema = StructType([*stats.schema, StructField("anomaly_score", DoubleType())])
    return map_slices(stats.select("*", _build_features()), score_batch, schema)


def _calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the median of the thresholds with the fewest errors, using a score histogram."""
    score_bin = floor(col("anomaly_score") * _SCORE_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for label, bin_index, count in (
        labelled.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    if not (bad_counts.any() and good_counts.any()):
        return default
    errors = (
        lengths_to_offsets(bad_counts)
        + good_counts.sum()
        - lengths_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return best_bins[len(best_bins) // 2].item() / _SCORE_STEPS
