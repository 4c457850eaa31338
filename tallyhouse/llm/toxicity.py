"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. If labelled rows are available, lexicons are mined from them to supplement the seed lexicons.
2. The labelling functions (voters) in :mod:`~tallyhouse.llm.toxicity_voters` run on every text.
3. :mod:`~tallyhouse.llm.label_model` estimates voter accuracies and correlations from the votes
   on all texts, and assigns each text a probabilistic label.
4. A logistic regression is trained on these labels. Its features include terms outside the
   lexicons, so it can generalise beyond the voters. A score depends only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    exp,
    get,
    lit,
    log,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Columns, Words, lengths_to_offsets, map_slices
from tallyhouse.llm.corpus import (
    select_valid_labels,
    sample_by_hash,
    stored,
    select_texts,
)
from tallyhouse.llm.label_model import LabelModel
from tallyhouse.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    STEM_MARKER,
    VOTERS,
    Cues,
    Evidence,
    extract_terms,
)
from tallyhouse.operators.joins import lookup

_SUMMARY_FEATURES = 4 + len(LEXICONS) + len(PATTERNS)
# Lexicon mining thresholds: a term's G statistic and the toxic rate of the texts containing it.
_SIGNIFICANT = 15.0
_LIKELY_SHARE = 0.5
_SURE_SHARE = 0.8


@dataclass(frozen=True)
class SupervisionConfig:
    """Limits on learning from labelled data. The voters and classifier still use every text."""

    # Maximum number of labelled documents to use, which bounds the broadcast size.
    max_labelled_rows: int = 200_000
    # Number of top toxicity-associated terms to use as features, which bounds the model size.
    max_terms: int = 2_000
    regularisation: float = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier and the label model used to train it, with voters in ``VOTERS`` order."""

    cues: Cues
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning ``doc_id`` and ``score`` for each row."""
        return _predict_scores(
            _compute_votes_and_features(select_texts(docs), self.cues), self
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    supervision: SupervisionConfig = SupervisionConfig(),
) -> tuple[ToxicityModel, DataFrame]:
    """Train a model and return it with each row's ``doc_id`` and full-text ``score`` in [0, 1].

    ``labels`` has the columns ``doc_id`` and ``toxic``, and may be empty. Null and conflicting
    labels are ignored. Null text is treated as empty and scored like any text without cue terms.
    Each input row produces one output row, including duplicates and rows with a null ID. Other
    columns are ignored. Document text is never shuffled.
    """
    texts = select_texts(docs)
    known_labels = stored(
        sample_by_hash(
            select_valid_labels(labels, "toxic"), supervision.max_labelled_rows
        )
    )
    cues = _mine_cues(
        texts.join(broadcast(known_labels), "doc_id"), supervision.max_terms
    )
    features = stored(_compute_votes_and_features(texts, cues))
    training_data = lookup(features, broadcast(known_labels), "doc_id")
    label_model = _fit_label_model(training_data)
    weights, intercept = _fit_classifier(
        training_data, label_model, cues, supervision.regularisation
    )
    model = ToxicityModel(cues, label_model, weights, intercept)
    return model, _predict_scores(features, model)


def _mine_cues(labelled_texts: DataFrame, max_terms: int) -> Cues:
    """Select terms that are overrepresented in toxic texts, using a G-test."""
    text_count, toxic_count = labelled_texts.agg(count("*"), F.sum("label")).first()
    if not toxic_count or toxic_count == text_count:
        return Cues.of({}, [])
    base_rate = toxic_count / text_count
    toxic_rate = col("toxic") / col("texts")

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    g_statistic = (
        2
        * col("texts")
        * (kl_term(toxic_rate, base_rate) + kl_term(1 - toxic_rate, 1 - base_rate))
    )
    top_terms = (
        map_slices(labelled_texts, _count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter((toxic_rate > 2 * base_rate / (1 + base_rate)) & (col("toxic") > 1))
        .select("term", toxic_rate.alias("share"), g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    mined_lexicons = {}
    for row in top_terms:
        if row.evidence >= _SIGNIFICANT and row.share >= _LIKELY_SHARE:
            confidence = "sure" if row.share >= _SURE_SHARE else "likely"
            term_type = "stems" if row.term.endswith(STEM_MARKER) else "words"
            mined_lexicons.setdefault(f"{confidence}_{term_type}", []).append(row.term)
    return Cues.of(mined_lexicons, [row.term for row in top_terms])


def _count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    terms, vocab_term_ids = extract_terms(words)
    pairs = np.sort(
        vocab_term_ids[:, words.ids] * np.int64(batch.num_rows) + words.docs, axis=None
    )
    term_ids, doc_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], batch.num_rows
    )
    is_toxic = batch["label"].to_numpy()[doc_indices] == 1
    yield {
        "term": terms,
        "texts": np.bincount(term_ids, minlength=len(terms)),
        "toxic": np.bincount(term_ids[is_toxic], minlength=len(terms)),
    }


def _compute_votes_and_features(texts: DataFrame, cues: Cues) -> DataFrame:
    """Compute each text's ``votes`` bitmask (one bit per voter) and sparse features."""
    broadcast_cues = texts.sparkSession.sparkContext.broadcast(cues)

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        evidence = Evidence.of(batch["text"], broadcast_cues.value)
        votes = sum(
            voter.fires(evidence).astype(np.int64) << bit
            for bit, voter in enumerate(VOTERS)
        )
        yield {"doc_id": batch["doc_id"], "votes": votes, **_build_features(evidence)}

    schema = "doc_id long, votes long, indices array<int>, values array<double>"
    return map_slices(texts, process_batch, schema)


def _build_features(evidence: Evidence) -> Columns:
    """Build sparse summary and per-term features from length-normalised, log-scaled counts."""
    length_norm = 1 + evidence.n_words / 500
    totals = (
        evidence.hits,
        evidence.variety,
        *evidence.lexicon_hits.values(),
        *evidence.pattern_hits.values(),
    )
    summary = np.column_stack(
        [evidence.variety, length_norm, *(total / length_norm for total in totals)]
    )
    rows, columns = np.nonzero(summary)
    doc_indices = np.concatenate((rows, evidence.docs))
    indices = np.concatenate((columns, _SUMMARY_FEATURES + evidence.terms))
    values = np.log1p(
        np.concatenate(
            (summary[rows, columns], evidence.counts / length_norm[evidence.docs])
        )
    )
    order = np.argsort(doc_indices, kind="stable")
    offsets = lengths_to_offsets(np.bincount(doc_indices))
    return {
        "indices": pa.ListArray.from_arrays(offsets, indices[order].astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values[order]),
    }


def _unpack_votes(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(VOTERS)) & 1).astype(bool)


def _fit_label_model(training_data: DataFrame) -> LabelModel:
    # Safe to collect: the number of vote patterns is bounded by the voter count, not corpus size.
    vote_patterns = (
        training_data.groupBy("votes", col("label").cast("double")).count().toArrow()
    )
    votes, known_labels, counts = (
        column.to_numpy() for column in vote_patterns.sort_by("votes").columns
    )
    voter_labels = np.array([voter.label for voter in VOTERS])
    return LabelModel.fit(_unpack_votes(votes), counts, voter_labels, known_labels)


def _fit_classifier(
    training_data: DataFrame, label_model: LabelModel, cues: Cues, regularisation: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression that minimises the expected log loss.

    Each text is emitted once per label, weighted by the probability of that label.
    """
    num_features = _SUMMARY_FEATURES + len(cues.terms)
    if training_data.isEmpty():
        return np.zeros(num_features), 0.0

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        known_labels = batch["label"].cast(pa.float64()).to_numpy(zero_copy_only=False)
        posterior = label_model.posterior(_unpack_votes(batch["votes"].to_numpy()))
        toxic_prob = np.where(np.isnan(known_labels), posterior, known_labels)
        type_and_size = [
            np.zeros(len(toxic_prob), np.int8),
            np.full(len(toxic_prob), num_features, np.int32),
        ]
        vectors = pa.StructArray.from_arrays(
            [*type_and_size, batch["indices"], batch["values"]],
            VectorUDT.sqlType().names,
        )
        for label, weight in enumerate((1 - toxic_prob, toxic_prob)):
            yield {
                "features": vectors,
                "label": np.full(len(toxic_prob), label),
                "weight": weight,
            }

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularisation, standardization=False, tol=1e-4
    )
    model = estimator.fit(stored(map_slices(training_data, process_batch, schema)))
    return model.coefficients.toArray(), model.intercept


def _predict_scores(features: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = lit(model.weights)
    products = zip_with(
        "indices", "values", lambda index, value: get(weights, index) * value
    )
    margin = aggregate(products, lit(model.intercept), lambda acc, x: acc + x)
    return features.select("doc_id", (1 / (1 + exp(-margin))).alias("score"))
