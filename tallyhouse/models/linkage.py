"""Unsupervised record linkage with the Fellegi-Sunter model, fitted by expectation-maximisation.

Each record pair has one agreement level per field. The model assumes that field agreements are
conditionally independent given match status. Fitting needs only the pair count for each agreement
pattern, a table of a few dozen rows regardless of the number of records.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

_ITERATIONS = 300
# Pseudo-count of matches and of non-matches that follow the prior m and u probabilities.
_PRIOR_PAIRS = 5


@dataclass(frozen=True)
class MatchModel:
    """The prior and the match weights of each field's agreement levels, as base-2 log-odds."""

    prior: float
    evidence: Mapping[str, Mapping[str, float]]

    def weight(self, at_most: Mapping[str, Column]) -> Column:
        """Return the total match weight for a row of agreement levels. Null levels add zero.

        ``at_most`` caps a field's weight in rows where the cap is not null.
        """
        total = lit(0.0)
        for field, levels in self.evidence.items():
            cases = (
                when(col(field) == level, weight) for level, weight in levels.items()
            )
            weight = coalesce(*cases, lit(0.0))
            total += least(weight, at_most[field]) if field in at_most else weight
        return total

    def probability(self, weight: Column) -> Column:
        return 1 / (1 + F.pow(2, -(weight + self.prior)))


def fit_match_model(
    pairs: DataFrame, levels: Mapping[str, Sequence[str]], weight_col: str
) -> MatchModel:
    """Fit the model to a weighted sample that represents all record pairs.

    ``levels`` lists each field's agreement levels from best to worst. ``weight_col`` holds the
    sample weight: the number of pairs in the full population that each row represents.
    """
    patterns = (
        pairs.groupBy(*levels)
        .agg(F.round(F.sum(weight_col), 3).alias("pairs"))
        .collect()
    )
    patterns.sort(key=str)
    counts = np.array([pattern.pairs for pattern in patterns], dtype=float)
    indicators = {
        field: np.array(
            [[row[field] == level for row in patterns] for level in names], float
        )
        for field, names in levels.items()
    }

    level_ranks = {field: np.arange(len(names)) for field, names in levels.items()}
    m_prior = {
        field: _normalise_weights(0.3**ranks) for field, ranks in level_ranks.items()
    }
    u_prior = {
        field: _normalise_weights(30.0**ranks) for field, ranks in level_ranks.items()
    }

    def estimate_probs(
        weights: np.ndarray, field: str, priors: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        return _normalise_weights(
            indicators[field] @ weights + _PRIOR_PAIRS * priors[field]
        )

    # Initialise EM by treating a pair as a match if most of its fields at least partially agree.
    agreeing_fields = sum(
        indicator[:-1].sum(axis=0) for indicator in indicators.values()
    )
    matches = counts * (2 * agreeing_fields > len(levels))
    for _ in range(_ITERATIONS):
        non_matches = counts - matches
        prior = math.log2((matches.sum() + 1) / (non_matches.sum() + _PRIOR_PAIRS))
        evidence = {
            field: np.log2(
                estimate_probs(matches, field, m_prior)
                / estimate_probs(non_matches, field, u_prior)
            )
            for field in levels
        }
        log_odds = prior + sum(evidence[field] @ indicators[field] for field in levels)
        matches = counts / (1 + np.exp2(-log_odds))
    match_weights = {
        field: dict(zip(names, evidence[field].tolist()))
        for field, names in levels.items()
    }
    return MatchModel(prior, match_weights)


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
