"""Generative label model that estimates the probability of a latent label from noisy votes.

Each labeling function (LF) either fires or abstains. Given the label, an LF may depend on one other
LF, and these dependencies form the tree that maximises conditional mutual information (Friedman,
Geiger and Goldszmidt, 1997). This avoids double-counting correlated LFs. Expectation maximisation
(EM) jointly estimates the class prior, the tree and the firing rates from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model over labeling function votes.

    ``rates[lf, label, parent_vote]`` is the probability that an LF fires. ``accuracies`` holds the
    probability that each LF is correct when it fires, and ``correlations`` holds the pairwise
    correlations between LFs that the label does not explain.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        lf_labels: np.ndarray,
        true_labels: np.ndarray,
        tolerance: float = 1e-4,
    ) -> "LabelModel":
        """Fit the model to ``votes``, one pattern per row, weighted by document ``counts``.

        ``lf_labels`` holds the label each LF votes for. ``true_labels`` holds each pattern's true
        label, or NaN if it is unlabeled. EM iterates until the mean log-likelihood converges.
        """
        positive_votes, negative_votes = (
            votes[:, lf_labels == label].sum(axis=1) for label in (1, 0)
        )
        is_unlabeled = np.isnan(true_labels)
        soft_labels = (positive_votes > negative_votes).astype(float)
        prev_mean_loglik = -np.inf
        while True:
            model = cls._estimate(
                votes,
                counts,
                lf_labels,
                np.where(is_unlabeled, soft_labels, true_labels),
            )
            log_joint = model._log_joint(votes)
            log_marginal = np.logaddexp(*log_joint)
            loglik = np.where(
                is_unlabeled,
                log_marginal,
                np.where(true_labels == 1, log_joint[1], log_joint[0]),
            )
            mean_loglik = counts @ loglik / max(1, counts.sum())
            if mean_loglik < prev_mean_loglik + tolerance:
                return model
            soft_labels = np.exp(log_joint[1] - log_marginal)
            prev_mean_loglik = mean_loglik

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        lf_indices = np.arange(votes.shape[1])
        fire_probs = self.rates[lf_indices, :, votes[:, self.parents].astype(int)]
        vote_probs = np.where(votes[:, :, None], fire_probs, 1 - fire_probs)
        return (np.log(vote_probs).sum(axis=1) + np.log([1 - self.prior, self.prior])).T

    @classmethod
    def _estimate(cls, votes, counts, lf_labels, soft_labels) -> "LabelModel":
        lf_indices = np.arange(votes.shape[1])
        outcomes = np.hstack((~votes, votes)).astype(float)
        weights = counts * np.array([1 - soft_labels, soft_labels])
        # Expected document counts, indexed by [label, vote_i, lf_i, vote_j, lf_j].
        pair_counts = np.array(
            [(outcomes.T * label_weights) @ outcomes for label_weights in weights]
        )
        pair_counts = pair_counts.reshape(2, 2, len(lf_indices), 2, len(lf_indices))
        label_counts = weights.sum(axis=1)
        fire_counts = weights @ votes

        # Smooth each rate towards a coarser estimate, so an LF that never fired adds no evidence.
        marginal_rates = (fire_counts.sum(axis=0) + _SMOOTHING) / (
            label_counts.sum() + 2 * _SMOOTHING
        )
        rates_by_label = (fire_counts + marginal_rates) / (label_counts[:, None] + 1)
        parents = _build_maximum_spanning_tree(
            _conditional_mutual_information(pair_counts)
        )
        counts_by_parent = pair_counts[:, :, lf_indices, :, parents]
        rates = (counts_by_parent[:, :, 1] + rates_by_label.T[:, :, None]) / (
            counts_by_parent.sum(axis=2) + 1
        )
        rates[0] = rates_by_label[:, :1]

        expected = np.einsum(
            "yi,yj,y->ij", fire_counts, fire_counts, 1 / np.maximum(label_counts, 1e-12)
        )
        covariances = pair_counts[:, 1, :, 1].sum(axis=0) - expected
        std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
        return cls(
            prior=(label_counts[1] + _SMOOTHING)
            / (label_counts.sum() + 2 * _SMOOTHING),
            parents=parents,
            rates=rates,
            accuracies=(fire_counts[lf_labels, lf_indices] + _SMOOTHING)
            / (fire_counts.sum(axis=0) + 2 * _SMOOTHING),
            correlations=covariances / np.outer(std_devs, std_devs),
        )


def _conditional_mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    joint = pair_counts + 1e-9
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    return (
        joint * np.log(joint * joint.sum(axis=(1, 3), keepdims=True) / marginal_product)
    ).sum((0, 1, 3))


def _build_maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        frontier = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[child], visited[child] = parent, True
    return parents
