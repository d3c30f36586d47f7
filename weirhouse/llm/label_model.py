"""A generative model of noisy labeling functions (LFs), fitted by expectation-maximisation.

A latent class, clean or toxic, determines how often each LF fires. LFs that are correlated within
a class are connected in a dependency tree (Chow and Liu, 1968), so their agreement does not count
as independent evidence. Fitting needs only the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_ITERATIONS = 50
# Priors, and their strength as a pseudo-count of documents.
PRIOR_CLASS_SHARES = np.array([0.9, 0.1])
PRIOR_FIRING_RATES = np.array([[0.01], [0.5]])
PRIOR_STRENGTH = 2.0
# Initial P(toxic) for EM, indexed by the number of LFs that fired.
INITIAL_GUESSES = (0.0, 0.1, 0.5, 0.9, 0.99)
FIRST_MIN_CORRELATION, MIN_CORRELATION = 0.9, 0.2


@dataclass(frozen=True)
class LabelModel:
    """The fitted model; class 0 is clean and class 1 is toxic.

    Attributes:
        shares: the proportion of each class.
        accuracies: how often each LF's vote (firing or not) agrees with the class.
        correlations: pairwise correlations between LFs, conditional on the class.
        parents: each LF's parent in the dependency tree, or its own index for a root.
        rates: firing probabilities, indexed by parent vote, class and LF.
    """

    shares: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit to vote patterns weighted by ``counts``; ``labels`` holds their class, or NaN if unlabeled.

        The correlation threshold starts high, allowing dependencies only between near-identical LFs,
        and is gradually lowered so that agreement is attributed to the class before the tree.
        """
        initial_prob = np.take(INITIAL_GUESSES, votes.sum(axis=1), mode="clip")
        toxic_prob = np.where(np.isnan(labels), initial_prob, labels)
        for min_correlation in np.linspace(
            FIRST_MIN_CORRELATION, MIN_CORRELATION, EM_ITERATIONS
        ):
            model = cls._estimate(
                votes, np.stack([1 - toxic_prob, toxic_prob]) * counts, min_correlation
            )
            toxic_prob = model.posterior(votes, labels)
        return model

    def posterior(self, votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the probability that each row is toxic. Known labels override the prediction."""
        rates = self.rates[
            _get_parent_votes(votes, self.parents), :, np.arange(votes.shape[1])
        ]
        log_joint = np.log(np.where(votes[..., None], rates, 1 - rates)).sum(
            axis=1
        ) + np.log(self.shares)
        return np.where(
            np.isnan(labels), sigmoid(log_joint[:, 1] - log_joint[:, 0]), labels
        )

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, weights: np.ndarray, min_correlation: float
    ) -> LabelModel:
        totals = weights.sum(axis=1, keepdims=True)
        shares = (totals[:, 0] + PRIOR_STRENGTH * PRIOR_CLASS_SHARES) / (
            totals.sum() + PRIOR_STRENGTH
        )
        firing_rates = (weights @ votes + PRIOR_STRENGTH * PRIOR_FIRING_RATES) / (
            totals + PRIOR_STRENGTH
        )
        scatter = sum(
            ((votes - rate).T * weight) @ (votes - rate)
            for rate, weight in zip(firing_rates, weights)
        )
        scatter += PRIOR_STRENGTH * np.eye(votes.shape[1])
        correlations = scatter / np.sqrt(
            np.outer(scatter.diagonal(), scatter.diagonal())
        )
        parents = _build_spanning_forest(np.abs(correlations), min_correlation)
        parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
        pseudo_counts = PRIOR_STRENGTH * firing_rates
        rates = [
            (weights @ (votes & mask) + pseudo_counts)
            / (weights @ mask + PRIOR_STRENGTH)
            for mask in parent_masks
        ]
        accuracies = shares[0] * (1 - firing_rates[0]) + shares[1] * firing_rates[1]
        return cls(
            shares, accuracies, correlations, parents, np.clip(rates, 1e-12, 1 - 1e-12)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(int)


def _build_spanning_forest(edge_weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree, dropping edges below ``min_weight``."""
    parents = np.arange(len(edge_weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        if edge_weights[parent, child] >= min_weight:
            parents[child] = parent
        visited[child] = True
    return parents
