"""A generative model of noisy labelling functions (Ratner et al., "Data programming", 2016).

Each labelling function (LF) fires or abstains. Given the latent label, its firing probability may depend on one other
LF. The dependencies form the forest with maximum conditional mutual information (Chow and Liu, 1968), so correlated
LFs are not double-counted. Expectation maximization learns the forest, the probabilities and the class balance from
the frequency of each vote pattern. Known labels are optional; where given, they fix the latent label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNKNOWN = -1

_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-5
# Prior firing probability for each label: LFs are assumed to be better than random.
_PRIOR_RATES = np.array([0.02, 0.5])[:, None, None]


class LabelModel(NamedTuple):
    """Fitted parameters. ``fires[label, parent_vote, lf]`` is a firing probability; an independent LF has parent -1."""

    prior: float
    parents: np.ndarray
    fires: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        fire_probs = self.fires[
            :, _get_parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_likelihoods = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=2
        )
        return sigmoid(
            log_likelihoods[1]
            - log_likelihoods[0]
            + np.log(self.prior / (1 - self.prior))
        )

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate each LF's accuracy on the rows where it fires."""
        return (counts * self.posterior(votes)) @ votes / np.maximum(counts @ votes, 1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model on distinct vote patterns, given each pattern's count and label (0, 1 or `UNKNOWN`)."""
    posterior = 1 - 0.5 ** votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = np.where(labels == UNKNOWN, posterior, labels)
        model = _run_m_step(votes, np.stack([1 - soft_labels, soft_labels]) * counts)
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if (
            np.abs(posterior - previous_posterior).max(initial=0)
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    parents = _learn_dependencies(votes, weights)
    parent_votes = _get_parent_votes(votes, parents)
    total_counts = np.stack(
        [weights @ (parent_votes == vote) for vote in (0, 1)], axis=1
    )
    fire_counts = np.stack(
        [weights @ ((parent_votes == vote) * votes) for vote in (0, 1)], axis=1
    )
    # When a parent's vote is rare for a label, smoothing falls back to the LF's marginal rate for that label.
    marginal_rate = (fire_counts.sum(axis=1, keepdims=True) + _PRIOR_RATES) / (
        total_counts.sum(axis=1, keepdims=True) + 1
    )
    prior = (weights[1].sum() + 0.5) / (weights.sum() + 2)
    return LabelModel(
        prior, parents, (fire_counts + marginal_rate) / (total_counts + 1)
    )


def _learn_dependencies(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_lfs = votes.shape[1]
    indicators = np.hstack([1 - votes, votes]).astype(np.float64)
    mutual_info = np.zeros((num_lfs, num_lfs))
    for weight in weights:
        joint = (indicators.T * weight) @ indicators + 1e-9
        marginal = weight @ indicators + 1e-9
        terms = joint * np.log(
            joint * (weight.sum() + 1e-9) / np.outer(marginal, marginal)
        )
        mutual_info += terms.reshape(2, num_lfs, 2, num_lfs).sum(axis=(0, 2))
    parents = np.full(num_lfs, -1)
    visited = np.arange(num_lfs) == 0
    while not visited.all():
        parent, child = divmod(
            int(np.where(np.outer(visited, ~visited), mutual_info, -np.inf).argmax()),
            num_lfs,
        )
        visited[child] = True
        # Bayesian information criterion (BIC) penalty for the two parameters that a dependency adds.
        if mutual_info[parent, child] > np.log1p(weights.sum()):
            parents[child] = parent
    return parents
