"""Generative label model for weak supervision, fitted by expectation maximisation (EM).

Given a document's latent class, each voter (labelling function) fires with its own probability, which may also depend
on one parent voter. The dependencies form the forest that maximises conditional mutual information (Chow and Liu,
1968), so correlated voters are not counted as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

# Pseudocounts that keep probabilities away from 0 and 1 and bias a voter that never fired towards its own class.
_FIRINGS_FOR = 1.0
_FIRINGS_AGAINST = 0.5
_ABSTENTIONS = 2.0
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``firing[c, v, p]`` is the probability that voter ``v`` fires given class ``c`` and parent vote ``p``.
    ``parents[v]`` is the voter that ``v`` depends on, or -1. ``accuracies[v]`` is the probability that ``v`` is correct
    when it fires, and ``correlations[v, w]`` is the within-class correlation of two voters.
    """

    toxic_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability of the toxic class for each vote bitmask (one bit set per voter that fired)."""
        voter_indices = np.arange(len(self.parents))
        votes = vote_masks[:, None] >> voter_indices & 1
        firing_probs = self.firing[
            :, voter_indices, votes[:, self.parents] * (self.parents >= 0)
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        log_odds = (
            np.log(self.toxic_share / (1 - self.toxic_share))
            + toxic_loglik
            - clean_loglik
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts, where ``[c, a, b, v, w]`` is class ``c`` with ``v`` voting ``a`` and ``w`` voting ``b``."""
    indicators = (1.0 - votes, 1.0 * votes)
    return np.array(
        [
            [[(left.T * weight) @ right for right in indicators] for left in indicators]
            for weight in weights
        ]
    )


def _learn_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Return each voter's parent, or -1. An edge is kept only if its log-likelihood gain exceeds the BIC penalty."""
    joint = joint + 1e-9
    expected = (
        joint.sum(1, keepdims=True)
        * joint.sum(2, keepdims=True)
        / joint.sum((1, 2), keepdims=True)
    )
    gains = (joint * np.log(joint / expected)).sum((0, 1, 2)) - np.log(
        2 + joint[..., 0, 0].sum()
    )
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        frontier_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), gains.shape)
        parents[child], visited[child] = (
            parent if gains[parent, child] > 0 else -1
        ), True
    return parents


def _compute_correlations(joint: np.ndarray) -> np.ndarray:
    cooccurrences = joint[:, 1, 1]
    class_totals = joint.sum((1, 2)) + 1e-9
    covariance = (
        cooccurrences - joint[:, 1].sum(1) * joint[:, :, 1].sum(1) / class_totals
    ).sum(0)
    stddevs = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    return covariance / np.outer(stddevs, stddevs)


def _m_step(
    votes: np.ndarray,
    counts: np.ndarray,
    posteriors: np.ndarray,
    says_toxic: np.ndarray,
) -> LabelModel:
    weights = np.stack([counts * (1 - posteriors), counts * posteriors])
    voter_indices = np.arange(len(says_toxic))
    joint = _compute_joint_counts(votes, weights)
    parents = _learn_dependency_forest(joint)
    observed = joint[..., voter_indices, parents]
    # A voter without a parent is treated as if its parent always abstained.
    observed[:, :, 0, parents < 0] += observed[:, :, 1, parents < 0]
    observed[:, :, 1, parents < 0] = 0
    firing_counts = (
        observed[:, 1]
        + np.where([~says_toxic, says_toxic], _FIRINGS_FOR, _FIRINGS_AGAINST)[:, None]
    )
    firing_probs = (
        firing_counts / (firing_counts + observed[:, 0] + _ABSTENTIONS)
    ).transpose(0, 2, 1)
    accuracies = firing_counts.sum(axis=1)[
        says_toxic.astype(int), voter_indices
    ] / firing_counts.sum(axis=(0, 1))
    return LabelModel(
        (weights[1].sum() + 1) / (counts.sum() + 10),
        parents,
        firing_probs,
        accuracies,
        _compute_correlations(joint),
    )


def fit_label_model(
    vote_masks: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    says_toxic: np.ndarray,
) -> LabelModel:
    """Fit the model, where ``counts[i]`` documents have ``vote_masks[i]`` and ``labels[i]`` (-1 if unlabelled)."""
    votes = vote_masks[:, None] >> np.arange(len(says_toxic)) & 1
    posteriors = np.where(
        labels >= 0,
        labels,
        1 - 0.4 ** np.maximum(votes @ np.where(says_toxic, 1, -1), 0),
    )
    for _ in range(_MAX_ITERATIONS):
        model = _m_step(votes, counts, posteriors, says_toxic)
        prev_posteriors = posteriors
        posteriors = np.where(labels >= 0, labels, model.posterior(vote_masks))
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
