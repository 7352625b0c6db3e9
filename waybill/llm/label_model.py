"""A generative label model for noisy, possibly correlated voters (labelling functions).

Each voter either flags a document or abstains; a document's votes are stored as a bitmask.
Given the true class, a vote may depend on one other vote. These dependencies form the forest that
maximizes conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Expectation-maximization jointly fits the forest and the conditional probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

# Pseudo-counts of (abstain, flag) for the negative and positive classes. They break the symmetry
# between the classes when there are no labels.
_PSEUDO_COUNTS = np.array([[2.0, 0.01], [1.0, 0.5]])[:, None, None, :]
_FIRST_PRICE, _PRICE_DECAY = 0.2, 0.85


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    `rates[label, voter, parent_vote, vote]` holds conditional probabilities. In `parents`, -1
    means that a voter has no parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        n_voters: int,
        max_steps: int = 200,
    ) -> LabelModel:
        """Fit the model to document `counts` per (votes, label). Labels are 0, 1 or UNLABELLED."""
        bits = _unpack_votes(votes, n_voters)
        probs = np.where(
            labels == UNLABELLED, 1 - 0.99 * 0.4 ** bits.sum(axis=1), labels
        )
        # Until the classes separate, all voters appear dependent, so the penalty per dependency
        # starts high and decays to that of the Bayesian information criterion.
        penalty = _FIRST_PRICE * counts.sum()
        min_penalty = np.log(2 + counts.sum())
        for _ in range(max_steps):
            penalty = max(min_penalty, penalty * _PRICE_DECAY)
            model = cls._most_likely(
                bits, np.array([1 - probs, probs]) * counts, penalty
            )
            prev_probs = probs
            probs = np.where(labels == UNLABELLED, model.posterior(votes), labels)
            if penalty == min_penalty and np.allclose(
                prev_probs, probs, rtol=0, atol=1e-4
            ):
                break
        return model

    def posterior(self, votes: np.ndarray, without: int | None = None) -> np.ndarray:
        """Return P(positive | votes), optionally marginalizing out the voter at index `without`."""
        joint = self._joint(votes)
        if without is not None:
            joint = joint + self._joint(votes ^ 1 << without)
        return joint[1] / joint.sum(axis=0)

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated precision, P(positive | flagged)."""
        all_patterns = np.arange(1 << len(self.parents))
        flagged = self._joint(all_patterns) @ _unpack_votes(
            all_patterns, len(self.parents)
        )
        return flagged[1] / flagged.sum(axis=0)

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        bits = _unpack_votes(votes, len(self.parents))
        parent_bits = bits[:, self.parents] * (self.parents >= 0)
        likelihood = self.rates[
            :, np.arange(len(self.parents)), parent_bits, bits
        ].prod(axis=2)
        return likelihood * [[1 - self.prior], [self.prior]]

    @classmethod
    def _most_likely(
        cls, bits: np.ndarray, weights: np.ndarray, penalty: float
    ) -> LabelModel:
        n_voters = bits.shape[1]
        one_hot = np.stack([1 - bits, bits], axis=2).reshape(len(bits), 2 * n_voters)
        # pair_counts[label, voter_i, voter_j, vote_i, vote_j]
        pair_counts = (one_hot.T * weights[:, None, :]) @ one_hot
        pair_counts = pair_counts.reshape(2, n_voters, 2, n_voters, 2).transpose(
            0, 1, 3, 2, 4
        )
        parents = _maximum_spanning_forest(
            _pairwise_information_gain(pair_counts), least=penalty
        )
        counts = pair_counts[:, parents, np.arange(n_voters)]
        counts = np.where(
            parents[:, None, None] < 0, counts.sum(axis=2, keepdims=True), counts
        )
        counts = counts + _PSEUDO_COUNTS
        prior = (weights[1].sum() + 0.1) / (weights.sum() + 1)
        return cls(float(prior), parents, counts / counts.sum(axis=3, keepdims=True))


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(n_voters) & 1


def _pairwise_information_gain(pair_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from modelling each pair of voters as dependent."""
    pair_counts = pair_counts + 1e-9
    expected = pair_counts.sum(axis=3, keepdims=True) * pair_counts.sum(
        axis=4, keepdims=True
    )
    expected /= pair_counts.sum(axis=(3, 4), keepdims=True)
    return (pair_counts * np.log(pair_counts / expected)).sum(axis=(0, 3, 4))


def _maximum_spanning_forest(gains: np.ndarray, least: float) -> np.ndarray:
    """Return each voter's parent in a maximum spanning tree, pruning edges with gain <= `least`."""
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        frontier_gains = np.where(visited[:, None] & ~visited, gains, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), gains.shape)
        parents[child], visited[child] = (
            parent if gains[parent, child] > least else -1
        ), True
    return parents
