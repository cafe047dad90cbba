"""Estimate how reliable weak labelers are from their agreement alone (after Dawid and Skene, 1979)."""

import numpy as np

from chatlens.llm.logistic import logit, sigmoid

# Below 0.5 because a candidate with no votes is more likely harmless than not.
PRIOR = 0.35

# With only two labelers voting, agreement cannot identify which one is wrong. The assumed reliabilities therefore act
# as a prior, weighted as a few votes plus this share of all votes, so ties break the same way at any corpus size.
_ASSUMED_SHARE, _ASSUMED_VOTES = 0.1, 10


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row of votes (1 positive, -1 negative, 0 abstain)."""
    return sigmoid(logit(PRIOR) + votes @ logit(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, assumed: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, running expectation-maximisation to convergence.

    ``votes`` holds the distinct vote patterns and ``counts`` the number of candidates with each. Estimates are floored
    at 0.5. Single-vote patterns are uninformative, so a labeler that never overlaps another keeps its ``assumed`` rate.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ (votes != 0)
    prior_weight = _ASSUMED_SHARE * n_votes + _ASSUMED_VOTES
    reliabilities = assumed
    while True:
        p_positive = posterior(votes, reliabilities)
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.maximum(
            (n_correct + prior_weight * assumed) / (n_votes + prior_weight), 0.5
        )
        if np.abs(reliabilities - previous).max() < 1e-9:
            return reliabilities
