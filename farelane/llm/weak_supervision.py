"""Weak supervision: learn from labeling function votes without ground truth labels.

Votes are 1 (positive), -1 (negative) or 0 (abstain). Both fits take deduplicated rows with their
counts, so input size is bounded by the labeling functions and features rather than the dataset.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count.
PRIOR_RELIABILITY, PRIOR_CASES = 0.85, 50
RELIABILITY_RANGE = (0.5, 0.99)
MAX_ROUNDS, TOLERANCE = 500, 1e-8
L2_PENALTY = 10.0


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximization.

    Assumes independent errors between labeling functions and a uniform class prior.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0)
    for _ in range(MAX_ROUNDS):
        posterior = sigmoid(votes @ logit(reliability))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = (correct + PRIOR_CASES * PRIOR_RELIABILITY) / (
            total_votes + PRIOR_CASES
        )
        previous = reliability
        reliability = np.clip(updated, *RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < TOLERANCE:
            break
    return reliability


def train_classifier(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels and return the vote weights, then feature weights.

    Soft labels come from the combined votes. Each row is augmented with copies that mask one vote
    at a time, so the features learn to compensate when a labeling function abstains. Rows are
    weighted by log count so that heavily duplicated rows don't dominate rare ones. Weights with no
    supporting data stay at the prior given by the labeling function reliabilities.
    """
    has_vote = votes.any(axis=1)
    votes = votes[has_vote]
    features = features[has_vote]
    counts = counts[has_vote]
    soft_labels = sigmoid(votes @ logit(reliability))
    masked_rows, masked_cols = np.nonzero(votes)
    sample_indices = np.concatenate([np.arange(len(votes)), masked_rows])
    inputs = np.hstack([votes, features])[sample_indices].astype(float)
    inputs[len(votes) + np.arange(len(masked_rows)), masked_cols] = 0
    sample_weights = np.log1p(counts)[sample_indices]
    sample_weights[len(votes) :] /= np.count_nonzero(votes, axis=1)[masked_rows]

    prior = np.concatenate([logit(reliability), np.zeros(features.shape[1])])
    weights = prior.copy()
    # An upper bound on the Hessian of the logistic loss guarantees that every step reduces it.
    hessian_bound = (inputs.T * sample_weights) @ inputs / 4 + L2_PENALTY * np.eye(
        len(weights)
    )
    for _ in range(MAX_ROUNDS):
        errors = sample_weights * (
            sigmoid(inputs @ weights) - soft_labels[sample_indices]
        )
        step = np.linalg.solve(
            hessian_bound, inputs.T @ errors + L2_PENALTY * (weights - prior)
        )
        weights -= step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
