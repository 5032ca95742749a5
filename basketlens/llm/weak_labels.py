"""Weak supervision from labeling functions that vote 1, -1 or 0 (Dawid and Skene, 1979).

Both fitting steps use a table of distinct cases and their counts, whose size depends on the number
of labeling functions and features rather than on the corpus size.
"""

from dataclasses import dataclass

import numpy as np

# Each labeling function has a prior of 8 correct votes in 10, which also prevents label switching.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_ACCURACY_RANGE = (0.5, 0.99)
_PREVALENCE_RANGE = (0.05, 0.95)
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Labeling function accuracies, excluding abstentions, and each case's positive-class posterior."""

    accuracies: np.ndarray
    beliefs: np.ndarray


def fit_label_model(
    votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximization, with a separate class prior per kind.

    `votes` has one row per case and one column per labeling function.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    posteriors = _sigmoid(votes @ _logit(accuracies))
    for _ in range(500):
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        accuracies = np.clip(
            (correct_votes + _PRIOR_RIGHT) / (total_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE
        )
        prevalence = (np.bincount(kinds, counts * posteriors) + 1) / (
            np.bincount(kinds, counts) + 2
        )
        prior_logits = _logit(np.clip(prevalence, *_PREVALENCE_RANGE))[kinds]
        prev_posteriors = posteriors
        posteriors = _sigmoid(prior_logits + votes @ _logit(accuracies))
        if np.allclose(prev_posteriors, posteriors, rtol=0, atol=1e-7):
            break
    return LabelModel(accuracies, posteriors)


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to soft labels using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        predictions = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predictions - soft_labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (counts * predictions * (1 - predictions))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        step_norm = np.abs(step).max(initial=0)
        weights -= step / max(step_norm, 1)
        if step_norm < 1e-7:
            break
    return weights


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
