"""Weak supervision from labelers that vote for (1) or against (-1) a candidate, or abstain (0).

Both models need only the frequency of each combination of votes and features. Spark aggregates
those over the whole corpus, and the number of combinations is fixed by the labelers, so fitting
runs locally on a small table.
"""

import numpy as np

# Prior probability that a candidate is a true positive when all labelers abstain.
BASE_RATE = 0.2

# A labeler's prior accuracy, the prior's weight as a pseudo-count, and the bounds on the estimate.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
_ACCURACY_BOUNDS = (0.55, 0.995)
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each row's positive probability by expectation-maximisation.

    Labeler errors are assumed independent (Dawid and Skene, 1979), so a labeler's estimated
    accuracy rises when it agrees with other labelers or with known positives.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        vote_probs = _sigmoid(log_odds(BASE_RATE) + votes @ log_odds(accuracies))
        posteriors = np.where(is_known_positive, 1.0, vote_probs)
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        new_accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = new_accuracies.clip(*_ACCURACY_BOUNDS), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies, posteriors


def fit_classifier(
    features: np.ndarray, posteriors: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to each row's most probable label and return its weights.

    Rows are weighted by label confidence, so confident rows outweigh ambiguous ones. The model
    weights are regularised towards ``prior``, which dominates when the corpus is small.
    """
    labels = posteriors > 0.5
    sample_weights = counts * np.abs(2 * posteriors - 1)

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (features @ weights)
        return (
            sample_weights @ np.logaddexp(0, -margins)
            + ((weights - prior) ** 2).sum() / 2
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        predictions = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predictions - labels)) + weights - prior
        )
        hessian = (
            features.T * sample_weights * predictions * (1 - predictions)
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log-odds (logit)."""
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
