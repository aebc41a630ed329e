"""Brute-force NumPy reference implementations of what the library computes with sketches and MLlib."""

import numpy as np


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    """Return the rank distance between ``estimate``, which must occur in ``values``, and the exact quantile."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -700, 700)))


def log_loss(predicted: np.ndarray, labels: np.ndarray) -> float:
    return float(-np.log(np.where(labels == 1, predicted, 1 - predicted)).mean())


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression with the damped Newton method and return the intercept and coefficients."""
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    std[std == 0] = 1
    scaled = (features - mean) / std
    design = np.column_stack([np.ones(len(labels)), scaled])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        predicted = probabilities(weights, scaled)
        gradient = design.T @ (predicted - labels) / len(labels) + ridge @ weights
        hessian = (design.T * predicted * (1 - predicted)) @ design / len(
            labels
        ) + ridge
        step = np.linalg.solve(hessian + 1e-9 * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-10:
            break
    coefficients = weights[1:] / std
    return np.array([weights[0] - mean @ coefficients, *coefficients])
