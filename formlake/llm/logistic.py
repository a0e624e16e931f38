"""Regularised logistic regression for fitting weights and thresholds on small, bounded samples."""

from __future__ import annotations

import numpy as np

_RIDGE_PENALTY = 0.1


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return float(weights @ np.logaddexp(0, np.where(labels, -log_odds, log_odds)))


def class_prior_weights(
    labels: np.ndarray, n_positive: int, n_negative: int
) -> np.ndarray:
    """Return sample weights with mean 1 that restore the class proportions of the full labelled dataset."""
    weights = np.where(
        labels, n_positive / max(labels.sum(), 1), n_negative / max((~labels).sum(), 1)
    )
    return weights * len(weights) / max(weights.sum(), 1)


def fit(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, lasso: float = 0.0
) -> np.ndarray:
    """Return the coefficients that minimise weighted log loss plus an L1 penalty of strength ``lasso``.

    The first feature is the intercept and is excluded from the L1 penalty. A small ridge penalty keeps the result
    finite when the classes are separable. Each Newton step is halved until it no longer increases the loss.
    """
    features = features.astype(np.float64)
    penalties = lasso * (np.arange(features.shape[1]) > 0)

    def objective(beta: np.ndarray) -> float:
        return (
            log_loss(features @ beta, labels, weights)
            + penalties @ np.abs(beta)
            + _RIDGE_PENALTY / 2 * beta @ beta
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        scores = probability(features @ coefficients)
        gradient = (
            features.T @ (weights * (scores - labels)) + _RIDGE_PENALTY * coefficients
        )
        weighted_features = features * np.sqrt(weights * scores * (1 - scores))[:, None]
        hessian = weighted_features.T @ weighted_features + _RIDGE_PENALTY * np.eye(
            len(gradient)
        )
        step = (
            _lasso_step(coefficients, gradient, hessian, penalties)
            if lasso
            else -np.linalg.solve(hessian, gradient)
        )
        previous_loss = objective(coefficients)
        while (new_loss := objective(coefficients + step)) > previous_loss:
            step /= 2
        coefficients = coefficients + step
        if previous_loss - new_loss <= 1e-4 * previous_loss:
            break
    return coefficients


def _lasso_step(
    initial: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Compute a step by coordinate descent on the quadratic approximation (Friedman, Hastie and Tibshirani, 2010)."""
    coefficients = initial.copy()
    gradient = gradient.copy()
    for _ in range(100):
        for index in np.flatnonzero(
            (coefficients != 0) | (np.abs(gradient) > penalties)
        ):
            rho = coefficients[index] * hessian[index, index] - gradient[index]
            updated = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0)
                / hessian[index, index]
            )
            gradient += hessian[index] * (updated - coefficients[index])
            coefficients[index] = updated
    return coefficients - initial
