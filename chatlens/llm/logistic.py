"""Logistic regression for the small, dense training samples used in this package."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit targets in [0, 1] with damped Newton steps until convergence. Return the coefficients, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-2)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    while True:
        predicted = sigmoid(design @ coefficients)
        prev_loss = loss(coefficients)
        gradient = design.T @ (weights * (predicted - targets)) + penalty * coefficients
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        while (new_loss := loss(coefficients - step)) > prev_loss:
            step /= 2
        coefficients -= step
        if not prev_loss - new_loss > 1e-5 * (1 + new_loss):
            return coefficients
