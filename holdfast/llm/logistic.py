"""In-memory logistic regression for training sets of bounded size."""

from collections import deque

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(
    logits: np.ndarray | float,
    targets: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> float:
    """Return the weighted negative log-likelihood of ``targets`` given ``logits``."""
    return np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))


def fit_logistic(
    features,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    iterations: int = 100,
) -> np.ndarray:
    """Fit weights with L-BFGS, minimizing log loss plus ``l2_penalty`` times half their squared L2 norm.

    ``features`` is the design matrix, or any object that supports matrix multiplication. Targets may
    be probabilities, and ``sample_weights`` gives the number of examples each row represents.
    """

    def compute_loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return (
            log_loss(logits, targets, sample_weights)
            + l2_penalty * (weights @ weights) / 2
        )

    logits = np.zeros(len(targets))
    gradient = sample_weights * (0.5 - targets) @ features
    weights, history = np.zeros(len(gradient)), deque(maxlen=10)
    for _ in range(iterations):
        direction = _lbfgs_direction(gradient, history)
        loss = compute_loss(weights, logits)
        slope = gradient @ direction
        logit_delta = features @ direction
        step = 1.0
        if -slope <= 1e-7 * (1 + loss):
            break
        while (
            compute_loss(weights + step * direction, logits + step * logit_delta)
            > loss + 1e-4 * step * slope
        ):
            step /= 2
        weights, logits, prev_gradient = (
            weights + step * direction,
            logits + step * logit_delta,
            gradient,
        )
        gradient = (
            sample_weights * (sigmoid(logits) - targets) @ features
            + l2_penalty * weights
        )
        history.append((step * direction, gradient - prev_gradient))
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction from the gradient and recent updates, using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
