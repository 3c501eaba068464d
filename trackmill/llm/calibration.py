"""Exact binomial bounds and logistic regression for calibrating scores into decisions with known error rates."""

import math

import numpy as np


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most ``k`` successes in ``n`` trials, for 0 < p < 1.

    Terms more than 40 standard deviations from the mean are negligible in double precision and are skipped.
    """
    half_width = 40 * math.sqrt(n * p * (1 - p)) + 200
    low = max(0, math.floor(n * p - half_width))
    high = min(k, n, math.ceil(n * p + half_width))
    if high < low:
        return 0.0
    log_binom_coeff = (
        math.lgamma(n + 1) - math.lgamma(low + 1) - math.lgamma(n - low + 1)
    )
    first_log_pmf = log_binom_coeff + low * math.log(p) + (n - low) * math.log1p(-p)
    successes = np.arange(low + 1, high + 1)
    log_ratios = np.log((n - successes + 1) / successes * p / (1 - p))
    return min(
        1.0,
        math.exp(np.logaddexp.reduce(np.cumsum(np.append(first_log_pmf, log_ratios)))),
    )


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the one-sided ``1 - alpha`` Clopper-Pearson upper bound for ``k`` successes in ``n`` trials."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (low, mid) if binomial_cdf(k, n, mid) <= alpha else (mid, high)
    return high


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return its intercept and coefficients.

    A unit-variance Gaussian prior with mean ``prior`` keeps the weights finite when the classes are
    separable. Empty input returns the prior mean.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    while True:
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + weights - prior
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if not loss(weights) - loss(weights - step) > 1e-9:
            return weights - step
        weights = weights - step
