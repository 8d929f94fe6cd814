"""Cumulative-link (proportional odds) regression on a sparse matrix of bounded size.

One weight vector scores every example, and P(grade > k) = sigmoid(score - thresholds[k]).
"""

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_STEPS = 500


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to 0-based ``labels`` with per-feature L2 penalties."""
    num_features = len(penalties)
    num_thresholds = int(labels.max())

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        """Build increasing thresholds from an unconstrained first value and log increments."""
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        bounds = np.array([-np.inf, *get_thresholds(params), np.inf])
        score = features.times(weights)
        upper = bounds[labels + 1] - score
        lower = bounds[labels] - score
        # Split sigmoid(upper) - sigmoid(lower) into three factors with numerically stable logs.
        log_cdf = -np.logaddexp(0, -upper)
        log_survival = -np.logaddexp(0, lower)
        gap_factor = -np.expm1(lower - upper)
        grad_upper = np.exp(log_cdf) - 1 / gap_factor
        grad_lower = 1 / gap_factor - np.exp(log_survival)
        grad_bounds = np.bincount(labels + 1, grad_upper) + np.bincount(
            labels, grad_lower, num_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [
            1,
            *np.exp(params[num_features + 1 :]),
        ]
        grad_entries = features.values * (grad_upper + grad_lower)[features.rows]
        grad_weights = penalties * weights - np.bincount(
            features.columns, grad_entries, num_features
        )
        loss = penalties @ weights**2 / 2 - np.sum(
            log_cdf + log_survival + np.log(gap_factor)
        )
        return loss, np.concatenate([grad_weights, grad_gaps])

    fitted_params = _minimize(
        loss_and_gradient, np.zeros(num_features + num_thresholds)
    )
    return fitted_params[:num_features], get_thresholds(fitted_params)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
):
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = _lbfgs_direction(gradient, history)
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
                gradient @ step
            ):
                step /= 2
        if loss - trial[0] <= 1e-7 * (1 + loss):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    warnings.warn(
        f"the ordinal fit did not settle in {MAX_STEPS} steps", RuntimeWarning
    )
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step = (
            step
            + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
            * param_delta
        )
    return step
