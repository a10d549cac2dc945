"""Logistic regression within a single task, on a bounded-size table of outcome counts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from roadflow.runtime import pickle_by_value

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-12


@pickle_by_value
def fit_logit(
    counts: pd.DataFrame, features: Sequence[str], penalty: float
) -> list[float]:
    """Fit the intercept and coefficients to rows of ``vehicles`` and ``accidents`` counts.

    Uses Newton's method with an L2 penalty on standardized coefficients. If only one class is
    present, the intercept is infinite, so that class is predicted with probability 1.
    """
    row_weights, positive_weights = (
        counts[["vehicles", "accidents"]].to_numpy() / counts["vehicles"].sum()
    ).T
    if not positive_weights.any() or (positive_weights == row_weights).all():
        return [np.inf if positive_weights.any() else -np.inf, *np.zeros(len(features))]
    values = counts[list(features)].to_numpy()
    means = row_weights @ values
    stddevs = np.sqrt(row_weights @ (values - means) ** 2)
    stddevs[stddevs <= 1e-6 * np.maximum(1, abs(means))] = np.inf
    design_matrix = np.column_stack([np.ones(len(values)), (values - means) / stddevs])

    ridge = np.diag([0.0, *[penalty] * len(features)])
    beta = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(design_matrix @ beta / 2)) / 2
        hessian = (
            design_matrix.T * (row_weights * probs * (1 - probs))
        ) @ design_matrix + ridge
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (row_weights * probs - positive_weights) + ridge @ beta,
        )
        beta -= step / max(1, abs(step).max())
        if abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    coefficients = beta[1:] / stddevs
    return [beta[0] - coefficients @ means, *coefficients]
