"""Tests for the two-segment speed model and its training pipeline."""

import numpy as np
import pytest
from roadflow.models.linear import fit_least_squares
from roadflow.queries.speed import fit_primary_speed_model
from tests.builders import make_input_df


def test_least_squares_handles_constant_and_collinear_features():
    rows = np.array([(1, x, 10 * x, 0.1, 3 + 2 * x) for x in (0.3, 1.1, 2.9, 4.7)])
    features = ["x", "ten_x", "fixed"]
    model = fit_least_squares(rows.T @ rows, features)
    assert model.intercept == pytest.approx(3)
    assert model.coefficients == pytest.approx({"x": 1.0, "ten_x": 0.1, "fixed": 0.0})
    assert fit_least_squares(
        rows[:1].T @ rows[:1], features
    ).intercept == pytest.approx(3.6)
