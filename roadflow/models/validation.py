"""Cross-validation for tuning the risk model's L2 penalty.

Fitting each penalty and fold separately would scan the data a few hundred times. Instead, the
Newton steps of all fits are batched: one aggregation computes every fit's gradient and Hessian,
and all fits converge in about six passes.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
)

from roadflow.functions.columns import typed_literal, create_literal_df
from roadflow.models.linear import pairs, symmetric_from_upper_triangle, has_variance
from roadflow.models.risk import FEATURES, aggregate_outcomes
from roadflow.runtime import cached

PENALTIES = (0.001, 0.01, 0.1)
NUM_FOLDS = 5
MAX_PASSES = 100

_NUM_TERMS = 1 + len(FEATURES)

# A fit has converged when its next step changes no standardized coefficient by more than this.
_CONVERGENCE_TOLERANCE = 1e-10

_REPORT_SCHEMA = {
    "penalty": "double",
    "fold": "int",
    "test_rows": "bigint",
    "test_accidents": "bigint",
    "log_loss": "double",
}


class _NewtonSolver:
    """Damped Newton iteration for one penalty, trained on all folds but one."""

    def __init__(
        self, penalty: float, test_fold: Row, train_folds: Sequence[Row]
    ) -> None:
        self.penalty, self.test = penalty, test_fold
        self.rows = sum(fold.rows for fold in train_folds)
        n_accidents = sum(fold.accidents for fold in train_folds)
        means = np.sum([fold.sums for fold in train_folds], axis=0) / self.rows
        mean_squares = (
            np.sum([fold.squares for fold in train_folds], axis=0) / self.rows
        )
        variances = (mean_squares - means**2).clip(min=0) * self.rows / (self.rows - 1)
        self.ridge = penalty * np.array([0.0, *variances])
        self.scale = np.sqrt([1.0, *variances])
        self.free = np.array([True, *map(has_variance, means, self.scale[1:])])
        self.weights = np.zeros(_NUM_TERMS)
        self.weights[0] = math.log(n_accidents / (self.rows - n_accidents))
        self.best_weights = self.weights
        self.best_objective = math.inf

    def step(self, sums: Row) -> bool:
        """Take one step using the training sums at the current weights; return False if converged."""
        objective = sums.loss / self.rows + self.ridge @ self.weights**2 / 2
        if objective > self.best_objective * (1 + 1e-9):
            self.weights = (self.weights + self.best_weights) / 2
            return True
        self.best_weights, self.best_objective = self.weights, objective

        hessian = symmetric_from_upper_triangle(sums.curvature) / self.rows + np.diag(
            self.ridge
        )
        gradient = np.array(sums.gradient) / self.rows + self.ridge * self.weights
        delta = np.zeros(_NUM_TERMS)
        delta[self.free] = np.linalg.solve(
            hessian[self.free][:, self.free], gradient[self.free]
        )
        self.weights = self.weights - delta
        return bool(np.abs(delta * self.scale).max() > _CONVERGENCE_TOLERANCE)


def cross_validate(
    vehicles: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return each penalty's log loss on each held-out fold, after training on the other folds.

    Whole days are held out because vehicles on the same day share the same conditions. A fold is
    omitted if its training data does not contain both classes.
    """
    with_folds = vehicles.withColumn("fold", dayofmonth("datetime") % num_folds)
    report_rows = []
    with cached(aggregate_outcomes(with_folds, ["fold"])) as outcome_counts:
        solvers = _init_fits(outcome_counts, penalties, num_folds)
        for _ in range(MAX_PASSES):
            if not solvers:
                return create_literal_df(
                    vehicles.sparkSession, _REPORT_SCHEMA, report_rows
                )
            sums, unconverged = (
                _compute_loss_and_derivatives(outcome_counts, solvers),
                [],
            )
            for index, solver in enumerate(solvers):
                if solver.step(sums[index, False]):
                    unconverged.append(solver)
                else:
                    fold, n_rows, n_accidents = solver.test[:3]
                    test_loss = sums[index, True].loss / n_rows
                    report_rows.append(
                        (solver.penalty, fold, n_rows, n_accidents, test_loss)
                    )
            solvers = unconverged
    raise ArithmeticError(f"Cross-validation did not converge in {MAX_PASSES} passes.")


def _weighted_sum_array(values: Sequence[Column]) -> Column:
    return array(*[F.sum(col("weight") * value) for value in values])


def _init_fits(
    outcome_counts: DataFrame, penalties: Sequence[float], num_folds: int
) -> list[_NewtonSolver]:
    features = [col(name) for name in FEATURES]
    fold_totals = outcome_counts.groupBy("fold").agg(
        F.sum("weight").alias("rows"),
        F.sum(col("weight") * col("accident")).alias("accidents"),
        _weighted_sum_array(features).alias("sums"),
        _weighted_sum_array([feature * feature for feature in features]).alias(
            "squares"
        ),
    )
    solvers, folds = [], fold_totals.take(num_folds)
    for test_fold in folds:
        train_folds = [fold for fold in folds if fold is not test_fold]
        if (
            0
            < sum(fold.accidents for fold in train_folds)
            < sum(fold.rows for fold in train_folds)
        ):
            solvers += [
                _NewtonSolver(penalty, test_fold, train_folds) for penalty in penalties
            ]
    return solvers


def _compute_loss_and_derivatives(
    outcome_counts: DataFrame, solvers: Sequence[_NewtonSolver]
) -> dict[tuple[int, bool], Row]:
    """Return the summed log loss, gradient and Hessian, keyed by (solver index, is held out)."""
    trials = typed_literal(
        [
            {"test_fold": solver.test.fold, "weights": solver.weights.tolist()}
            for solver in solvers
        ],
        "array<struct<test_fold int, weights array<double>>>",
    )
    terms = [lit(1.0), *map(col, FEATURES)]
    logit = col("logit")
    probability = col("chance")
    label = col("accident")
    # This form of log(1 + exp(logit)) cannot overflow.
    loss = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - label * logit
    gradient_terms = [(probability - label) * term for term in terms]
    hessian_terms = [
        probability * (1 - probability) * first * second
        for first, second in pairs(terms)
    ]
    sums = (
        outcome_counts.select("*", posexplode(trials).alias("number", "trial"))
        .withColumn(
            "logit", sum(col("trial.weights")[i] * term for i, term in enumerate(terms))
        )
        .withColumn("chance", 1 / (1 + exp(-logit)))
        .groupBy("number", (col("fold") == col("trial.test_fold")).alias("held_out"))
        .agg(
            F.sum(col("weight") * loss).alias("loss"),
            _weighted_sum_array(gradient_terms).alias("gradient"),
            _weighted_sum_array(hessian_terms).alias("curvature"),
        )
    )
    return {(row.number, row.held_out): row for row in sums.take(2 * len(solvers))}
