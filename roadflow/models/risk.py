"""Accident risk model: logistic regression on speed and time of day."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, stddev_pop, struct

from roadflow.models.linear import LinearModel, has_variance
from roadflow.operators.features import with_time_features
from roadflow.runtime import cached

FEATURES = ("velocity", "interval_cos", "interval_sin")
L2_PENALTY = 0.01
MAX_ITERATIONS = 10

# Log-odds decision threshold. Slightly above zero so a probability of 0.5 predicts no accident.
LOGIT_THRESHOLD = 1e-9


@dataclass(frozen=True)
class RiskModel:
    """The log-odds of an accident as a linear function of ``FEATURES``."""

    logit: LinearModel

    @property
    def saw_both_outcomes(self) -> bool:
        """False if the training data had only one class, which is then always predicted."""
        return math.isfinite(self.logit.intercept)

    def probability(self) -> Column:
        """Return the predicted accident probability."""
        return 1 / (1 + exp(-self.logit.value()))

    def prediction(self) -> Column:
        """Return 1 if the accident probability exceeds 0.5, else 0."""
        return (self.logit.value() > LOGIT_THRESHOLD).cast("int")


# Fixed coefficients for scoring without training.
PRESET_RISK_MODEL = RiskModel(
    LinearModel(-4.0, {"velocity": 0.05, "interval_cos": 0.1, "interval_sin": -0.1})
)


def filter_known_outcomes(vehicles: DataFrame) -> DataFrame:
    """Keep the vehicles whose accident code is a valid label (0 or 1)."""
    return vehicles.filter(col("accident").isin(0, 1))


def score_accident_risk(vehicles: DataFrame, model: RiskModel) -> DataFrame:
    """Add each vehicle's ``logit``, ``accident_probability`` and ``prediction``."""
    return with_time_features(vehicles).withColumns(
        {
            "logit": model.logit.value(),
            "accident_probability": model.probability(),
            "prediction": model.prediction(),
        }
    )


def fit_accident_model(
    vehicles: DataFrame,
    penalty: float = L2_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
    weight: Column | int = 1,
) -> RiskModel:
    """Fit logistic regression with an L2 penalty on standardized coefficients.

    Each row represents ``weight`` vehicles.
    """
    with cached(aggregate_outcomes(vehicles, weight=weight)) as outcome_counts:
        return _fit_weighted_model(outcome_counts, penalty, max_iterations)


def aggregate_outcomes(
    vehicles: DataFrame, group_cols: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Collapse identical training rows into one with a ``weight``, so iterations scan less data."""
    return (
        with_time_features(filter_known_outcomes(vehicles))
        .groupBy(*group_cols, *FEATURES, "accident")
        .agg(F.sum(lit(weight)).alias("weight"))
    )


def _fit_weighted_model(
    outcome_counts: DataFrame, penalty: float, max_iterations: int
) -> RiskModel:
    weight = col("weight")
    summary = outcome_counts.agg(
        F.sum(weight).alias("rows"),
        F.sum(weight * col("accident")).alias("accidents"),
        F.sum(F.pow(weight, 2)).alias("squared_weights"),
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES],
    ).first()
    n_rows = summary.rows or 0
    n_accidents = summary.accidents or 0
    coefficients = dict.fromkeys(FEATURES, 0.0)
    if n_accidents in (0, n_rows):
        return RiskModel(
            LinearModel(math.inf if n_accidents else -math.inf, coefficients, n_rows)
        )
    active_features = [name for name in FEATURES if has_variance(*summary[name])]
    if not active_features:
        return RiskModel(
            LinearModel(
                math.log(n_accidents / (n_rows - n_accidents)), coefficients, n_rows
            )
        )

    # MLlib standardizes using reliability weights rather than frequency weights. That scales every
    # feature's variance by the same factor, so rescale the penalty to compensate.
    correction = (n_rows - summary.squared_weights / n_rows) / (n_rows - 1)
    lr_model = LogisticRegression(
        labelCol="accident",
        weightCol="weight",
        regParam=penalty * correction,
        maxIter=max_iterations,
        tol=1e-12,
    ).fit(
        VectorAssembler(inputCols=active_features, outputCol="features").transform(
            outcome_counts
        )
    )
    coefficients.update(zip(active_features, lr_model.coefficients.toArray().tolist()))
    return RiskModel(LinearModel(lr_model.intercept, coefficients, n_rows))
