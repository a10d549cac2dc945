"""Linear models over feature columns, and least-squares fitting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.functions.columns import create_literal_df


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one coefficient per feature column, and the number of training rows."""

    intercept: float
    coefficients: Mapping[str, float]
    train_rows: int = 0

    def value(self) -> Column:
        """Return the model as a column expression, so scoring stays within Spark codegen."""
        terms = (
            col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per model ``term``, or an empty DataFrame if ``model`` is None."""
    terms = {"intercept": model.intercept, **model.coefficients} if model else {}
    schema = {"term": "string", "coefficient": "double", "train_rows": "bigint"}
    return create_literal_df(
        spark, schema, [(*term, model.train_rows) for term in terms.items()]
    )


def has_variance(mean: float, stddev: float) -> bool:
    """Return whether a feature varies by more than the rounding error of its sum of squares."""
    return stddev > 1e-6 * max(1.0, abs(mean))


def fit_least_squares(gram_matrix: np.ndarray, features: Sequence[str]) -> LinearModel:
    """Fit least squares from the Gram matrix of the terms (1, *features, target).

    Constant features get a zero coefficient and collinear ones share their effect, so the model
    stays stable on rows unlike its training data, such as weekends after training on weekdays.
    """
    n_rows = gram_matrix[0, 0]
    means = gram_matrix[0, 1:] / n_rows
    covariance = gram_matrix[1:, 1:] / n_rows - np.outer(means, means)
    stddevs = np.sqrt(covariance.diagonal().clip(min=0))
    active = [i for i in range(len(features)) if has_variance(means[i], stddevs[i])]
    scale = stddevs[active]
    correlation = covariance[np.ix_(active, active)] / np.outer(scale, scale)
    weights = np.zeros(len(features))
    weights[active] = (
        np.linalg.lstsq(correlation, covariance[active, -1] / scale, 1e-10)[0] / scale
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())), int(n_rows))


def pairs(terms: Sequence) -> list[tuple]:
    """Pair each term with itself and every later term: the upper triangle of a symmetric matrix."""
    return list(combinations_with_replacement(terms, 2))


def symmetric_from_upper_triangle(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in the order of ``pairs``."""
    size = math.isqrt(2 * len(upper_triangle))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
