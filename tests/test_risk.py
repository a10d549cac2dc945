"""Tests for the accident-risk model against an exact NumPy fit and MLlib's evaluators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from roadflow.models import risk
from roadflow.operators.features import is_test_row
from roadflow.queries import inputs
from roadflow.queries import risk as queries
from tests.builders import make_observation, make_input_df, write_tables
from tests.compare import collect_rows


def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
    angle = 2 * np.pi * (pdf.datetime.dt.hour * 4 + pdf.datetime.dt.minute // 15) / 96
    return np.column_stack(
        [np.ones(len(pdf)), pdf.velocity, np.cos(angle), np.sin(angle)]
    )


def log_loss(pdf: pd.DataFrame, weights: np.ndarray) -> float:
    logits = build_design_matrix(pdf) @ weights
    return float(np.mean(np.logaddexp(0, logits) - pdf.accident.to_numpy() * logits))


def fit_reference_model(pdf: pd.DataFrame, penalty: float) -> np.ndarray:
    features = build_design_matrix(pdf)
    weights = np.zeros(4)
    ridge = np.diag(penalty * features.var(axis=0, ddof=1))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - pdf.accident.to_numpy()) / len(pdf)
            + ridge @ weights
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features / len(pdf)
            + ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def load_labelled_history(spark, data_dir: str) -> pd.DataFrame:
    return (
        risk.filter_known_outcomes(inputs.load_history(spark, data_dir))
        .toArrow()
        .to_pandas()
    )


def test_duplicate_rows_are_weighted_by_count(spark):
    distinct_rows = [
        make_observation(n, f"{n % 24:02}:00", 20.0 + n, accident=int(n > 30))
        for n in range(40)
    ]
    observations_df = make_input_df(
        spark, "observations", distinct_rows + [make_observation(99)] * 200
    )
    model = risk.fit_accident_model(
        observations_df, penalty=0.1, max_iterations=50
    ).logit
    expected = fit_reference_model(observations_df.toArrow().to_pandas(), 0.1)
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        expected, rel=1e-4
    )


def test_constant_features_have_zero_coefficients(spark):
    rows = [
        make_observation(n, velocity=40.0 + n, accident=int(n % 4 == 3))
        for n in range(20)
    ]
    coefficients = risk.fit_accident_model(
        make_input_df(spark, "observations", rows)
    ).logit.coefficients
    assert (
        coefficients["velocity"] > 0
        and coefficients["interval_cos"] == coefficients["interval_sin"] == 0
    )

    constant_features_df = make_input_df(spark, "observations", rows).withColumn(
        "velocity", lit(50.0)
    )
    model = risk.fit_accident_model(constant_features_df).logit
    assert model.intercept == pytest.approx(np.log(1 / 3)) and not any(
        model.coefficients.values()
    )


def test_history_without_accidents_yields_no_model_terms_and_zero_probability(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, observations=[make_observation(1), make_observation(2, velocity=80.0)]
    )
    assert queries.fit_accident_model(spark, data_dir).isEmpty()
    history_df = inputs.load_history(spark, data_dir)
    scored_df = risk.score_accident_risk(
        history_df, risk.fit_accident_model(history_df)
    )
    assert set(collect_rows(scored_df.select("accident_probability"))) == {(0.0,)}


def test_cross_validation_skips_fold_containing_all_accidents(spark, tmp_path):
    days = [f"2024-06-0{day} 08:00" for day in (1, 1, 2, 3)]
    rows = [
        make_observation(n, day, 50.0 + n, accident=int(n == 1))
        for n, day in enumerate(days)
    ]
    cv_results_df = queries.cross_validate_accident_model(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert sorted(row.fold for row in cv_results_df.collect()) == [2, 2, 2, 3, 3, 3]


def test_fitted_model_is_calibrated_on_held_out_rows(spark, small_dir):
    bands = (
        queries.accident_risk_calibration(spark, small_dir)
        .toPandas()
        .sort_values("band")
    )
    test_df = risk.filter_known_outcomes(inputs.load_history(spark, small_dir)).where(
        is_test_row(["obs_id"])
    )
    assert bands.vehicles.sum() == test_df.count()
    assert bands.accidents.sum() == test_df.where("accident = 1").count()
    assert (bands.expected_accidents / bands.vehicles).is_monotonic_increasing
    assert bands.z_score.abs().max() < 4
