"""Queries for training, scoring and evaluating the accident risk model."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import risk, scores, validation
from roadflow.models.linear import coefficient_table
from roadflow.operators import forecasting
from roadflow.operators.features import is_test_row
from roadflow.plans import scoring
from roadflow.queries import inputs
from roadflow.queries.inputs import HISTORY_SQL, PRESET_LOGIT_SQL
from roadflow.runtime import new_scratch_path
from roadflow.sources.tables import read_table


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.score_accident_risk(
        inputs.load_history(spark, data_dir), risk.PRESET_RISK_MODEL
    )


_SCORED_SQL = f"""
{HISTORY_SQL},
scored AS (
    SELECT *, {PRESET_LOGIT_SQL} AS logit, 1 / (1 + exp(-logit)) AS accident_probability,
           CAST(logit > 1e-9 AS INTEGER) AS prediction
    FROM history),
labelled AS (SELECT * FROM scored WHERE accident IN (0, 1))"""


def fit_accident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk model on the full history and return its coefficients.

    The result is empty unless the history contains both classes.
    """
    model = risk.fit_accident_model(inputs.load_history(spark, data_dir))
    return coefficient_table(spark, model.logit if model.saw_both_outcomes else None)


def cross_validate_accident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk model's loss on held-out days for three regularization strengths."""
    return validation.cross_validate(inputs.load_history(spark, data_dir))


def accident_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the risk model and compare expected and observed accidents by speed on the test set.

    Forecasts sample accidents from the predicted probabilities, and precision and recall do not
    measure how well those are calibrated.
    """
    history = risk.filter_known_outcomes(inputs.load_history(spark, data_dir))
    is_test = is_test_row(inputs.OBSERVATION_KEY)
    model = risk.fit_accident_model(history.filter(~is_test))
    return scores.calibration_by_speed(
        risk.score_accident_risk(history.filter(is_test), model)
    )


def score_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vehicle's accident risk with the preset model."""
    return _score_history(spark, data_dir).select(
        "obs_id", "accident_probability", "prediction"
    )


SCORE_ACCIDENT_RISK_SQL = f"""
WITH {_SCORED_SQL}
SELECT obs_id, accident_probability, prediction FROM scored"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset model's precision, recall and F1.

    Metrics are reported per label so that performance on the minority class is visible.
    """
    return scores.classification_metrics(
        risk.filter_known_outcomes(_score_history(spark, data_dir))
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORED_SQL},
counts AS (
    SELECT label,
           (SELECT count(*) FROM labelled WHERE accident = label) AS support,
           (SELECT count(*) FROM labelled WHERE prediction = label) AS predicted,
           (SELECT count(*) FROM labelled WHERE accident = label AND prediction = label) AS correct
    FROM (VALUES (0), (1)) AS labels(label)),
ratios AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS "precision",
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
    FROM counts)
SELECT *, coalesce(sum(f1 * support) OVER () / nullif(sum(support) OVER (), 0), 0) AS weighted_f1
FROM ratios"""


def accident_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the preset model's ROC AUC, Brier score and expected accident count."""
    return scores.ranking_metrics(
        risk.filter_known_outcomes(_score_history(spark, data_dir))
    )


ACCIDENT_RISK_RANKING_SQL = f"""
WITH {_SCORED_SQL},
ranked AS (
    SELECT *, rank() OVER (ORDER BY round(logit, 7))
              + (count(*) OVER (PARTITION BY round(logit, 7)) - 1) / 2 AS midrank
    FROM labelled)
SELECT count(*) AS vehicles, count(*) FILTER (accident = 1) AS accidents,
       sum(accident_probability) AS expected_accidents,
       avg(pow(accident_probability - accident, 2)) AS brier,
       (sum(midrank) FILTER (accident = 1) - accidents * (accidents + 1) / 2)
           / nullif(accidents * (vehicles - accidents), 0) AS auc
FROM ranked"""


def draw_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible accident outcome per vehicle from the preset model's probability."""
    scored = _score_history(spark, data_dir).select(
        "obs_id", "sensor_id", "accident_probability"
    )
    return forecasting.draw_accidents(scored, inputs.OBSERVATION_KEY, inputs.SEED)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the regime and risk models, then reload them to score the raw passages."""
    models_path = new_scratch_path(spark, "models")
    scoring.fit_scoring_models(inputs.load_history(spark, data_dir), models_path)
    return scoring.score_passages(read_table(spark, data_dir, "passages"), models_path)
