"""Score raw passages with previously trained and saved models."""

from pyspark.sql import DataFrame

from roadflow.functions.measures import travel_time
from roadflow.models.regimes import fit_regimes
from roadflow.models.risk import fit_accident_model, score_accident_risk
from roadflow.operators.intervals import filter_usable_passages
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import run_concurrently
from roadflow.sources.model_store import load_regime_model, load_risk_model, save_models


def fit_scoring_models(history: DataFrame, model_dir: str) -> None:
    """Fit the regime and risk models on all usable history and save them to ``model_dir``."""
    spark = history.sparkSession
    models = run_concurrently(
        spark, lambda: fit_regimes(history), lambda: fit_accident_model(history)
    )
    save_models(spark, model_dir, *models)


def score_passages(
    passages: DataFrame, model_dir: str, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Predict each usable passage's regime and accident risk with the models in ``model_dir``."""
    regime_model = load_regime_model(passages.sparkSession, model_dir)
    risk_model = load_risk_model(passages.sparkSession, model_dir)
    vehicles = filter_usable_passages(passages).withColumn(
        "travel_time", travel_time(stretch=stretch)
    )
    return score_accident_risk(regime_model.label(vehicles), risk_model).select(
        "passage_id",
        "datetime",
        "velocity",
        "travel_time",
        "cluster_num",
        "accident_probability",
    )
