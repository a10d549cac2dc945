"""Queries for travel-time ranks and the two-segment regression of speed on travel time."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import scores, speed
from roadflow.models.linear import coefficient_table
from roadflow.operators import ranking
from roadflow.operators.features import build_observation_features
from roadflow.queries import inputs
from roadflow.queries.inputs import HISTORY_SQL

_THRESHOLD_SQL = f"""
{HISTORY_SQL},
cut AS (
    SELECT min(travel_time) AS threshold
    FROM (SELECT travel_time, rank() OVER (ORDER BY travel_time) - 1 AS below,
                 count(*) OVER () AS n
          FROM history)
    WHERE below >= 1 AND 5 * below >= n - 1),
split AS (SELECT *, (SELECT threshold FROM cut) AS threshold FROM history)"""

_PREDICTED_SQL = f"""
{_THRESHOLD_SQL},
predicted AS (
    SELECT *, CASE WHEN travel_time > threshold THEN 'above' ELSE 'below' END AS segment,
           pow(travel_time, 0.25) AS r, 2 * pi() * interval_index / 96 AS a,
           pow(CASE WHEN segment = 'above'
                    THEN 4.6 + 0.05 * cluster_num - 1.25 * r - 0.001 * volume
                         + 0.01 * (cos(a) + sin(a) + CAST(weekday AS INTEGER))
                    ELSE 5.9 - 2.1 * r END, 4) AS predicted_velocity
    FROM split)"""


def travel_time_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's exact percent rank by travel time over the full history."""
    travel_times = inputs.load_history(spark, data_dir).select("obs_id", "travel_time")
    return ranking.with_percent_rank(travel_times, "travel_time")


TRAVEL_TIME_PERCENT_RANK_SQL = f"""
WITH {HISTORY_SQL}
SELECT obs_id, travel_time, percent_rank() OVER (ORDER BY travel_time) AS rank FROM history"""


def rank_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact travel-time threshold between the two segments and their row counts."""
    return ranking.rank_threshold(inputs.load_history(spark, data_dir), "travel_time")


RANK_THRESHOLD_SQL = f"""
WITH {_THRESHOLD_SQL}
SELECT threshold, count(*) FILTER (travel_time <= threshold) AS below_rows,
       count(*) FILTER (travel_time > threshold) AS above_rows
FROM split WHERE threshold IS NOT NULL GROUP BY ALL"""


def approx_rank_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the travel-time threshold for each road and for the whole network."""
    return ranking.approx_rank_thresholds(
        inputs.load_history(spark, data_dir), "travel_time"
    )


def fit_primary_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the speed model on all but the fastest 20% of vehicles and return its coefficients."""
    history = inputs.load_history(spark, data_dir)
    model = speed.fit_primary_model(history, speed.speed_threshold(history))
    return coefficient_table(spark, model)


def fit_secondary_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regression of speed on travel time for the fastest 20% of vehicles."""
    history = inputs.load_history(spark, data_dir)
    return speed.secondary_line(history, speed.speed_threshold(history))


FIT_SECONDARY_SPEED_MODEL_SQL = f"""
WITH {_THRESHOLD_SQL}
SELECT threshold, count(*) AS train_rows,
       regr_intercept(pow(velocity, 0.25), pow(travel_time, 0.25)) AS intercept,
       regr_slope(pow(velocity, 0.25), pow(travel_time, 0.25)) AS slope
FROM split WHERE travel_time <= threshold GROUP BY ALL"""


def fit_speed_models_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-segment regression of speed on travel time for each sensor."""
    return speed.fit_speed_curves_by_sensor(inputs.load_history(spark, data_dir))


FIT_SPEED_MODELS_BY_SENSOR_SQL = f"""
WITH {HISTORY_SQL},
cuts AS (
    SELECT sensor_id, min(travel_time) AS threshold
    FROM (SELECT sensor_id, travel_time, count(*) OVER (PARTITION BY sensor_id) AS n,
                 rank() OVER (PARTITION BY sensor_id ORDER BY travel_time) - 1 AS below
          FROM history)
    WHERE below >= 1 AND 5 * below >= n - 1 GROUP BY ALL)
SELECT sensor_id, CASE WHEN travel_time > threshold THEN 'above' ELSE 'below' END AS segment,
       threshold, count(*) AS train_rows,
       CASE WHEN max(travel_time) - min(travel_time) >= 0.001
            THEN regr_intercept(pow(velocity, 0.25), pow(travel_time, 0.25)) END AS intercept,
       CASE WHEN max(travel_time) - min(travel_time) >= 0.001
            THEN regr_slope(pow(velocity, 0.25), pow(travel_time, 0.25)) END AS slope
FROM history JOIN cuts USING (sensor_id) GROUP BY ALL"""


def _predict_with_preset_model(spark: SparkSession, data_dir: str) -> DataFrame:
    history = inputs.load_history(spark, data_dir)
    model = speed.preset_speed_model(speed.speed_threshold(history))
    return speed.predict_speed(build_observation_features(history), model)


def predict_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's speed from travel time using the preset model for its segment."""
    return _predict_with_preset_model(spark, data_dir).select(
        "obs_id", "segment", "predicted_velocity"
    )


PREDICT_SPEED_SQL = f"""
WITH {_PREDICTED_SQL}
SELECT obs_id, segment, predicted_velocity FROM predicted"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MSE, MAE and R-squared for the preset speed model, with speeds in mph."""
    return scores.regression_metrics(_predict_with_preset_model(spark, data_dir))


REGRESSION_METRICS_SQL = f"""
WITH {_PREDICTED_SQL}
SELECT sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae,
       1 - avg(e * e) / nullif(var_pop(velocity), 0) AS r2
FROM (SELECT velocity, predicted_velocity - velocity AS e FROM predicted)"""
