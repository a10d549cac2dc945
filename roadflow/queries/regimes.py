"""Queries that cluster traffic into regimes and profile them."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import regimes
from roadflow.operators import profiles, summaries
from roadflow.queries import inputs
from roadflow.queries.inputs import (
    FORECAST_SQL,
    HISTORY_SQL,
    SPEEDERS_SQL,
    STATISTICS_SQL,
    slot_sql,
)
from roadflow.sources.tables import read_table

_FORECAST_VEHICLE_KEYS = ["sensor_id", "scenario", "id", "datetime"]


def cluster_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all vehicles into congested, normal and fast traffic."""
    history = inputs.load_history(spark, data_dir).select(
        "obs_id", "velocity", "travel_time"
    )
    return regimes.fit_regimes(history).label(history)


def cluster_regimes_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three regimes separately for each sensor."""
    return regimes.fit_regimes_by_sensor(inputs.load_history(spark, data_dir))


def choose_regime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for two to six clusters to validate the choice of three."""
    return regimes.choose_regime_count(inputs.load_history(spark, data_dir))


def regime_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the regimes defined by the fixed speed thresholds."""
    return regimes.silhouette(inputs.load_history(spark, data_dir))


REGIME_SILHOUETTE_SQL = f"""
WITH {HISTORY_SQL},
clusters AS (
    SELECT cluster_num, count(*) AS n, avg(velocity) AS v, avg(travel_time) AS t,
           var_pop(velocity) + var_pop(travel_time) AS spread
    FROM history GROUP BY ALL),
distances AS (
    SELECT cluster_num, n,
           (pow(velocity - v, 2) + pow(travel_time - t, 2) + spread) * n / (n - 1) AS a,
           (SELECT min(pow(h.velocity - o.v, 2) + pow(h.travel_time - o.t, 2) + o.spread)
            FROM clusters o WHERE o.cluster_num <> h.cluster_num) AS b
    FROM history h JOIN clusters USING (cluster_num)),
scores AS (
    SELECT cluster_num, CASE WHEN b IS NULL THEN NULL WHEN n = 1 OR a = b THEN 0
                             ELSE (b - a) / greatest(a, b) END AS score
    FROM distances)
SELECT cluster_num, count(*) AS count, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster_num"""


def order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber each sensor's forecast regimes by mean speed so that 0 is the slowest."""
    renumbered = summaries.order_clusters(inputs.load_forecast(spark, data_dir))
    return renumbered.select(*_FORECAST_VEHICLE_KEYS, "old_cluster_num", "cluster_num")


ORDER_CLUSTERS_SQL = f"""
WITH {FORECAST_SQL},
numbers AS (
    SELECT sensor_id, cluster_num, CAST(row_number() OVER (
               PARTITION BY sensor_id ORDER BY round(avg(velocity), 6), cluster_num
           ) - 1 AS INTEGER) AS number
    FROM forecast WHERE cluster_num IS NOT NULL GROUP BY sensor_id, cluster_num)
SELECT sensor_id, scenario, id, datetime, cluster_num AS old_cluster_num, number AS cluster_num
FROM forecast LEFT JOIN numbers USING (sensor_id, cluster_num)"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vehicle count, speeders, speed and travel time per sensor and regime."""
    return summaries.cluster_summary(inputs.load_history(spark, data_dir))


CLUSTER_SUMMARY_SQL = f"""
WITH {HISTORY_SQL}
SELECT sensor_id, cluster_num, count(*) AS count, {SPEEDERS_SQL} AS speeders_count, {STATISTICS_SQL}
FROM history GROUP BY ALL"""


def cluster_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per regime and time-of-day slot across all sensors."""
    return summaries.cluster_frequencies(inputs.load_history(spark, data_dir), by=[])


CLUSTER_FREQUENCIES_SQL = f"""
WITH {HISTORY_SQL}
SELECT cluster_num, interval_index, count(*) AS frequency FROM history GROUP BY ALL"""


def cluster_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regime's frequency, share and travel time per sensor and time-of-day slot."""
    return profiles.cluster_slot_profile(inputs.load_history(spark, data_dir))


CLUSTER_SLOT_PROFILE_SQL = f"""
WITH {HISTORY_SQL}
SELECT sensor_id, interval_index, cluster_num, count(*) AS frequency,
       CAST(sum(count(*)) OVER (PARTITION BY sensor_id, interval_index) AS BIGINT) AS sum_counts,
       frequency / sum_counts AS cluster_percentages,
       avg(travel_time) AS mean_cluster_time, stddev_samp(travel_time) AS stddev_cluster_time
FROM history GROUP BY sensor_id, interval_index, cluster_num"""


def log_time_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of log travel time in congestion, per sensor.

    These moments determine the tail of the forecast's travel time distribution.
    """
    return profiles.log_time_moments(inputs.load_history(spark, data_dir))


LOG_TIME_MOMENTS_SQL = f"""
WITH {HISTORY_SQL}
SELECT sensor_id, count(*) FILTER (cluster_num = 0) AS count,
       avg(ln(travel_time)) FILTER (cluster_num = 0) AS mean_log_time,
       stddev_samp(ln(travel_time)) FILTER (cluster_num = 0) AS stddev_log_time
FROM history GROUP BY ALL"""


def attach_slot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join stored forecast rows to the historical profiles by sensor, slot and regime."""
    forecast = read_table(spark, data_dir, "forecast_rows")
    vehicles = forecast.select(*_FORECAST_VEHICLE_KEYS, "cluster_num")
    return profiles.attach_slot_profiles(vehicles, inputs.load_history(spark, data_dir))


ATTACH_SLOT_PROFILES_SQL = f"""
WITH {HISTORY_SQL},
slots AS (
    SELECT sensor_id, interval_index, count(*) AS slot_rows, avg(volume) AS mean_volume
    FROM history GROUP BY ALL),
regimes AS (
    SELECT sensor_id, interval_index, cluster_num, count(*) AS regime_rows,
           avg(travel_time) AS mean_cluster_time
    FROM history GROUP BY ALL)
SELECT sensor_id, scenario, id, datetime, cluster_num, mean_volume,
       regime_rows / slot_rows AS cluster_share, mean_cluster_time
FROM (SELECT *, {slot_sql("datetime")} AS interval_index FROM forecast_rows)
LEFT JOIN slots USING (sensor_id, interval_index)
LEFT JOIN regimes USING (sensor_id, interval_index, cluster_num)"""
