"""Queries that publish, summarize and compare forecasts and past studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.operators import bootstrap, comparison, summaries
from roadflow.operators.features import interval_volume
from roadflow.operators.policies import CONTROL_SCENARIO, HISTORY_SCENARIO
from roadflow.operators.result_records import parse_result_records
from roadflow.operators.summaries import SCENARIO_KEYS
from roadflow.plans import delivery, evaluate, modelling, reruns
from roadflow.queries import inputs
from roadflow.queries.inputs import (
    ACCIDENTS_SQL,
    FORECAST_SQL,
    HISTORY_SQL,
    RESULTS_SQL,
    SPEEDERS_SQL,
    STATISTICS_SQL,
)
from roadflow.runtime import new_scratch_path
from roadflow.sources.forecast_csv import gather_by_folder, write_forecasts
from roadflow.sources.result_sets import read_results
from roadflow.sources.tables import read_table


def summarize_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored forecast as CSV, write its result sets and return the regime summary."""
    output_dir = new_scratch_path(spark, "scenarios")
    vehicles = gather_by_folder(inputs.load_forecast(spark, data_dir))
    write_forecasts(vehicles, modelling.forecast_folder(output_dir))
    modelling.summarize_forecasts(spark, output_dir)
    summary = read_results(
        spark, modelling.forecast_results(output_dir), "cluster_summary"
    )
    return summary.drop("study_id")


SUMMARIZE_SCENARIOS_SQL = f"""
WITH {FORECAST_SQL}
SELECT sensor_id, scenario, cluster_num, count(*) AS count, {SPEEDERS_SQL} AS speeders_count,
       {STATISTICS_SQL}
FROM forecast GROUP BY ALL"""


def overwrite_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored forecast, overwrite the rerun days and return the final table."""
    store_path = new_scratch_path(spark, "published")
    reruns.publish_run(read_table(spark, data_dir, "forecast_rows"), 1, store_path)
    reruns.publish_reruns(read_table(spark, data_dir, "forecast_reruns"), store_path)
    return reruns.read_published_forecast(spark, store_path)


OVERWRITE_FORECAST_DAYS_SQL = """
SELECT sensor_id, scenario, CAST(datetime AS DATE) AS day, run_no, id, datetime, cluster_num,
       velocity, travel_time, accident
FROM (SELECT *, 1 AS run_no FROM forecast_rows UNION ALL BY NAME SELECT * FROM forecast_reruns)
WHERE datetime IS NOT NULL
QUALIFY run_no = max(run_no) OVER (PARTITION BY sensor_id, scenario, day)"""


def publish_forecast_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecast sorted by vehicle and return each row's position and volume profile."""
    output_dir = new_scratch_path(spark, "delivery")
    delivery.publish_delivery(inputs.load_forecast(spark, data_dir), output_dir)
    return delivery.read_delivery(spark, output_dir).select(
        *SCENARIO_KEYS,
        "day",
        "position",
        "id",
        "datetime",
        "mean_volume",
        "time_vector",
    )


PUBLISH_FORECAST_DELIVERY_SQL = f"""
WITH {FORECAST_SQL}
SELECT sensor_id, scenario, day,
       row_number() OVER (PARTITION BY sensor_id, scenario, day ORDER BY id, datetime) AS position,
       id, datetime,
       avg(volume) OVER (PARTITION BY sensor_id, scenario, interval_index) AS mean_volume,
       [round(cos(angle), 9), round(sin(angle), 9)] AS time_vector
FROM (SELECT *, CAST(datetime AS DATE) AS day, 2 * pi() * interval_index / 96 AS angle,
             count(*) OVER (PARTITION BY sensor_id, scenario, datetime) AS volume
      FROM forecast)"""


def scenario_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's scenario KPIs with the control and rank scenarios by travel time."""
    return comparison.scenario_kpis(inputs.load_forecast(spark, data_dir))


SCENARIO_KPIS_SQL = f"""
WITH {FORECAST_SQL},
kpis AS (
    SELECT sensor_id, scenario, count(*) AS vehicles, {ACCIDENTS_SQL} AS accidents,
           {ACCIDENTS_SQL} / (count(*) * 5 / 1000000) AS accident_rate,
           100 * {SPEEDERS_SQL} / count(*) AS percent_speeders, avg(travel_time) AS average_time
    FROM forecast GROUP BY ALL)
SELECT k.*, k.average_time / control.average_time AS time_ratio,
       CAST(rank() OVER (PARTITION BY k.sensor_id ORDER BY round(k.average_time, 6)) AS INTEGER)
           AS time_rank
FROM kpis k
LEFT JOIN kpis control ON control.sensor_id = k.sensor_id AND control.scenario = 'no_solution'"""


def scenario_kpi_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the sampling error of each scenario's KPIs to separate real effects from noise."""
    return bootstrap.bootstrap_kpis(inputs.load_forecast(spark, data_dir), inputs.SEED)


def scenario_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each regime's frequency, speed and travel time by sensor, scenario and slot."""
    forecast = inputs.load_forecast(spark, data_dir)
    return summaries.time_of_day_summary(forecast, "cluster_num", SCENARIO_KEYS)


SCENARIO_TIME_DISTRIBUTION_SQL = f"""
WITH {FORECAST_SQL}
SELECT sensor_id, scenario, interval_index, cluster_num, count(*) AS count, {STATISTICS_SQL}
FROM forecast GROUP BY ALL"""


def scenario_volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast interval volume by sensor, scenario and time-of-day slot."""
    volumes = interval_volume(inputs.load_forecast(spark, data_dir), SCENARIO_KEYS)
    return summaries.build_volume_dataset(volumes).drop("time_vector")


SCENARIO_VOLUME_DISTRIBUTION_SQL = f"""
WITH {FORECAST_SQL}
SELECT sensor_id, scenario, interval_index, count(*) AS count, avg(volume) AS mean_volume,
       stddev_samp(volume) AS stddev_volume
FROM (SELECT *, count(*) OVER (PARTITION BY sensor_id, scenario, datetime) AS volume FROM forecast)
GROUP BY ALL"""


def control_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's control forecast with its historical travel times and speeding."""
    control = inputs.load_forecast(spark, data_dir).filter(
        col("scenario") == CONTROL_SCENARIO
    )
    return comparison.control_versus_history(
        inputs.load_history(spark, data_dir), control
    )


CONTROL_VERSUS_HISTORY_SQL = f"""
WITH {HISTORY_SQL}, {FORECAST_SQL},
sides AS (
    SELECT sensor_id, travel_time, velocity, true AS seen FROM history
    UNION ALL
    SELECT sensor_id, travel_time, velocity, false FROM forecast WHERE scenario = 'no_solution'),
gaps AS (
    SELECT *, sum(past) OVER so_far / nullif(sum(past) OVER road, 0)
              - sum(1 - past) OVER so_far / nullif(sum(1 - past) OVER road, 0) AS gap
    FROM (SELECT *, CAST(seen AS INTEGER) AS past FROM sides)
    WINDOW road AS (PARTITION BY sensor_id), so_far AS (road ORDER BY travel_time))
SELECT sensor_id,
       count(*) FILTER (seen) AS history_vehicles, count(*) FILTER (NOT seen) AS control_vehicles,
       avg(travel_time) FILTER (seen) AS history_mean_time,
       avg(travel_time) FILTER (NOT seen) AS control_mean_time,
       100 * avg(CAST(velocity >= 70 AS INTEGER)) FILTER (seen) AS history_speeding_pct,
       100 * avg(CAST(velocity >= 70 AS INTEGER)) FILTER (NOT seen) AS control_speeding_pct,
       max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL"""


def evaluate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history and policies of each past study on accidents, speeding and travel time."""
    lines = read_table(spark, data_dir, "result_lines")
    return evaluate.evaluate_studies(lines, new_scratch_path(spark, "evaluation"))


EVALUATE_SCENARIOS_SQL = f"""
WITH {RESULTS_SQL},
totals AS (
    SELECT study_id, scenario, CAST(coalesce(sum(n), 0) AS BIGINT) AS vehicles,
           CAST(coalesce(sum(fast), 0) AS BIGINT) AS speeders,
           sum(n * minutes) / nullif(sum(n) FILTER (minutes IS NOT NULL), 0) AS average_time
    FROM (SELECT *, CAST(record ->> 'count' AS BIGINT) AS n,
                 CAST(record ->> 'speeders_count' AS BIGINT) AS fast,
                 CAST(record ->> 'mean_time' AS DOUBLE) AS minutes
          FROM results WHERE dataset = 'cluster_summary')
    GROUP BY ALL),
crashes AS (
    SELECT study_id, scenario, count(*) AS found FROM results
    WHERE dataset = 'accidents_details' GROUP BY ALL)
SELECT study_id, scenario, vehicles, speeders, coalesce(found, 0) AS accidents,
       accidents / (nullif(vehicles, 0) * 5 / 1000000) AS accident_rate,
       100 * speeders / nullif(vehicles, 0) AS percent_speeders, average_time
FROM totals LEFT JOIN crashes USING (study_id, scenario)"""


def read_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model scores of all past studies, ranked within each model and metric."""
    lines = read_table(spark, data_dir, "result_lines")
    records = parse_result_records(lines, "model_evaluation_metrics")
    metrics = records.filter(
        (col("scenario") == HISTORY_SCENARIO) & col("model").isNotNull()
    )
    return comparison.rank_scores(comparison.flatten_scores(metrics.drop("scenario")))


READ_MODEL_METRICS_SQL = f"""
WITH {RESULTS_SQL},
scores AS (
    SELECT study_id, record ->> 'model' AS model,
           unnest(map_entries(CAST(record -> 'scores' AS MAP(VARCHAR, DOUBLE)))) AS entry
    FROM results WHERE dataset = 'model_evaluation_metrics' AND scenario = 'original')
SELECT study_id, model, entry.key AS metric, entry.value AS score,
       rank() OVER (
           PARTITION BY model, entry.key
           ORDER BY CASE WHEN entry.key IN ('rmse', 'mse', 'mae') THEN 1 ELSE -1 END * entry.value
       ) AS score_rank
FROM scores WHERE model IS NOT NULL"""


def reconcile_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each past result set's slot frequencies sum to its regime summary counts."""
    lines = read_table(spark, data_dir, "result_lines")
    return comparison.reconcile_result_sets(
        parse_result_records(lines, "cluster_summary"),
        parse_result_records(lines, "cluster_frequencies"),
        by=["study_id", "scenario"],
    )


RECONCILE_RESULT_SETS_SQL = f"""
WITH {RESULTS_SQL}
SELECT *, summary_records = 1 AND summary_count = frequency_total AS is_consistent
FROM (
    SELECT study_id, scenario, CAST(record ->> 'cluster_num' AS INTEGER) AS cluster_num,
           count(*) FILTER (dataset = 'cluster_summary') AS summary_records,
           CAST(coalesce(sum(CASE WHEN dataset = 'cluster_summary'
                                  THEN CAST(record ->> 'count' AS BIGINT) END), 0) AS BIGINT)
               AS summary_count,
           CAST(coalesce(sum(CASE WHEN dataset = 'cluster_frequencies'
                                  THEN CAST(record ->> 'frequency' AS BIGINT) END), 0) AS BIGINT)
               AS frequency_total
    FROM results WHERE dataset IN ('cluster_summary', 'cluster_frequencies') GROUP BY ALL)"""


def compare_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past scenario's regime centroids (+/- one standard deviation) with history."""
    summary = parse_result_records(
        read_table(spark, data_dir, "result_lines"), "cluster_summary"
    )
    return comparison.compare_clusters(summary, by=["study_id"])


COMPARE_CLUSTERS_SQL = f"""
WITH {RESULTS_SQL},
summary AS (SELECT * FROM results WHERE dataset = 'cluster_summary'),
stacked AS (
    SELECT study_id, scenario, 'forecast' AS series, record
    FROM summary WHERE scenario <> 'original'
    UNION ALL
    SELECT study_id, policy, 'original', record
    FROM summary
    JOIN (SELECT DISTINCT study_id, scenario AS policy FROM summary) USING (study_id)
    WHERE scenario = 'original' AND policy <> 'original')
SELECT study_id, scenario, series, CAST(record ->> 'cluster_num' AS INTEGER) AS cluster_num,
       CAST(record ->> 'mean_vel' AS DOUBLE) AS mean_vel,
       CAST(record ->> 'mean_time' AS DOUBLE) AS mean_time,
       mean_vel - CAST(record ->> 'stddev_vel' AS DOUBLE) AS vel_lo,
       mean_vel + CAST(record ->> 'stddev_vel' AS DOUBLE) AS vel_hi,
       mean_time - CAST(record ->> 'stddev_time' AS DOUBLE) AS time_lo,
       mean_time + CAST(record ->> 'stddev_time' AS DOUBLE) AS time_hi
FROM stacked"""
