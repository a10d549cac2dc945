"""Exploratory queries on historical volume, speeding, accidents and congestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.functions.measures import is_valid_measurement
from roadflow.operators import exploration, intervals, summaries
from roadflow.operators.catalog import list_interval_tables
from roadflow.operators.features import interval_volume
from roadflow.operators.policies import HISTORY_SCENARIO
from roadflow.operators.readings import get_latest_versions
from roadflow.plans import explore, history
from roadflow.queries import inputs
from roadflow.queries.inputs import (
    ACCIDENTS_SQL,
    CSV_LINES_SQL,
    FEED_SQL,
    FORECAST_SQL,
    HISTORY_SQL,
    LISTED_SQL,
    VALID_SPEED_SQL,
    SPEEDERS_SQL,
    STATISTICS_SQL,
    USABLE_SQL,
    VEHICLES_SQL,
    slot_sql,
)
from roadflow.runtime import new_scratch_path
from roadflow.sources.result_sets import read_results
from roadflow.sources.tables import read_table


def explore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return per-sensor accident, speed and travel time KPIs."""
    passages = read_table(spark, data_dir, "passages")
    catalog = read_table(spark, data_dir, "interval_catalog")
    return explore.explore_history(
        passages, catalog, new_scratch_path(spark, "exploration")
    )


EXPLORE_HISTORY_SQL = f"""
WITH {LISTED_SQL}, {VEHICLES_SQL}
SELECT sensor_id, count(DISTINCT datetime) AS intervals, count(velocity) AS vehicles,
       count(DISTINCT datetime) FILTER (accident = 1) AS accident_intervals,
       accident_intervals / (nullif(count(velocity), 0) * 5 / 1000000) AS accident_rate,
       100 * {SPEEDERS_SQL} / nullif(count(velocity), 0) AS speeding_pct,
       60 / avg(velocity) * 5 AS avg_time
FROM listed LEFT JOIN vehicles USING (sensor_id, datetime)
WHERE datetime IS NOT NULL GROUP BY sensor_id"""


def interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, speeders, accidents and mean speed per catalog interval, even if empty."""
    tables = list_interval_tables(read_table(spark, data_dir, "interval_catalog"))
    stats = intervals.listed_interval_stats(
        read_table(spark, data_dir, "passages"), tables
    )
    return stats.select(
        *intervals.INTERVAL_KEYS, *intervals.COUNT_COLUMNS, "avg_velocity"
    )


INTERVAL_STATS_SQL = f"""
WITH {LISTED_SQL}, {VEHICLES_SQL}
SELECT sensor_id, datetime, count(velocity) AS volume, {SPEEDERS_SQL} AS speeders,
       {ACCIDENTS_SQL} AS accidents, avg(velocity) AS avg_velocity
FROM listed LEFT JOIN vehicles USING (sensor_id, datetime)
WHERE datetime IS NOT NULL GROUP BY ALL"""


def fill_empty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest feed readings into 96 gap-filled intervals per sensor and day."""
    latest_readings = get_latest_versions(read_table(spark, data_dir, "sensor_feed"))
    return intervals.fill_empty_intervals(
        latest_readings.filter(
            col("passed_at").isNotNull() & is_valid_measurement("velocity")
        )
    )


FILL_EMPTY_INTERVALS_SQL = f"""
WITH {FEED_SQL},
kept AS (SELECT * FROM latest WHERE passed_at IS NOT NULL AND {VALID_SPEED_SQL}),
grid AS (
    SELECT sensor_id, day + to_minutes(15 * unnest(range(96))) AS datetime
    FROM (SELECT DISTINCT sensor_id, day FROM kept))
SELECT sensor_id, datetime, count(velocity) AS volume, avg(velocity) AS avg_velocity
FROM grid LEFT JOIN kept USING (sensor_id, datetime) GROUP BY ALL"""


def speeding_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speeding rate per sensor and time-of-day slot."""
    return exploration.speeding_by_slot(inputs.load_interval_stats(spark, data_dir))


SPEEDING_BY_SLOT_SQL = f"""
WITH {VEHICLES_SQL}
SELECT sensor_id, interval_index, count(*) AS vehicles, {SPEEDERS_SQL} AS speeders,
       100 * {SPEEDERS_SQL} / count(*) AS speeding_pct
FROM vehicles GROUP BY ALL"""


def accident_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that have at least one accident, with their traffic volume."""
    return exploration.accident_intervals(inputs.load_interval_stats(spark, data_dir))


ACCIDENT_INTERVALS_SQL = f"""
WITH {VEHICLES_SQL}
SELECT sensor_id, datetime, {ACCIDENTS_SQL} AS accidents, count(*) AS volume
FROM vehicles GROUP BY ALL HAVING accidents > 0"""


def accident_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accident intervals by hour of day across all sensors."""
    return exploration.accident_hour_histogram(
        inputs.load_interval_stats(spark, data_dir)
    )


ACCIDENT_HOUR_HISTOGRAM_SQL = f"""
WITH {VEHICLES_SQL},
crashes AS (SELECT DISTINCT sensor_id, datetime FROM vehicles WHERE accident = 1)
SELECT CAST(h AS INTEGER) AS hour, count(datetime) AS accidents
FROM range(24) AS hours(h) LEFT JOIN crashes ON hour(datetime) = h GROUP BY ALL"""


def daily_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic KPIs per sensor and day, with sensor, day and grand totals."""
    return exploration.daily_kpi_rollup(inputs.load_interval_stats(spark, data_dir))


DAILY_KPI_ROLLUP_SQL = f"""
WITH {VEHICLES_SQL}
SELECT ['sensor_day', 'sensor', 'day', 'all'][grouping(sensor_id, day) + 1] AS level,
       sensor_id, day, count(*) AS vehicles, {ACCIDENTS_SQL} AS accident_rows,
       count(DISTINCT (sensor_id, datetime)) FILTER (accident = 1) AS accident_intervals,
       accident_intervals / (count(*) * 5 / 1000000) AS accident_rate,
       100 * {SPEEDERS_SQL} / count(*) AS speeding_pct,
       60 / avg(velocity) * 5 AS time_at_mean_speed, avg(travel_time) AS mean_travel_time
FROM vehicles GROUP BY CUBE (sensor_id, day) HAVING count(*) > 0"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive congested intervals into episodes."""
    return exploration.congestion_episodes(inputs.load_interval_stats(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""
WITH {VEHICLES_SQL},
congested AS (
    SELECT sensor_id, datetime, count(*) AS n, sum(velocity) AS speeds FROM vehicles GROUP BY ALL
    HAVING n > 750 OR 2 * count(*) FILTER (velocity < 32.45435) > n),
marked AS (
    SELECT *, lag(datetime) OVER (PARTITION BY sensor_id ORDER BY datetime)
              IS DISTINCT FROM datetime - INTERVAL 15 MINUTES AS opens
    FROM congested),
episodes AS (
    SELECT *, max(datetime) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY datetime)
              AS started_at
    FROM marked)
SELECT sensor_id, started_at, max(datetime) + INTERVAL 15 MINUTES AS ended_at,
       count(*) AS intervals, CAST(sum(n) AS BIGINT) AS vehicles,
       sum(speeds) / sum(n) AS mean_velocity
FROM episodes GROUP BY ALL"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per sensor and hour, for assessing speed limits."""
    return exploration.speed_percentiles(inputs.vehicles(spark, data_dir))


def summarize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily CSV files as JSON results and return the time-of-day distribution."""
    output_dir = new_scratch_path(spark, "history")
    history.summarize_history(spark, inputs.daily_files(spark, data_dir), output_dir)
    distribution = read_results(
        spark, history.history_results(output_dir), "time_distribution"
    )
    return distribution.drop("study_id", "scenario", "cluster_num")


SUMMARIZE_HISTORY_SQL = f"""
WITH {CSV_LINES_SQL}
SELECT sensor_id, {slot_sql("datetime")} AS interval_index, vehicle_encoding, count(*) AS count,
       {STATISTICS_SQL}
FROM lines WHERE {USABLE_SQL} GROUP BY ALL"""


def accident_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical accidents (with vehicle encoding) and forecast accidents (with regime)."""
    keys = ["scenario", "sensor_id"]
    observed = inputs.load_history(spark, data_dir).withColumn(
        "scenario", lit(HISTORY_SCENARIO)
    )
    return summaries.accident_details(observed, "vehicle_encoding", keys).unionByName(
        summaries.accident_details(
            inputs.load_forecast(spark, data_dir), "cluster_num", keys
        ),
        allowMissingColumns=True,
    )


ACCIDENT_DETAILS_SQL = f"""
WITH {HISTORY_SQL}, {FORECAST_SQL}
SELECT 'original' AS scenario, sensor_id, datetime, velocity, vehicle_encoding, NULL AS cluster_num
FROM history WHERE accident = 1
UNION ALL
SELECT scenario, sensor_id, datetime, velocity, NULL, cluster_num
FROM forecast WHERE accident = 1"""


def volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interval volume per sensor and slot, both vehicle-weighted and unweighted."""
    return summaries.volume_distribution(
        interval_volume(inputs.load_history(spark, data_dir))
    )


VOLUME_DISTRIBUTION_SQL = f"""
WITH {HISTORY_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, datetime) = 1 AS once FROM history)
SELECT sensor_id, interval_index, count(*) AS count, count(*) FILTER (once) AS intervals,
       avg(volume) AS mean_volume, stddev_samp(volume) AS stddev_volume,
       avg(volume) FILTER (once) AS interval_mean,
       stddev_samp(volume) FILTER (once) AS interval_stddev
FROM numbered GROUP BY ALL"""
