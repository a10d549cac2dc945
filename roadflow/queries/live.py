"""Queries that replay archived tables through the streaming jobs, with a restart halfway."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.profiles import volume_profile
from roadflow.queries import inputs
from roadflow.queries.inputs import (
    ACCIDENTS_SQL,
    CLOSURES_SQL,
    CLOSURE_JOIN_CONDITION_SQL,
    CSV_LINES_SQL,
    FEED_SQL,
    HISTORY_SQL,
    PRESET_LOGIT_SQL,
    REGIME_SQL,
    SPEEDERS_SQL,
    USABLE_SQL,
    slot_sql,
)
from roadflow.queries.norms import primary_chain_sql
from roadflow.runtime import checkpoint, new_scratch_path
from roadflow.sources.tables import read_table
from roadflow.streaming import feed, incidents, regimes
from roadflow.streaming.landing import replay


def _run_replay(
    spark: SparkSession, data_dir: str, job: Callable, *table_names: str
) -> str:
    """Replay the named tables through ``job`` and return its output directory."""
    output_dir = new_scratch_path(spark, "stream")
    replay(
        {name: read_table(spark, data_dir, name) for name in table_names},
        job,
        output_dir,
    )
    return output_dir


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live readings into the interval store exactly once, including late arrivals."""
    output_dir = _run_replay(spark, data_dir, feed.ingest_feed, "sensor_feed")
    return feed.read_ingested_readings(spark, output_dir).drop("day")


STREAM_INGEST_FEED_SQL = f"""
WITH {FEED_SQL}
SELECT DISTINCT reading_id, received_at, sensor_id, datetime, vehicle_type, velocity, accident,
       on_time
FROM feed WHERE valid"""


def stream_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live counts and mean speed per sensor in 15-minute tumbling windows."""
    output_dir = _run_replay(spark, data_dir, feed.track_interval_stats, "sensor_feed")
    return feed.read_interval_stats(spark, output_dir)


STREAM_INTERVAL_STATS_SQL = f"""
WITH {FEED_SQL}
SELECT sensor_id, datetime, count(*) AS volume, {SPEEDERS_SQL} AS speeders,
       {ACCIDENTS_SQL} AS accidents, avg(velocity) AS avg_velocity
FROM live GROUP BY ALL"""


def stream_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accidents per sensor in one-hour sliding windows using the preset risk model."""
    output_dir = _run_replay(spark, data_dir, feed.track_accident_risk, "sensor_feed")
    return feed.read_accident_risk(spark, output_dir)


STREAM_ACCIDENT_RISK_SQL = f"""
WITH {FEED_SQL}
SELECT sensor_id, window_start, count(*) AS vehicles, sum(risk) AS expected_accidents,
       max(risk) AS max_risk
FROM (SELECT sensor_id, datetime - to_minutes(15 * unnest(range(4))) AS window_start,
             1 / (1 + exp(-{PRESET_LOGIT_SQL})) AS risk
      FROM live)
GROUP BY ALL"""


def stream_volume_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live interval's volume with the historical mean for its sensor and slot."""
    profile = checkpoint(volume_profile(inputs.load_history(spark, data_dir)))
    job = partial(feed.track_volume_deviation, profile=profile)
    output_dir = _run_replay(spark, data_dir, job, "sensor_feed")
    return feed.read_volume_deviation(spark, output_dir)


STREAM_VOLUME_DEVIATION_SQL = f"""
WITH {FEED_SQL}, {HISTORY_SQL},
usual AS (SELECT sensor_id, interval_index, avg(volume) AS mean_volume FROM history GROUP BY ALL)
SELECT sensor_id, datetime, count(*) AS volume, mean_volume, count(*) / mean_volume AS volume_ratio
FROM live LEFT JOIN usual USING (sensor_id, interval_index)
GROUP BY sensor_id, datetime, mean_volume"""


def stream_primary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per primary incident, handling out-of-order reports."""
    output_dir = _run_replay(
        spark, data_dir, incidents.alert_primary_incidents, "incidents"
    )
    return incidents.read_alerts(spark, output_dir)


STREAM_PRIMARY_INCIDENTS_SQL = f"""
WITH RECURSIVE {CLOSURES_SQL}, {primary_chain_sql("(SELECT * FROM closures WHERE on_time)")}
SELECT incident_id, sensor_id, started_at, ends_at, lanes_open
FROM chain WHERE primary_id = incident_id"""


def stream_incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live readings to the incident reports active for the same sensor and interval."""
    output_dir = _run_replay(
        spark, data_dir, incidents.match_incident_impact, "sensor_feed", "incidents"
    )
    return incidents.read_incident_impact(spark, output_dir)


STREAM_INCIDENT_IMPACT_SQL = f"""
WITH {FEED_SQL}, {CLOSURES_SQL}
SELECT reading_id, received_at, incident_id, v.sensor_id, datetime, velocity,
       quarter_lanes / 12 AS lane_factor
FROM live v JOIN closures c ON {CLOSURE_JOIN_CONDITION_SQL} AND c.on_time"""


def stream_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the network-wide time-of-day regime profile as daily CSV files arrive."""
    output_dir = _run_replay(
        spark, data_dir, regimes.track_daily_files, "observation_lines"
    )
    return regimes.read_daily_profile(spark, output_dir)


STREAM_DAILY_FILES_SQL = f"""
WITH {CSV_LINES_SQL}
SELECT {slot_sql("datetime")} AS interval_index, {REGIME_SQL} AS cluster_num,
       count(*) AS frequency, avg(travel_time) AS mean_time,
       stddev_samp(travel_time) AS stddev_time
FROM lines WHERE {USABLE_SQL} GROUP BY ALL"""


def stream_regime_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign regimes to live readings, updating the centroids incrementally."""
    output_dir = _run_replay(spark, data_dir, regimes.track_regimes, "sensor_feed")
    return regimes.read_tracked_regimes(spark, output_dir)
