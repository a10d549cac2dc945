"""Queries that compare traffic with the agency's norms and measure incident impact."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import calibration, incidents, norms
from roadflow.queries import inputs
from roadflow.queries.inputs import (
    ACCIDENTS_SQL,
    CLOSURES_SQL,
    CLOSURE_JOIN_CONDITION_SQL,
    SPEEDERS_SQL,
    VEHICLES_SQL,
)
from roadflow.sources.tables import read_table

_IN_PERIOD_SQL = (
    "p.weekday = v.weekday AND v.interval_index BETWEEN p.slot_lo AND p.slot_hi"
)


def _load_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.get_distinct_closures(read_table(spark, data_dir, "incidents"))


def day_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, speed and accidents per sensor and day period (e.g. rush hour)."""
    periods = read_table(spark, data_dir, "day_periods")
    return norms.day_period_summary(
        inputs.load_interval_stats(spark, data_dir), periods
    )


DAY_PERIOD_SUMMARY_SQL = f"""
WITH {VEHICLES_SQL}
SELECT sensor_id, period_name, count(DISTINCT datetime) AS intervals, count(*) AS vehicles,
       count(*) / (15 * count(DISTINCT datetime)) AS vehicles_per_minute,
       avg(velocity) AS mean_velocity, {SPEEDERS_SQL} AS speeders, {ACCIDENTS_SQL} AS accidents
FROM vehicles v JOIN day_periods p ON {_IN_PERIOD_SQL} GROUP BY ALL"""


def vehicle_mix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and planned vehicle type shares for each day period."""
    periods = read_table(spark, data_dir, "day_periods")
    return norms.vehicle_mix(read_table(spark, data_dir, "passages"), periods)


VEHICLE_MIX_BY_PERIOD_SQL = f"""
WITH {VEHICLES_SQL},
seen AS (
    SELECT period_name, vehicle_type, count(*) AS n
    FROM vehicles v JOIN day_periods p ON {_IN_PERIOD_SQL} GROUP BY ALL),
planned AS (SELECT period_name, unnest(type_shares, recursive := true) FROM day_periods)
SELECT period_name, vehicle_type, coalesce(n, 0) AS vehicles,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY period_name) AS observed_share,
       coalesce(share, 0) AS planned_share
FROM seen FULL JOIN planned USING (period_name, vehicle_type)"""


def speed_band_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's expected and actual accidents across six speed bands."""
    return norms.speed_band_risk(inputs.vehicles(spark, data_dir))


SPEED_BAND_RISK_SQL = f"""
WITH {VEHICLES_SQL}
SELECT *, [1, 1.25, 1.75, 2.75, 5.25, 15][band] / 200000 AS risk,
       vehicles * risk AS expected_accidents
FROM (
    SELECT sensor_id,
           CASE WHEN velocity <= 30 THEN 1 WHEN velocity <= 45 THEN 2 WHEN velocity <= 55 THEN 3
                WHEN velocity <= 65 THEN 4 WHEN velocity <= 75 THEN 5 ELSE 6 END AS band,
           count(*) AS vehicles, {ACCIDENTS_SQL} AS accidents
    FROM vehicles GROUP BY ALL)"""


def primary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag primary incidents and link each secondary incident to its primary."""
    flagged = incidents.primary_incidents(_load_closures(spark, data_dir))
    return flagged.select(
        "incident_id", "sensor_id", "started_at", "is_primary", "primary_id"
    )


def primary_chain_sql(closures_sql: str) -> str:
    """Return recursive CTEs that track the active primary incident per sensor and day."""
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY started_at, incident_id) AS n
    FROM {closures_sql}),
chain AS (
    SELECT *, incident_id AS primary_id, ends_at AS clear_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT i.*, CASE WHEN i.started_at > c.clear_at THEN i.incident_id ELSE c.primary_id END,
           CASE WHEN i.started_at > c.clear_at THEN i.ends_at ELSE c.clear_at END
    FROM chain c
    JOIN numbered i ON i.sensor_id = c.sensor_id AND i.day = c.day AND i.n = c.n + 1)"""


PRIMARY_INCIDENTS_SQL = f"""
WITH RECURSIVE {CLOSURES_SQL}, {primary_chain_sql("closures")}
SELECT incident_id, sensor_id, started_at, primary_id = incident_id AS is_primary, primary_id
FROM chain"""


def tag_incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each passage with its active incident count and the fraction of road capacity open."""
    vehicles = inputs.vehicles(spark, data_dir)
    tagged = incidents.tag_incident_impact(vehicles, _load_closures(spark, data_dir))
    return tagged.select(
        "passage_id", "sensor_id", "datetime", "active_incidents", "lane_factor"
    )


TAG_INCIDENT_IMPACT_SQL = f"""
WITH {VEHICLES_SQL}, {CLOSURES_SQL}
SELECT passage_id, v.sensor_id, datetime, count(incident_id) AS active_incidents,
       coalesce(min(quarter_lanes), 12) / 12 AS lane_factor
FROM vehicles v LEFT JOIN closures c ON {CLOSURE_JOIN_CONDITION_SQL} GROUP BY ALL"""


def expected_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each interval's observed volume and speed with those expected from the norms."""
    passages = read_table(spark, data_dir, "passages")
    periods = read_table(spark, data_dir, "day_periods")
    return norms.expected_conditions(passages, _load_closures(spark, data_dir), periods)


EXPECTED_CONDITIONS_SQL = f"""
WITH {VEHICLES_SQL}, {CLOSURES_SQL},
types AS (
    SELECT sensor_id, datetime, day, weekday, interval_index, vehicle_type,
           CAST(sum(count(*)) OVER (PARTITION BY sensor_id, datetime) AS BIGINT) AS volume,
           avg(velocity) AS mean_velocity
    FROM vehicles GROUP BY sensor_id, datetime, day, weekday, interval_index, vehicle_type),
tagged AS (
    SELECT *, coalesce((SELECT min(quarter_lanes) FROM closures c WHERE {CLOSURE_JOIN_CONDITION_SQL}), 12) AS open
    FROM types v)
SELECT sensor_id, datetime, vehicle_type, volume, mean_velocity, open / 12 AS lane_factor,
       CAST(vehicles_per_minute AS BIGINT) * 15 * open // 12 AS expected_volume,
       least(1, 750 / volume) AS congestion_factor,
       CASE vehicle_type WHEN '18_wheeler' THEN 51 WHEN 'car' THEN 61 WHEN 'service_vans' THEN 53
                         WHEN 'suv' THEN 58 WHEN 'truck' THEN 55 END
           * speed_multiplier * lane_factor * congestion_factor AS expected_velocity
FROM tagged v JOIN day_periods p ON {_IN_PERIOD_SQL}"""


def calibrate_speed_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-sensor vehicle class speeds and period multipliers to observed traffic."""
    passages = read_table(spark, data_dir, "passages")
    periods = read_table(spark, data_dir, "day_periods")
    return calibration.calibrate_speed_norms(
        passages, _load_closures(spark, data_dir), periods
    )


def incident_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare travel times during each incident with the baseline for that sensor and slot."""
    return incidents.incident_delay(
        inputs.load_interval_stats(spark, data_dir), _load_closures(spark, data_dir)
    )


INCIDENT_DELAY_SQL = f"""
WITH {VEHICLES_SQL}, {CLOSURES_SQL},
usual AS (
    SELECT sensor_id, interval_index, avg(travel_time) AS usual_time
    FROM vehicles v ANTI JOIN closures c ON {CLOSURE_JOIN_CONDITION_SQL} GROUP BY ALL),
compared AS (SELECT * FROM vehicles JOIN usual USING (sensor_id, interval_index))
SELECT incident_id, c.sensor_id, count(passage_id) AS vehicles,
       coalesce(sum(travel_time), 0) AS actual_minutes,
       coalesce(sum(usual_time), 0) AS usual_minutes,
       sum(travel_time) / sum(usual_time) AS delay_ratio
FROM closures c LEFT JOIN compared v ON {CLOSURE_JOIN_CONDITION_SQL} GROUP BY ALL"""
