"""Streaming jobs over live incident reports."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadflow.functions import clock
from roadflow.operators import incidents
from roadflow.operators.intervals import SENSOR_DAY_KEYS
from roadflow.operators.projection import with_column_no_pushdown
from roadflow.operators.readings import MAX_LATENESS_MINUTES, arrived_on_time
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import pickle_by_value
from roadflow.streaming import sinks
from roadflow.streaming.feed import WATERMARK_DELAY, clean_live_readings
from roadflow.streaming.landing import MAX_OUT_OF_ORDER_MINUTES

# Stateful joins have no built-in skew handling, so each interval is salted across this many keys.
NUM_SALT_BUCKETS = 8

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE
_REPORT_DEADLINE_US = MAX_LATENESS_MINUTES * _MICROS_PER_MINUTE

_REPORT_COLUMNS = ["start_us", "incident_id", "duration_min", "lanes_open"]
_ALERT_FIELDS = {
    "incident_id": "bigint",
    "sensor_id": "bigint",
    "started_at": "timestamp_ntz",
    "ends_at": "timestamp_ntz",
    "lanes_open": "int",
}
_IMPACT_FIELDS = {
    "reading_id": "bigint",
    "received_at": "timestamp_ntz",
    "incident_id": "bigint",
    "sensor_id": "bigint",
    "datetime": "timestamp_ntz",
    "velocity": "double",
    "lane_factor": "double",
}


def _is_live_closure(stretch: RoadConfig) -> Column:
    return incidents.is_valid_closure(stretch) & arrived_on_time(
        "started_at", "reported_at"
    )


def alert_primary_incidents(
    reports_df: DataFrame, output: str, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataStreamWriter:
    """Publish each primary incident once, as soon as no earlier incident can still be reported.

    The watermark advances on ``reported_at`` of all rows, not just closures. A gateway can
    therefore flush pending alerts while idle by sending a heartbeat: a row with no start time.
    """
    watermarked_df = (
        reports_df.select(*incidents.INCIDENT_COLUMNS, "reported_at")
        .withColumn("reported_instant", clock.as_instant("reported_at"))
        .withWatermark("reported_instant", f"{MAX_OUT_OF_ORDER_MINUTES} minutes")
    )
    # A plain filter would be pushed below the watermark, so heartbeats would never advance it.
    closures_df = with_column_no_pushdown(
        watermarked_df, "counts", _is_live_closure(stretch)
    ).where("counts")
    report_ddl = ", ".join(f"{name} bigint" for name in _REPORT_COLUMNS)
    primary_df = (
        incidents.with_day_and_end_time(closures_df)
        .withColumn("start_us", clock.to_micros("started_at"))
        .select(*SENSOR_DAY_KEYS, *_REPORT_COLUMNS, "reported_instant")
        .groupBy(*SENSOR_DAY_KEYS)
        .applyInPandasWithState(
            _finalize_reports,
            outputStructType=f"sensor_id bigint, {report_ddl}",
            stateStructType="waiting array<array<bigint>>, cleared_us bigint, day_end_us bigint",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    alerts_df = incidents.with_day_and_end_time(
        primary_df.withColumn("started_at", clock.from_micros("start_us"))
    )
    output_columns = [
        col(name).cast(data_type) for name, data_type in _ALERT_FIELDS.items()
    ]
    return sinks.publish_rows(alerts_df.select(*output_columns), output)


def _deduplicate_by_start(reports: np.ndarray) -> np.ndarray:
    """Return the report with the lowest ID for each start time, sorted by start time."""
    sorted_reports = reports[np.lexsort(reports.T[::-1])]
    return sorted_reports[np.unique(sorted_reports[:, 0], return_index=True)[1]]


@pickle_by_value
def _finalize_reports(
    sensor_day: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a sensor-day's primary incidents that are past the deadline and buffer later reports.

    The state holds under an hour of reports, one per start time, and is removed when the day ends.
    """
    pending, cleared_us, day_end_us = state.get if state.exists else ([], None, None)
    reports = np.array(pending, np.int64).reshape(-1, len(_REPORT_COLUMNS))
    for pdf in batches:
        reports = _deduplicate_by_start(
            np.vstack([reports, pdf[_REPORT_COLUMNS].to_numpy()])
        )
    start_times = reports[:, 0].copy()
    if day_end_us is None:
        day_end_us = (int(start_times[0]) // _MICROS_PER_DAY + 1) * _MICROS_PER_DAY

    # Each iteration skips past one primary incident, so the loop is bounded by the minutes in a day.
    cutoff_us = state.getCurrentWatermarkMs() * 1000 - _REPORT_DEADLINE_US
    num_finalized = start_times.searchsorted(cutoff_us, "right")
    primary_rows = []
    while (
        index := (
            0 if cleared_us is None else start_times.searchsorted(cleared_us, "right")
        )
    ) < num_finalized:
        start_us, _, duration_min, _ = report = reports[index].tolist()
        primary_rows.append([sensor_day[0], *report])
        cleared_us = start_us + duration_min * _MICROS_PER_MINUTE
    pending = reports[num_finalized:].tolist()

    next_event_us = pending[0][0] if pending else day_end_us
    if next_event_us > cutoff_us:
        state.update((pending, cleared_us, day_end_us))
        state.setTimeoutTimestamp((next_event_us + _REPORT_DEADLINE_US) // 1000)
    else:
        state.remove()
    if primary_rows:
        yield pd.DataFrame(primary_rows, columns=["sensor_id", *_REPORT_COLUMNS])


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts published by ``alert_primary_incidents``."""
    return sinks.read_rows(spark, output, _ALERT_FIELDS)


def match_incident_impact(
    feed_df: DataFrame,
    reports_df: DataFrame,
    output: str,
    num_salt_buckets: int = NUM_SALT_BUCKETS,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> DataStreamWriter:
    """Join live vehicles to the incidents covering them, in any arrival order, and publish matches."""
    vehicles_df = clean_live_readings(feed_df).withColumns(
        {
            "datetime": clock.interval_start("passed_at"),
            "salt": pmod(F.hash("reading_id"), lit(num_salt_buckets)),
        }
    )
    closures_df = (
        reports_df.where(_is_live_closure(stretch))
        .select(*incidents.INCIDENT_COLUMNS)
        .withColumn("started_instant", clock.as_instant("started_at"))
        .withWatermark("started_instant", WATERMARK_DELAY)
        .dropDuplicates(["incident_id", "started_instant"])
    )
    join_keys = ["sensor_id", "datetime", "salt"]
    intervals_df = (
        incidents.explode_incident_intervals(closures_df)
        .withColumn("salt", explode(sequence(lit(0), lit(num_salt_buckets - 1))))
        .withColumnsRenamed({key: f"covered_{key}" for key in join_keys})
    )
    # The join keys imply this time range, but Spark needs it stated to evict each side's state.
    start_time = col("started_instant")
    in_time_range = col("passed_instant").between(
        start_time, start_time + expr("INTERVAL 25 HOURS")
    )
    joined_df = vehicles_df.join(
        intervals_df,
        [*[col(key) == col(f"covered_{key}") for key in join_keys], in_time_range],
    )
    impact_df = joined_df.withColumn("lane_factor", incidents.lane_factor(stretch))
    return sinks.publish_rows(impact_df.select(*_IMPACT_FIELDS), output)


def read_incident_impact(spark: SparkSession, output: str) -> DataFrame:
    """Read the vehicle-incident pairs published by ``match_incident_impact``."""
    return sinks.read_rows(spark, output, _IMPACT_FIELDS)
