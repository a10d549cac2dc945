"""Streaming jobs over the live feed of vehicle readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, try_divide, window
from pyspark.sql.streaming import DataStreamWriter

from roadflow.functions import clock
from roadflow.functions.measures import is_valid_measurement, traffic_count_aggregates
from roadflow.models.risk import PRESET_RISK_MODEL, RiskModel, score_accident_risk
from roadflow.operators import readings
from roadflow.operators.intervals import INTERVAL_KEYS, SLOT_KEYS, with_slot
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import run_concurrently
from roadflow.schemas import TABLE_SCHEMAS, VEHICLE_FIELDS
from roadflow.sources.tables import DayPartitionedTable
from roadflow.streaming import sinks
from roadflow.streaming.landing import MAX_OUT_OF_ORDER_MINUTES

# Maximum event-time lag of an on-time event behind the latest on-time event seen.
WATERMARK_DELAY = f"{readings.MAX_LATENESS_MINUTES + MAX_OUT_OF_ORDER_MINUTES} minutes"

_WINDOW_DURATION = f"{clock.SLOT_MINUTES} minutes"

_VERSION_KEY_FIELDS = {"reading_id": "bigint", "received_at": "timestamp_ntz"}
_INTERVAL_KEY_FIELDS = {"sensor_id": "bigint", "datetime": "timestamp_ntz"}
_INGESTED_FIELDS = {
    **_VERSION_KEY_FIELDS,
    **_INTERVAL_KEY_FIELDS,
    **VEHICLE_FIELDS,
    "on_time": "boolean",
    "day": "date",
}
_QUARANTINE_FIELDS = {**TABLE_SCHEMAS["sensor_feed"], "reason": "string", "day": "date"}
_STATS_FIELDS = {
    **_INTERVAL_KEY_FIELDS,
    "volume": "bigint",
    "speeders": "bigint",
    "accidents": "bigint",
    "avg_velocity": "double",
}
_DEVIATION_FIELDS = {
    **_INTERVAL_KEY_FIELDS,
    "volume": "bigint",
    "mean_volume": "double",
    "volume_ratio": "double",
}
_RISK_WINDOW_KEYS = ["sensor_id", "window_start"]
_RISK_FIELDS = {
    "sensor_id": "bigint",
    "window_start": "timestamp_ntz",
    "vehicles": "bigint",
    "expected_accidents": "double",
    "max_risk": "double",
}


def ingest_feed(feed: DataFrame, output: str) -> DataStreamWriter:
    """Append deduplicated valid rows to a day-partitioned table and quarantine invalid rows.

    Deduplication uses an anti join against the target table rather than watermarked state, so late
    rows are never dropped and replaying a batch after a failure is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        on_time = readings.arrived_on_time("passed_at", "received_at")
        valid_df = readings.filter_valid_readings(deduped_df).withColumn(
            "on_time", on_time
        )
        rejected_df = readings.filter_rejected_readings(deduped_df).withColumn(
            "day", clock.date_of("received_at")
        )
        min_received_at, event_days, arrival_days = batch_df.agg(
            F.min("received_at").cast("string"),
            collect_set(clock.date_of("passed_at")),
            collect_set(clock.date_of("received_at")),
        ).first()

        def append_new_rows(
            table: DayPartitionedTable, incoming_df: DataFrame, days: list
        ) -> None:
            # Parquet min/max statistics let the scan skip files that predate this batch's
            # earliest arrival.
            existing_df = table.read_days(batch_df.sparkSession, days)
            recent_df = existing_df.filter(col("received_at") >= min_received_at)
            table.append(
                incoming_df.join(recent_df, list(_VERSION_KEY_FIELDS), "left_anti")
            )

        run_concurrently(
            batch_df.sparkSession,
            lambda: append_new_rows(_readings_table(output), valid_df, event_days),
            lambda: append_new_rows(
                _quarantine_table(output), rejected_df, arrival_days
            ),
        )

    return sinks.for_each_batch(feed, output, write_batch)


def _readings_table(output: str) -> DayPartitionedTable:
    return DayPartitionedTable(f"{output}/readings", _INGESTED_FIELDS)


def _quarantine_table(output: str) -> DayPartitionedTable:
    return DayPartitionedTable(f"{output}/quarantine", _QUARANTINE_FIELDS)


def read_ingested_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid readings written by ``ingest_feed``."""
    return _readings_table(output).read(spark)


def clean_live_readings(feed: DataFrame) -> DataFrame:
    """Return deduplicated on-time readings with a valid speed, watermarked on ``passed_instant``.

    The filter is applied first so that a sensor clock running ahead cannot advance the watermark.
    """
    on_time = readings.arrived_on_time("passed_at", "received_at")
    valid_df = feed.filter(on_time & is_valid_measurement("velocity")).drop(
        "vehicle_type"
    )
    return (
        valid_df.withColumn("passed_instant", clock.as_instant("passed_at"))
        .withWatermark("passed_instant", WATERMARK_DELAY)
        .dropDuplicates([*_VERSION_KEY_FIELDS, "passed_instant"])
    )


def _quarter_hour_counts(
    feed: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    return (
        clean_live_readings(feed)
        .groupBy("sensor_id", window("passed_instant", _WINDOW_DURATION))
        .agg(*traffic_count_aggregates(stretch))
        .withColumn("datetime", clock.as_wall_clock("window.start"))
    )


def track_interval_stats(
    feed: DataFrame, output: str, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataStreamWriter:
    """Aggregate volume, speeders, accidents and mean speed per sensor and 15-minute window."""
    stats = _quarter_hour_counts(feed, stretch).select(*_STATS_FIELDS)
    return sinks.publish_updates(
        stats, output, INTERVAL_KEYS, clock.date_of("datetime")
    )


def read_interval_stats(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``track_interval_stats`` row for each sensor and interval."""
    return sinks.read_latest(spark, output, _STATS_FIELDS, INTERVAL_KEYS)


def track_volume_deviation(
    feed: DataFrame, output: str, profile: DataFrame
) -> DataStreamWriter:
    """Compare each live interval's volume with the mean from a stored ``volume_profile``."""
    joined_df = with_slot(_quarter_hour_counts(feed)).join(profile, SLOT_KEYS, "left")
    ratios = joined_df.withColumn("volume_ratio", try_divide("volume", "mean_volume"))
    deviations = ratios.select(*_DEVIATION_FIELDS)
    return sinks.publish_updates(
        deviations, output, INTERVAL_KEYS, clock.date_of("datetime")
    )


def read_volume_deviation(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``track_volume_deviation`` row for each sensor and interval."""
    return sinks.read_latest(spark, output, _DEVIATION_FIELDS, INTERVAL_KEYS)


def track_accident_risk(
    feed: DataFrame, output: str, model: RiskModel = PRESET_RISK_MODEL
) -> DataStreamWriter:
    """Aggregate expected accidents per sensor over a one-hour window sliding every 15 minutes."""
    vehicles = clean_live_readings(feed).withColumnRenamed("passed_at", "datetime")
    hourly_risk = (
        score_accident_risk(vehicles, model)
        .groupBy("sensor_id", window("passed_instant", "1 hour", _WINDOW_DURATION))
        .agg(
            count("*").alias("vehicles"),
            F.sum("accident_probability").alias("expected_accidents"),
            F.max("accident_probability").alias("max_risk"),
        )
        .withColumn("window_start", clock.as_wall_clock("window.start"))
    )
    return sinks.publish_updates(
        hourly_risk.select(*_RISK_FIELDS),
        output,
        _RISK_WINDOW_KEYS,
        clock.date_of("window_start"),
    )


def read_accident_risk(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest ``track_accident_risk`` row for each sensor and window."""
    return sinks.read_latest(spark, output, _RISK_FIELDS, _RISK_WINDOW_KEYS)
