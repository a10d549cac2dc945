"""Validate and deduplicate live sensor readings. Row-level rules work in batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, when

from roadflow.functions import clock
from roadflow.functions.measures import is_valid_measurement

MAX_LATENESS_MINUTES = 30


def arrived_on_time(event_time_col: str, arrival_time_col: str) -> Column:
    """Check that an event arrived within the allowed lateness, and not before its event time."""
    deadline = col(event_time_col) + clock.minutes(MAX_LATENESS_MINUTES)
    return col(arrival_time_col).between(col(event_time_col), deadline)


def rejection_reason() -> Column:
    """Return the reason a reading fails validation, or null if it is valid."""
    return (
        when(col("passed_at").isNull(), "missing_time")
        .when(col("vehicle_type").isNull(), "missing_vehicle_type")
        .when(
            col("velocity").isNull() | ~is_valid_measurement("velocity"), "bad_velocity"
        )
        .when(
            col("accident").isNull() | ~col("accident").isin(0, 1), "bad_accident_code"
        )
    )


def with_interval(readings: DataFrame) -> DataFrame:
    """Add ``day`` and ``datetime`` (the interval start), both derived from ``passed_at``."""
    return readings.withColumns(
        {
            "day": clock.date_of("passed_at"),
            "datetime": clock.interval_start("passed_at"),
        }
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with their interval columns added."""
    return with_interval(readings.filter(rejection_reason().isNull()))


def filter_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that fail validation, each with a ``reason``."""
    return readings.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate by ``reading_id``, keeping the row with the latest ``received_at``.

    Tied rows are assumed to be identical. An aggregation is used instead of a window because
    partial aggregation collapses duplicates before the shuffle.
    """
    value_cols = [name for name in readings.columns if name != "reading_id"]
    return readings.groupBy("reading_id").agg(
        *[max_by(name, "received_at").alias(name) for name in value_cols]
    )
