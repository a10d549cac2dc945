"""Schemas for all input tables and file formats, as mappings of column name to SQL type."""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


VEHICLE_FIELDS = {"vehicle_type": "string", "velocity": "double", "accident": "int"}

# Columns of a daily CSV file, in header order.
DAILY_FILE_FIELDS = {
    "id": "bigint",
    "datetime": "timestamp_ntz",
    "vehicle_type": "string",
    "vehicle_encoding": "int",
    "velocity": "double",
    "travel_time": "double",
    "accident": "int",
}

FORECAST_FIELDS = {
    "sensor_id": "bigint",
    "scenario": "string",
    "id": "bigint",
    "datetime": "timestamp_ntz",
    "cluster_num": "int",
    "velocity": "double",
    "travel_time": "double",
    "accident": "int",
}

TABLE_SCHEMAS: Mapping[str, Fields] = {
    "passages": {
        "passage_id": "bigint",
        "sensor_id": "bigint",
        "table_name": "string",
        **VEHICLE_FIELDS,
    },
    "interval_catalog": {
        "sensor_id": "bigint",
        "table_schema": "string",
        "table_name": "string",
        "table_type": "string",
    },
    "sensor_feed": {
        "reading_id": "bigint",
        "sensor_id": "bigint",
        "passed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **VEHICLE_FIELDS,
    },
    "incidents": {
        "incident_id": "bigint",
        "sensor_id": "bigint",
        "started_at": "timestamp_ntz",
        "lanes_open": "int",
        "duration_min": "int",
        "reported_at": "timestamp_ntz",
        "remark": "string",
    },
    "observation_lines": {
        "sensor_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "observations": {"obs_id": "bigint", "sensor_id": "bigint", **DAILY_FILE_FIELDS},
    "forecast_rows": FORECAST_FIELDS,
    "forecast_reruns": {**FORECAST_FIELDS, "run_no": "int"},
    "result_lines": {
        "study_id": "bigint",
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "day_periods": {
        "period_name": "string",
        "weekday": "boolean",
        "slot_lo": "int",
        "slot_hi": "int",
        "speed_multiplier": "double",
        "vehicles_per_minute": "int",
        "type_shares": "array<struct<vehicle_type string, share double>>",
    },
    "policy_rules": {
        "policy_name": "string",
        "multiplier": "double",
        "slot_lo": "int",
        "slot_hi": "int",
        "clusters": "array<int>",
    },
}

_STATISTICS_FIELDS = {
    "mean_vel": "double",
    "mean_time": "double",
    "stddev_vel": "double",
    "stddev_time": "double",
    "min_vel": "double",
    "max_vel": "double",
    "min_time": "double",
    "max_time": "double",
}

# History is grouped by vehicle_encoding and forecasts by cluster_num; the other column is absent.
_ENCODING_FIELDS = {"vehicle_encoding": "int", "cluster_num": "int"}

# Schema of each dataset in a result set.
RESULT_SCHEMAS: Mapping[str, Fields] = {
    "cluster_summary": {
        "cluster_num": "int",
        "count": "bigint",
        "speeders_count": "bigint",
        **_STATISTICS_FIELDS,
    },
    "cluster_frequencies": {
        "cluster_num": "int",
        "interval_index": "int",
        "frequency": "bigint",
    },
    "time_distribution": {
        "interval_index": "int",
        **_ENCODING_FIELDS,
        "count": "bigint",
        **_STATISTICS_FIELDS,
    },
    "volume_distribution": {
        "interval_index": "int",
        "time_vector": "array<double>",
        "count": "bigint",
        "mean_volume": "double",
        "stddev_volume": "double",
    },
    "accidents_details": {
        "datetime": "timestamp_ntz",
        "velocity": "double",
        **_ENCODING_FIELDS,
    },
    "model_evaluation_metrics": {"model": "string", "scores": "map<string, double>"},
}
