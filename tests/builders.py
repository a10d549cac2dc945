"""Builders for small test tables, with defaults so tests specify only the relevant fields."""

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow.schemas import TABLE_SCHEMAS, to_ddl


def at(text: str) -> dt.datetime:
    """Parse a naive timestamp. The date defaults to Monday, 3 June 2024."""
    return dt.datetime.fromisoformat(text if "-" in text else f"2024-06-03 {text}")


def table_name(start: dt.datetime) -> str:
    return f"dt_{start:%Y_%m_%d_%H_%M_%S}"


def make_passage(passage_id: int, time: str = "08:00", **fields) -> dict:
    defaults = {"sensor_id": 1, "vehicle_type": "car", "velocity": 60.0, "accident": 0}
    return {
        "passage_id": passage_id,
        "table_name": table_name(at(time)),
        **defaults,
        **fields,
    }


def make_catalog_rows(passages: Iterable[Mapping]) -> list[dict]:
    """Build a catalog row for each table referenced by the passages."""
    tables = sorted({(row["sensor_id"], row["table_name"]) for row in passages})
    defaults = {"table_schema": "public", "table_type": "BASE TABLE"}
    return [
        {"sensor_id": sensor_id, "table_name": name, **defaults}
        for sensor_id, name in tables
    ]


def make_reading(
    reading_id: int, time: str = "08:00", delay_min: float = 1, **fields
) -> dict:
    defaults = {"sensor_id": 1, "vehicle_type": "car", "velocity": 60.0, "accident": 0}
    timestamps = {
        "passed_at": at(time),
        "received_at": at(time) + dt.timedelta(minutes=delay_min),
    }
    return {"reading_id": reading_id, **timestamps, **defaults, **fields}


def make_incident(
    incident_id: int,
    start_time: str,
    duration: int = 30,
    delay_min: float = 1,
    **fields,
):
    started_at = at(start_time)
    timestamps = {
        "started_at": started_at,
        "reported_at": started_at + dt.timedelta(minutes=delay_min),
    }
    defaults = {"sensor_id": 1, "lanes_open": 1, "duration_min": duration}
    return {"incident_id": incident_id, **timestamps, **defaults, **fields}


def make_observation(
    obs_id: int, time: str = "08:00", velocity: float = 60.0, **fields
) -> dict:
    defaults = {
        "sensor_id": 1,
        "id": obs_id,
        "vehicle_type": "car",
        "vehicle_encoding": 1,
    }
    measures = {
        "velocity": velocity,
        "travel_time": 60 / velocity * 5 if velocity else None,
    }
    return {
        "obs_id": obs_id,
        "datetime": at(time),
        "accident": 0,
        **defaults,
        **measures,
        **fields,
    }


def make_forecast_row(
    vehicle_id: int, time: str = "2024-07-01 08:00", **fields
) -> dict:
    defaults = {
        "sensor_id": 1,
        "scenario": "no_solution",
        "cluster_num": 2,
        "accident": 0,
    }
    measures = {"velocity": 60.0, "travel_time": 5.0}
    return {"id": vehicle_id, "datetime": at(time), **defaults, **measures, **fields}


def make_file_lines(lines: Iterable[str], **file_keys) -> list[dict]:
    """Build the rows of one archived file, identified by ``file_keys``."""
    return [
        {**file_keys, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def _to_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row)) for row in rows]), schema
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(to_ddl(TABLE_SCHEMAS[name]), rows), to_ddl(TABLE_SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to ``data_dir`` and return its path. All other tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(to_ddl(fields), tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each data file, to detect which files a run changed."""
    files = [path for path in directory.rglob("part-*") if path.is_file()]
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}
