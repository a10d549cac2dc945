"""Load sensor readings into day-partitioned tables and update them incrementally.

Each job owns its ``store_dir`` and assumes that it is the only writer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadflow.functions import clock
from roadflow.operators import intervals, readings
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import checkpoint, run_concurrently
from roadflow.schemas import VEHICLE_FIELDS
from roadflow.sources.files import read_json_document, write_document, write_report
from roadflow.sources.tables import DayPartitionedTable, collect_distinct_days

_READING_BASE_FIELDS = {
    "reading_id": "bigint",
    "sensor_id": "bigint",
    "day": "date",
    "datetime": "timestamp_ntz",
}
_LOADED_FIELDS = {**_READING_BASE_FIELDS, "table_name": "string", **VEHICLE_FIELDS}
_VERSIONED_FIELDS = {
    **_READING_BASE_FIELDS,
    "received_at": "timestamp_ntz",
    **VEHICLE_FIELDS,
    "valid": "boolean",
}
_MOMENT_FIELDS = {
    "volume": "bigint",
    "speeders": "bigint",
    "accidents": "bigint",
    "avg_velocity": "double",
    "squared_deviations": "double",
    "loads": "array<bigint>",
}
_STATISTICS_FIELDS = {
    "sensor_id": "bigint",
    "day": "date",
    "datetime": "timestamp_ntz",
    **_MOMENT_FIELDS,
}


def load_readings(raw_df: DataFrame, store_dir: str) -> None:
    """Overwrite the readings table with the valid rows of ``raw_df`` and quarantine the rest."""
    valid_df = readings.filter_valid_readings(raw_df).withColumn(
        "table_name", clock.interval_name("datetime")
    )
    run_concurrently(
        raw_df.sparkSession,
        lambda: DayPartitionedTable(f"{store_dir}/readings", _LOADED_FIELDS).replace(
            valid_df
        ),
        lambda: write_report(
            readings.filter_rejected_readings(raw_df), f"{store_dir}/quarantine"
        ),
    )


def read_loaded_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the table written by ``load_readings``. Filtering on ``day`` prunes partitions."""
    return DayPartitionedTable(f"{store_dir}/readings", _LOADED_FIELDS).read(spark)


def upsert_readings(batch_df: DataFrame, store_dir: str) -> None:
    """Upsert a batch of readings, keeping the latest version of each by ``received_at``.

    Only changed day partitions are rewritten. An invalid version is stored as a tombstone, so that
    an older valid version arriving late cannot restore the reading. The upsert is idempotent, and
    batches may arrive in any order.
    """
    spark = batch_df.sparkSession
    table = DayPartitionedTable(f"{store_dir}/versions", _VERSIONED_FIELDS)
    changes_df = checkpoint(_find_newer_versions(batch_df, table.read(spark)))
    affected_days = collect_distinct_days(
        changes_df.select(explode(array("day", "stored_day")).alias("day"))
    )
    if not affected_days:
        return

    unchanged_df = table.read_days(spark, affected_days).join(
        changes_df, "reading_id", "left_anti"
    )
    merged_df = unchanged_df.unionByName(
        changes_df.select(*_VERSIONED_FIELDS).distinct()
    )
    emptied_days = set(affected_days) - set(collect_distinct_days(merged_df))
    table.replace_days(merged_df)
    for day in emptied_days:
        table.empty_day(spark, day)


def _find_newer_versions(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's new or updated readings, with the ``stored_day`` of any replaced version."""
    incoming_df = readings.with_interval(
        readings.get_latest_versions(batch_df)
    ).withColumns(
        {
            "valid": readings.rejection_reason().isNull(),
            "day": coalesce("day", clock.date_of("received_at")),
        }
    )
    # A reading may be in any day partition. Filtering on the id range lets the scan skip most files.
    min_id, max_id = batch_df.agg(F.min("reading_id"), F.max("reading_id")).first()
    existing_df = stored_df.filter(col("reading_id").between(min_id, max_id)).select(
        "reading_id",
        col("received_at").alias("stored_at"),
        col("day").alias("stored_day"),
    )
    is_newer = col("stored_at").isNull() | (col("received_at") > col("stored_at"))
    return incoming_df.join(existing_df, "reading_id", "left").filter(is_newer)


def read_merged_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current readings written by ``upsert_readings``, excluding tombstones."""
    return (
        DayPartitionedTable(f"{store_dir}/versions", _VERSIONED_FIELDS)
        .read(spark)
        .filter("valid")
        .drop("valid")
    )


def merge_interval_statistics(
    passages: DataFrame,
    load_no: int,
    store_dir: str,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> None:
    """Merge one load of passages into the interval statistics, rewriting only the affected days.

    A completed load writes a commit marker and is skipped on later runs. Each interval also tracks
    the loads it includes, so a partially applied load can be retried without double counting.
    """
    spark = passages.sparkSession
    marker_path = f"{store_dir}/applied/{load_no}"
    if read_json_document(spark, marker_path):
        return
    table = DayPartitionedTable(f"{store_dir}/statistics", _STATISTICS_FIELDS)
    current_load = array(lit(load_no).cast("long"))
    moments = intervals.interval_moments(passages, stretch)
    incoming_df = checkpoint(
        intervals.with_day(moments).withColumn("loads", current_load)
    )
    affected_days = collect_distinct_days(incoming_df)

    join_keys = [*intervals.INTERVAL_KEYS, "day"]
    stored_df = table.read_days(spark, affected_days).select(
        *join_keys, struct(*_MOMENT_FIELDS).alias("old")
    )
    joined_df = stored_df.join(
        incoming_df.select(*join_keys, struct(*_MOMENT_FIELDS).alias("new")),
        join_keys,
        "full",
    )
    old, new = col("old"), col("new")
    is_unapplied = old.isNull() | ~array_contains(old.loads, load_no)
    merged_loads = flatten(array_compact(array(old.loads, new.loads)))
    table.replace_days(
        joined_df.withColumn("new", when(is_unapplied, new)).select(
            *join_keys, *intervals.merge_moments(old, new), merged_loads.alias("loads")
        )
    )
    write_document(
        spark, marker_path, {"days": [day.isoformat() for day in affected_days]}
    )


def read_interval_statistics(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the statistics accumulated by ``merge_interval_statistics`` across all loads."""
    variance = try_divide("squared_deviations", col("volume") - 1)
    stored_df = DayPartitionedTable(f"{store_dir}/statistics", _STATISTICS_FIELDS).read(
        spark
    )
    return stored_df.select(
        *intervals.INTERVAL_KEYS,
        *intervals.COUNT_COLUMNS,
        "avg_velocity",
        sqrt(variance).alias("stddev_velocity"),
    )
