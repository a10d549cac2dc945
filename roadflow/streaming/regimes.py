"""Streaming jobs that update the daily profile and the centroids of the traffic regimes."""

import datetime as dt
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    get,
    lit,
    stddev_samp,
)
from pyspark.sql.streaming import DataStreamWriter

from roadflow import road
from roadflow.functions import clock
from roadflow.functions.columns import create_literal_df
from roadflow.functions.measures import is_valid_measurement, travel_time
from roadflow.models import kmeans
from roadflow.operators import csv_records
from roadflow.operators.features import filter_usable_rows, with_fixed_regime
from roadflow.operators.intervals import with_slot
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import cached, run_concurrently
from roadflow.schemas import TABLE_SCHEMAS
from roadflow.sources.files import read_json_document, write_document
from roadflow.streaming import sinks
from roadflow.streaming.landing import MAX_OUT_OF_ORDER_MINUTES

HALF_LIFE_HOURS = 7 * 24

_MICROS_PER_HOUR = 3_600_000_000
_STEPS_PER_LOG_UNIT = 64

_PROFILE_KEY = ["interval_index", "cluster_num"]
_PROFILE_FIELDS = {
    "interval_index": "int",
    "cluster_num": "int",
    "frequency": "bigint",
    "mean_time": "double",
    "stddev_time": "double",
}
_LABELLED_FIELDS = {
    "reading_id": "bigint",
    "received_at": "timestamp_ntz",
    "sensor_id": "bigint",
    "datetime": "timestamp_ntz",
    "velocity": "double",
    "travel_time": "double",
    "cluster_num": "int",
    "centre_vel": "double",
    "centre_time": "double",
}


def track_daily_files(lines: DataFrame, output: str) -> DataStreamWriter:
    """Update the network-wide regime profile per slot from a stream of daily CSV lines.

    The state is one row per slot and regime, so there is no watermark and late files are kept.
    """
    profile_df = (
        with_slot(with_fixed_regime(filter_usable_rows(csv_records.parse_lines(lines))))
        .groupBy(*_PROFILE_KEY)
        .agg(
            count("*").alias("frequency"),
            avg("travel_time").alias("mean_time"),
            stddev_samp("travel_time").alias("stddev_time"),
        )
    )
    return sinks.publish_updates(
        profile_df, output, _PROFILE_KEY, lit(dt.date(1970, 1, 1))
    )


def read_daily_profile(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest profile published by ``track_daily_files``."""
    return sinks.read_latest(spark, output, _PROFILE_FIELDS, _PROFILE_KEY)


def _build_features(speeds: np.ndarray) -> np.ndarray:
    return np.column_stack([speeds, 60 * road.DEFAULT_ROAD_CONFIG.miles / speeds])


@dataclass(frozen=True)
class MovingRegimes:
    """Streaming k-means state: sums of [velocity, travel_time, vehicles] per regime, slowest first.

    ``earlier`` holds the decayed sums of arrivals before ``hour``; ``current`` holds that hour's sums.
    """

    hour: int
    earlier: list[list[float]]
    current: list[list[float]]

    @classmethod
    def starting(cls, hour: int) -> "MovingRegimes":
        zeros = np.zeros((road.REGIME_COUNT, 3)).tolist()
        return cls(hour, zeros, zeros)

    def centres(self) -> np.ndarray:
        """Return the centroids in effect during ``hour``.

        Each includes one typical vehicle as a prior, so a regime with no traffic reverts to it.
        """
        sums = np.array(self.earlier)
        return (sums[:, :2] + _build_features(np.array(road.REGIME_SPEEDS_MPH))) / (
            sums[:, 2:] + 1
        )

    def at(self, hour: int, half_life_hours: float) -> "MovingRegimes":
        """Return the state advanced to ``hour``. Late arrivals count toward the current hour."""
        if hour <= self.hour:
            return self
        decayed_sums = np.add(self.earlier, self.current) * 0.5 ** (
            (hour - self.hour) / half_life_hours
        )
        advanced = MovingRegimes(
            hour, decayed_sums.tolist(), np.zeros_like(decayed_sums).tolist()
        )
        return MovingRegimes(
            hour,
            decayed_sums[advanced.centres()[:, 0].argsort()].tolist(),
            advanced.current,
        )

    def joined_by(self, cells: np.ndarray) -> "MovingRegimes":
        """Add each [speed cell, *sums] row to the regime nearest to the cell's midpoint."""
        midpoints = _build_features(np.exp((cells[:, 0] + 0.5) / _STEPS_PER_LOG_UNIT))
        assignments = np.linalg.norm(
            midpoints[:, None] - self.centres(), axis=2
        ).argmin(axis=1)
        current_sums = np.array(self.current)
        np.add.at(current_sums, assignments, cells[:, 1:])
        return MovingRegimes(self.hour, self.earlier, current_sums.tolist())


def _label_by_hour(
    vehicles_df: DataFrame, regimes: MovingRegimes | None, half_life_hours: float
) -> tuple[DataFrame, MovingRegimes | None]:
    """Label a batch by arrival hour. Each hour aggregates to a few hundred speed cells at most."""
    speed_cell = kmeans.grid_cell("velocity", _STEPS_PER_LOG_UNIT)
    cell_sums_df = vehicles_df.groupBy("hour", speed_cell).agg(
        *map(F.sum, kmeans.POINT), count("*")
    )
    hourly_centroids = []
    for hour, cells in groupby(sorted(cell_sums_df.collect()), lambda row: row.hour):
        regimes = (regimes or MovingRegimes.starting(hour)).at(hour, half_life_hours)
        hourly_centroids.append(
            (
                hour,
                [
                    dict(zip(kmeans.POINT, centroid))
                    for centroid in regimes.centres().tolist()
                ],
            )
        )
        regimes = regimes.joined_by(np.array([row[1:] for row in cells]))
    fields = {
        "hour": "bigint",
        "centres": "array<struct<velocity double, travel_time double>>",
    }
    centroids_df = create_literal_df(vehicles_df.sparkSession, fields, hourly_centroids)
    joined_df = vehicles_df.join(broadcast(centroids_df), "hour")
    assigned_centroid = get("centres", col("cluster_num"))
    labelled_df = kmeans.with_nearest(
        joined_df, col("centres"), road.REGIME_COUNT
    ).withColumns(
        {
            "centre_vel": assigned_centroid.velocity,
            "centre_time": assigned_centroid.travel_time,
        }
    )
    return labelled_df.select(*_LABELLED_FIELDS), regimes


def track_regimes(
    feed_df: DataFrame,
    output: str,
    half_life_hours: float = HALF_LIFE_HOURS,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> DataStreamWriter:
    """Label live vehicles using streaming k-means with exponential decay of older traffic.

    Centroids are updated at each full hour of arrival time, and vehicles are labelled with those
    from earlier hours, so labels do not depend on batch boundaries or restarts. Every distinct
    reading with a valid speed is labelled regardless of age; the rest go to ``<output>/quarantine``.
    """
    is_valid = (
        is_valid_measurement("velocity") & is_valid_measurement("travel_time")
    ).eqNullSafe(True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        saved_state = read_json_document(
            spark, f"{output}/centres/{(batch_id - 1) % 2}"
        )
        with cached(batch_df) as readings_df:
            previous_regimes = MovingRegimes(**saved_state) if saved_state else None
            labelled_df, updated_regimes = _label_by_hour(
                readings_df.filter(is_valid), previous_regimes, half_life_hours
            )
            reason = lit("bad_velocity").alias("reason")
            rejected_df = readings_df.filter(~is_valid).select(
                *TABLE_SCHEMAS["sensor_feed"], reason
            )
            new_state = asdict(updated_regimes) if updated_regimes else None
            run_concurrently(
                spark,
                lambda: sinks.write_batch(labelled_df, batch_id, output),
                lambda: sinks.write_batch(rejected_df, batch_id, output, "quarantine"),
                lambda: write_document(
                    spark, f"{output}/centres/{batch_id % 2}", new_state
                ),
            )

    deduplicated_df = (
        feed_df.withColumn("received_instant", clock.as_instant("received_at"))
        .withWatermark("received_instant", f"{MAX_OUT_OF_ORDER_MINUTES} minutes")
        .dropDuplicates(["reading_id", "received_instant"])
    )
    derived_columns = {
        "hour": floor(clock.to_micros("received_at") / _MICROS_PER_HOUR),
        "datetime": clock.interval_start("passed_at"),
        "travel_time": travel_time(stretch=stretch),
    }
    return sinks.for_each_batch(
        deduplicated_df.withColumns(derived_columns), output, process_batch
    )


def read_tracked_regimes(spark: SparkSession, output: str) -> DataFrame:
    """Read the vehicles labelled by ``track_regimes``, each with its centroid at labelling time."""
    return sinks.read_rows(spark, output, _LABELLED_FIELDS)
