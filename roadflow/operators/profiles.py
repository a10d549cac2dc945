"""Historical time-of-day profiles for each road, used as input to the forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    map_from_entries,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from roadflow import road
from roadflow.operators.choices import choice_table
from roadflow.operators.features import interval_volume
from roadflow.operators.intervals import INTERVAL_KEYS, SLOT_KEYS, with_day, with_slot
from roadflow.operators.joins import skew_safe_join
from roadflow.operators.summaries import volume_distribution
from roadflow.runtime import checkpoint


def volume_profile(history: DataFrame) -> DataFrame:
    """Return the vehicle-weighted mean and stddev (0 if undefined) of volume per sensor and slot."""
    return _profile_from_intervals(interval_volume(history))


def _profile_from_intervals(intervals: DataFrame) -> DataFrame:
    distribution = volume_distribution(intervals)
    return distribution.select(*SLOT_KEYS, "mean_volume", "stddev_volume").fillna(
        {"stddev_volume": 0}
    )


def cluster_slot_profile(labelled: DataFrame) -> DataFrame:
    """Compute each regime's frequency, share and travel time moments per sensor and slot."""
    slot_total = F.sum("frequency").over(Window.partitionBy(*SLOT_KEYS))
    return (
        with_slot(labelled)
        .groupBy(*SLOT_KEYS, "cluster_num")
        .agg(
            count("*").alias("frequency"),
            avg("travel_time").alias("mean_cluster_time"),
            stddev_samp("travel_time").alias("stddev_cluster_time"),
        )
        .select(
            *SLOT_KEYS,
            "cluster_num",
            "frequency",
            slot_total.alias("sum_counts"),
            (col("frequency") / slot_total).alias("cluster_percentages"),
            "mean_cluster_time",
            "stddev_cluster_time",
        )
    )


def log_time_moments(labelled: DataFrame) -> DataFrame:
    """Compute the moments of log travel time in each sensor's congested regime, across all slots."""
    log_time = when(col("cluster_num") == road.CONGESTED_REGIME, log("travel_time"))
    return labelled.groupBy("sensor_id").agg(
        count(log_time).alias("count"),
        avg(log_time).alias("mean_log_time"),
        stddev_samp(log_time).alias("stddev_log_time"),
    )


def regime_time_profile(labelled: DataFrame) -> DataFrame:
    """Return regime frequency and travel time per slot for sampling; stddev is 0 for one vehicle."""
    return cluster_slot_profile(labelled).select(
        *SLOT_KEYS,
        "cluster_num",
        "frequency",
        col("mean_cluster_time").alias("mean_time"),
        coalesce("stddev_cluster_time", lit(0.0)).alias("stddev_time"),
    )


def congested_time_profile(labelled: DataFrame) -> DataFrame:
    """Return each sensor's ``log_time_moments`` for sampling; stddev is 0 for one vehicle."""
    return log_time_moments(labelled).drop("count").fillna({"stddev_log_time": 0})


def build_slot_profiles(labelled: DataFrame) -> DataFrame:
    """Build the forecast's sampling parameters, one row per sensor and slot with historical data.

    Regimes are nested in each row so that vehicles can be sampled without a join. The input is
    scanned once, and the standard deviation for a single vehicle is 0.
    """
    grouping_sets = [
        INTERVAL_KEYS,
        [*SLOT_KEYS, "cluster_num"],
        ["sensor_id", "cluster_num"],
    ]
    moments = []
    for name, value in {
        "time": col("travel_time"),
        "log_time": log("travel_time"),
    }.items():
        stddev = coalesce(stddev_samp(value), lit(0.0))
        moments += [avg(value).alias(f"mean_{name}"), stddev.alias(f"stddev_{name}")]
    grouped = with_slot(labelled).groupingSets(
        grouping_sets, *INTERVAL_KEYS, "interval_index", "cluster_num"
    )
    totals = checkpoint(grouped.agg(count("*").alias("frequency"), *moments))

    all_slot_totals = totals.filter(col("interval_index").isNull())
    return join_profiles(
        _profile_from_intervals(
            totals.dropna(subset="datetime").withColumnRenamed("frequency", "volume")
        ),
        totals.dropna(subset="interval_index"),
        all_slot_totals.filter(col("cluster_num") == road.CONGESTED_REGIME),
    )


def join_profiles(
    volumes: DataFrame,
    regimes: DataFrame,
    congestion: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``volume_profile``, ``regime_time_profile`` and ``congested_time_profile`` per slot."""
    slot_keys = [*by, *SLOT_KEYS]
    sensor_keys = [*by, "sensor_id"]
    regime_times = regimes.select(
        *slot_keys, "cluster_num", "frequency", "mean_time", "stddev_time"
    )
    return volumes.join(
        choice_table(regime_times, slot_keys, "cluster_num", "frequency"), slot_keys
    ).join(
        congestion.select(*sensor_keys, "mean_log_time", "stddev_log_time"),
        sensor_keys,
        "left",
    )


def attach_slot_profiles(vehicles: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the historical volume, regime share and regime travel time to each vehicle.

    Values are joined on sensor and slot, and are null where there is no historical data.
    """
    regime_stats = struct("cluster_percentages", "mean_cluster_time")
    regimes = (
        cluster_slot_profile(labelled)
        .groupBy(*SLOT_KEYS)
        .agg(
            map_from_entries(collect_list(struct("cluster_num", regime_stats))).alias(
                "regimes"
            )
        )
    )
    profiles = volume_profile(labelled).join(regimes, SLOT_KEYS)
    vehicle_regime = try_element_at("regimes", "cluster_num")
    return skew_safe_join(with_slot(vehicles), profiles, SLOT_KEYS, "left").select(
        *vehicles.columns,
        "mean_volume",
        vehicle_regime.cluster_percentages.alias("cluster_share"),
        vehicle_regime.mean_cluster_time.alias("mean_cluster_time"),
    )


def backtest_volume_profile(history: DataFrame) -> DataFrame:
    """Hold out each sensor's last day and report errors for vehicle and interval weighting."""
    intervals = with_day(interval_volume(history))
    last_days = (
        with_day(history).groupBy("sensor_id").agg(F.max("day").alias("last_day"))
    )
    joined = skew_safe_join(intervals, last_days, ["sensor_id"])
    profile = volume_distribution(joined.filter(col("day") < col("last_day"))).select(
        *SLOT_KEYS,
        col("mean_volume").alias("vehicle"),
        col("interval_mean").alias("interval"),
    )
    predictions = skew_safe_join(
        with_slot(joined.filter(col("day") == col("last_day"))), profile, SLOT_KEYS
    )
    weightings = ["vehicle", "interval"]
    error = col("predicted") - col("volume")
    return (
        predictions.unpivot(
            ["sensor_id", "volume"], weightings, "weighting", "predicted"
        )
        .groupBy("sensor_id", "weighting")
        .agg(
            count("*").alias("intervals"),
            F.sum("volume").alias("actual_total"),
            F.sum("predicted").alias("predicted_total"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
