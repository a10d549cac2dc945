"""Traffic measures of one vehicle, and the aggregates that the reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    element_at,
    lit,
    size,
    sqrt,
    stddev_samp,
    try_divide,
)

from roadflow import road
from roadflow.functions.columns import ColumnOrName, to_column, typed_literal
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig


def is_valid_measurement(value: ColumnOrName) -> Column:
    """Whether a speed or a travel time is finite and positive. NaN sorts above infinity."""
    value = to_column(value)
    return (value > 0) & (value < float("inf"))


def is_speeding(
    velocity: ColumnOrName = "velocity", stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> Column:
    """Whether the speed counts as speeding."""
    return to_column(velocity) >= stretch.speeding_mph


def is_accident(code: ColumnOrName = "accident") -> Column:
    """Whether the code records a crash. Codes other than 1 do not."""
    return to_column(code) == 1


def travel_time(
    velocity: ColumnOrName = "velocity", stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> Column:
    """Minutes needed for the stretch at this speed; null at a standstill."""
    return try_divide(lit(60.0), velocity) * stretch.miles


def fixed_regime(velocity: ColumnOrName = "velocity") -> Column:
    """The traffic regime by the standard speed cuts."""
    return sum(
        (to_column(velocity) >= cut).cast("int") for cut in road.REGIME_THRESHOLDS_MPH
    )


def speed_band(
    velocity: ColumnOrName = "velocity", stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> Column:
    """The speed band, from 1. A speed on a cut belongs to the lower band."""
    velocity, cuts = to_column(velocity), stretch.band_cuts
    if isinstance(cuts, Column):
        return 1 + size(F.filter(cuts, lambda cut: velocity > cut))
    return sum(((velocity > cut).cast("int") for cut in cuts), lit(1))


def band_risk(band: ColumnOrName, stretch: RoadConfig = DEFAULT_ROAD_CONFIG) -> Column:
    """The chance that a vehicle in a speed band crashes on the stretch."""
    accidents = element_at(
        typed_literal(stretch.band_risks, "array<double>"), to_column(band)
    )
    return (
        accidents
        / road.BAND_RISK_DENOMINATOR
        * (stretch.miles / DEFAULT_ROAD_CONFIG.miles)
    )


def fourth_root(value: ColumnOrName) -> Column:
    """The scale on which speed and travel time are close to linear in each other."""
    return sqrt(sqrt(value))


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part`` as a percentage of ``whole``; null if that is 0."""
    return try_divide(to_column(part) * 100.0, whole)


def accident_rate(
    accidents: ColumnOrName,
    vehicles: ColumnOrName,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> Column:
    """Accidents per million vehicle miles; null without vehicles."""
    return try_divide(accidents, to_column(vehicles) * stretch.miles / 1_000_000)


def traffic_count_aggregates(stretch: RoadConfig = DEFAULT_ROAD_CONFIG) -> list[Column]:
    """Aggregates of an interval's vehicles: volume, speeders, accidents and mean speed."""
    return [
        count("*").alias("volume"),
        count_if(is_speeding(stretch=stretch)).alias("speeders"),
        count_if(is_accident()).alias("accidents"),
        avg("velocity").alias("avg_velocity"),
    ]


def speed_and_time_aggregates() -> list[Column]:
    """Aggregates for the mean, sample deviation and extremes of speed and of travel time."""
    return [
        avg("velocity").alias("mean_vel"),
        avg("travel_time").alias("mean_time"),
        stddev_samp("velocity").alias("stddev_vel"),
        stddev_samp("travel_time").alias("stddev_time"),
        F.min("velocity").alias("min_vel"),
        F.max("velocity").alias("max_vel"),
        F.min("travel_time").alias("min_time"),
        F.max("travel_time").alias("max_time"),
    ]
