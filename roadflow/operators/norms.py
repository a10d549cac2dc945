"""Compare observed traffic with the road agency's norms for each period of the day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    try_divide,
    try_element_at,
)

from roadflow.functions import clock
from roadflow.functions.columns import typed_literal, weighted_mean
from roadflow.functions.measures import (
    band_risk,
    is_accident,
    is_valid_measurement,
    speed_band,
)
from roadflow.operators.incidents import tag_incident_impact
from roadflow.operators.intervals import (
    INTERVAL_KEYS,
    aggregate_by_interval,
    with_slot,
    with_table_timestamp,
)
from roadflow.operators.joins import skew_safe_join
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig


def tag_day_period(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the name and norms of the period that contains each row's ``datetime``.

    Periods are first exploded into slots (at most 192 rows), which makes this an equi-join.
    """
    period_slots = (
        periods.withColumn("interval_index", explode(clock.all_slots()))
        .filter(col("interval_index").between(col("slot_lo"), col("slot_hi")))
        .drop("slot_lo", "slot_hi", "type_shares")
    )
    keyed_df = with_slot(df).withColumn("weekday", clock.is_weekday("datetime"))
    return skew_safe_join(keyed_df, period_slots, ["weekday", "interval_index"])


def explode_planned_shares(periods: DataFrame) -> DataFrame:
    """Explode the planned vehicle mix into one row per ``period_name`` and ``vehicle_type``."""
    shares = periods.select("period_name", inline("type_shares"))
    return shares.withColumnRenamed("share", "planned_share")


def day_period_summary(stats: DataFrame, periods: DataFrame) -> DataFrame:
    """Summarize volume, speed and accidents per sensor and period from ``interval_stats``."""
    minutes_with_traffic = count("*") * clock.SLOT_MINUTES
    return (
        tag_day_period(stats, periods)
        .groupBy("sensor_id", "period_name")
        .agg(
            count("*").alias("intervals"),
            F.sum("volume").alias("vehicles"),
            (F.sum("volume") / minutes_with_traffic).alias("vehicles_per_minute"),
            weighted_mean("avg_velocity", "volume").alias("mean_velocity"),
            F.sum("speeders").alias("speeders"),
            F.sum("accidents").alias("accidents"),
        )
    )


def vehicle_mix(passages: DataFrame, periods: DataFrame) -> DataFrame:
    """Return observed and planned shares per period for every vehicle type present in either."""
    # Table names are shared across sensors, so aggregating first means each name is parsed and
    # matched to a period only once per vehicle type.
    counts = (
        passages.filter(is_valid_measurement("velocity"))
        .groupBy("table_name", "vehicle_type")
        .count()
    )
    observed = (
        tag_day_period(with_table_timestamp(counts), periods)
        .groupBy("period_name", "vehicle_type")
        .agg(F.sum("count").alias("vehicles"))
    )
    period_total = F.sum("vehicles").over(Window.partitionBy("period_name"))
    return (
        observed.join(
            explode_planned_shares(periods), ["period_name", "vehicle_type"], "full"
        )
        .fillna({"vehicles": 0})
        .select(
            "period_name",
            "vehicle_type",
            "vehicles",
            try_divide("vehicles", period_total).alias("observed_share"),
            coalesce("planned_share", lit(0.0)).alias("planned_share"),
        )
    )


def speed_band_risk(
    vehicles: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Return observed and expected accident counts per sensor and speed band."""
    return (
        vehicles.groupBy("sensor_id", speed_band(stretch=stretch).alias("band"))
        .agg(count("*").alias("vehicles"), count_if(is_accident()).alias("accidents"))
        .withColumn("risk", band_risk("band", stretch))
        .withColumn("expected_accidents", col("vehicles") * col("risk"))
    )


def with_expected_conditions(
    type_stats: DataFrame,
    incidents: DataFrame,
    periods: DataFrame,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> DataFrame:
    """Add the expected volume and speed to ``vehicles`` counts per interval and vehicle type.

    Lane closures reduce both values; a volume over capacity reduces the expected speed further.
    """
    type_stats = type_stats.withColumn(
        "volume", F.sum("vehicles").over(Window.partitionBy(*INTERVAL_KEYS))
    )
    # Divide by the lane count last to keep the volume exact; 1/3 is inexact in floating point.
    lane_volume = col("open_lanes") * col("vehicles_per_minute") * clock.SLOT_MINUTES
    congestion_factor = least(lit(1.0), stretch.capacity / col("volume"))
    class_speeds = typed_literal(stretch.class_speeds, "map<string, double>")
    free_speed = try_element_at(class_speeds, "vehicle_type") * col("speed_multiplier")
    return tag_day_period(
        tag_incident_impact(type_stats, incidents, stretch), periods
    ).withColumns(
        {
            "expected_volume": floor(lane_volume / stretch.lanes),
            "congestion_factor": congestion_factor,
            "expected_velocity": free_speed * col("lane_factor") * congestion_factor,
        }
    )


def aggregate_by_vehicle_type(passages: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``vehicles``, ``mean_velocity`` and any extra aggregates per interval and type."""
    base_aggregates = count("*").alias("vehicles"), avg("velocity").alias(
        "mean_velocity"
    )
    return aggregate_by_interval(
        passages, *base_aggregates, *aggregates, by=["vehicle_type"]
    )


def expected_conditions(
    passages: DataFrame,
    incidents: DataFrame,
    periods: DataFrame,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> DataFrame:
    """Return the expected and observed volume and speed per interval and vehicle type."""
    return with_expected_conditions(
        aggregate_by_vehicle_type(passages), incidents, periods, stretch
    ).select(
        *INTERVAL_KEYS,
        "vehicle_type",
        "volume",
        "mean_velocity",
        "lane_factor",
        "expected_volume",
        "congestion_factor",
        "expected_velocity",
    )
