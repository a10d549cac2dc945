"""Assess a network of roads in a single run, using a separate configuration for each road.

A road *registry* has one row per ``sensor_id`` and columns for any subset of ``RoadConfig`` fields.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, when

from roadflow.functions import measures
from roadflow.functions.columns import typed_literal, weighted_mean
from roadflow.operators.incidents import get_distinct_closures
from roadflow.operators.joins import broadcast_if_small, skew_safe_join
from roadflow.operators.norms import aggregate_by_vehicle_type, with_expected_conditions
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig

ROAD_REGISTRY_FIELDS = {
    "miles": "double",
    "lanes": "int",
    "speed_limit": "int",
    "speeding_mph": "double",
    "capacity": "int",
    "band_cuts": "array<double>",
    "band_risks": "array<double>",
    "class_speeds": "map<string, double>",
}


def road_config_from_columns() -> RoadConfig:
    """Return a per-row ``RoadConfig`` that references the columns added by ``with_road_config``."""
    return RoadConfig(**{name: col(name) for name in ROAD_REGISTRY_FIELDS})


def with_road_config(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each row's road configuration, filling missing values from ``DEFAULT_ROAD_CONFIG``."""
    joined = skew_safe_join(df, registry, ["sensor_id"], "left")
    config_cols = {}
    for name, value in asdict(DEFAULT_ROAD_CONFIG).items():
        default = typed_literal([value], f"array<{ROAD_REGISTRY_FIELDS[name]}>")[0]
        overrides = (
            [col(name).cast(ROAD_REGISTRY_FIELDS[name])]
            if name in registry.columns
            else []
        )
        config_cols[name] = coalesce(*overrides, default)
    return joined.withColumns(config_cols)


def assess_roads(
    passages: DataFrame, reports: DataFrame, periods: DataFrame, registry: DataFrame
) -> DataFrame:
    """Summarize each road's accidents, speeding, travel time, congestion and expected values.

    Raises ValueError if the registry contains a duplicate ``sensor_id``.
    """
    if not registry.groupBy("sensor_id").count().filter("count > 1").isEmpty():
        raise ValueError("The register lists a sensor more than once.")
    provided_fields = [
        name for name in ROAD_REGISTRY_FIELDS if name in registry.columns
    ]
    registry, road_config = (
        broadcast_if_small(registry.select("sensor_id", *provided_fields)),
        road_config_from_columns(),
    )

    type_stats = aggregate_by_vehicle_type(
        with_road_config(passages, registry),
        count_if(measures.is_accident()).alias("accidents"),
        count_if(measures.is_speeding(stretch=road_config)).alias("speeders"),
        F.sum(measures.travel_time(stretch=road_config)).alias("minutes"),
        F.sum(
            measures.band_risk(measures.speed_band(stretch=road_config), road_config)
        ).alias("risk"),
    )
    closures = get_distinct_closures(with_road_config(reports, registry), road_config)
    over_capacity_interval = when(col("volume") > road_config.capacity, col("datetime"))
    vehicles = F.sum("vehicles")
    return (
        with_expected_conditions(
            with_road_config(type_stats, registry), closures, periods, road_config
        )
        .groupBy("sensor_id", "miles", "lanes", "speed_limit")
        .agg(
            vehicles.alias("vehicles"),
            measures.accident_rate(F.sum("accidents"), vehicles, road_config).alias(
                "accident_rate"
            ),
            measures.percentage(F.sum("speeders"), vehicles).alias("speeding_pct"),
            (F.sum("minutes") / vehicles).alias("mean_travel_time"),
            count_distinct(over_capacity_interval).alias("crowded_intervals"),
            F.sum("risk").alias("expected_accidents"),
            weighted_mean("expected_velocity", "vehicles").alias("expected_velocity"),
        )
    )
