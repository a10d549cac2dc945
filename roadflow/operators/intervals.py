"""Aggregate vehicle passages into 15-minute intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    var_pop,
)

from roadflow import road
from roadflow.functions import clock
from roadflow.functions.measures import (
    fixed_regime,
    is_valid_measurement,
    traffic_count_aggregates,
    travel_time,
)
from roadflow.operators.projection import with_column_no_pushdown
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig

# Grouping and join keys shared by the operators.
TABLE_KEYS = ["sensor_id", "table_name"]
INTERVAL_KEYS = ["sensor_id", "datetime"]
SLOT_KEYS = ["sensor_id", "interval_index"]
SENSOR_DAY_KEYS = ["sensor_id", "day"]

COUNT_COLUMNS = ["volume", "speeders", "accidents"]


def with_table_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``table_name`` into ``datetime`` and drop rows whose name is malformed."""
    parsed = with_column_no_pushdown(
        df, "datetime", clock.parse_interval_name("table_name")
    )
    return parsed.filter(col("datetime").isNotNull())


def with_slot(df: DataFrame) -> DataFrame:
    """Add ``interval_index``, the time-of-day slot of ``datetime``."""
    return df.withColumn("interval_index", clock.interval_index("datetime"))


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``, the date of ``datetime``."""
    return df.withColumn("day", clock.date_of("datetime"))


def filter_usable_passages(passages: DataFrame) -> DataFrame:
    """Keep raw passages with a well-formed table name and a valid speed, and add ``datetime``."""
    return with_table_timestamp(passages.filter(is_valid_measurement("velocity")))


def aggregate_by_interval(
    passages: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate usable passages per interval. Table names are parsed per group, not per row."""
    aggregated = (
        passages.filter(is_valid_measurement("velocity"))
        .groupBy(*TABLE_KEYS, *by)
        .agg(*aggregates)
    )
    return with_table_timestamp(aggregated)


def interval_stats(
    passages: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Compute statistics per non-empty interval, the base table for the exploration reports."""
    return aggregate_by_interval(
        passages,
        *traffic_count_aggregates(stretch),
        avg(travel_time(stretch=stretch)).alias("avg_travel_time"),
        count_if(fixed_regime() == road.CONGESTED_REGIME).alias("slow_vehicles"),
    )


def listed_interval_stats(
    passages: DataFrame, tables: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Compute ``interval_stats`` for exactly the given ``tables``; empty ones get counts of 0."""
    stats = interval_stats(passages, stretch).drop("datetime")
    return tables.join(stats, TABLE_KEYS, "left").fillna(0, COUNT_COLUMNS)


def fill_missing_slots(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pad each group to all 96 slots with nulls. Expects at most one row per group and slot."""
    value_cols = [name for name in df.columns if name not in (*by, "interval_index")]
    entries = collect_list(struct("interval_index", struct(*value_cols)))
    return (
        df.groupBy(*by)
        .agg(map_from_entries(entries).alias("slots"))
        .withColumn("interval_index", explode(clock.all_slots()))
        .withColumn("found", try_element_at("slots", "interval_index"))
        .select(*by, "interval_index", "found.*")
    )


def fill_empty_intervals(readings: DataFrame) -> DataFrame:
    """Return volume and mean speed for all 96 intervals of every sensor-day that has a reading."""
    slot_stats = readings.groupBy(
        "sensor_id",
        clock.date_of("passed_at").alias("day"),
        clock.interval_index("passed_at").alias("interval_index"),
    ).agg(count("*").alias("volume"), avg("velocity").alias("avg_velocity"))
    return fill_missing_slots(slot_stats, SENSOR_DAY_KEYS).select(
        "sensor_id",
        clock.slot_start("day", "interval_index").alias("datetime"),
        coalesce("volume", lit(0)).alias("volume"),
        "avg_velocity",
    )


def interval_moments(
    passages: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Compute mergeable interval statistics, including the sum of squared speed deviations."""
    squared_deviations = (var_pop("velocity") * count("*")).alias("squared_deviations")
    return aggregate_by_interval(
        passages, *traffic_count_aggregates(stretch), squared_deviations
    ).drop("table_name")


def merge_moments(left: Column, right: Column) -> list[Column]:
    """Merge two ``interval_moments`` structs, either of which may be null.

    Uses the pairwise update of Chan, Golub and LeVeque (1979), which is numerically stable when
    the speeds in an interval are nearly equal.
    """

    def sum_field(name: str) -> Column:
        return coalesce(left[name], lit(0)) + coalesce(right[name], lit(0))

    delta = right.avg_velocity - left.avg_velocity
    right_weight = right.volume / sum_field("volume")
    mean = left.avg_velocity + delta * right_weight
    between_group_ss = coalesce(delta * delta * left.volume * right_weight, lit(0.0))
    return [
        *[sum_field(name).alias(name) for name in COUNT_COLUMNS],
        coalesce(mean, left.avg_velocity, right.avg_velocity).alias("avg_velocity"),
        (sum_field("squared_deviations") + between_group_ss).alias(
            "squared_deviations"
        ),
    ]
