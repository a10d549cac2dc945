"""Summary aggregations over observed or forecast vehicle rows.

``by`` lists the outer grouping keys, so that a single pass covers all sensors and scenarios.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    sin,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from roadflow.functions.clock import slot_angle
from roadflow.functions.measures import (
    is_accident,
    is_speeding,
    speed_and_time_aggregates,
)
from roadflow.operators.intervals import with_slot
from roadflow.operators.joins import broadcast_if_small, skew_safe_join
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.schemas import RESULT_SCHEMAS

SENSOR_KEYS = ("sensor_id",)
SCENARIO_KEYS = ("sensor_id", "scenario")


def _regime_statistics(stretch: RoadConfig) -> list[Column]:
    speeders_count = count_if(is_speeding(stretch=stretch)).alias("speeders_count")
    return [F.count("*").alias("count"), speeders_count, *speed_and_time_aggregates()]


def cluster_summary(
    df: DataFrame,
    by: Sequence[str] = SENSOR_KEYS,
    stretch: RoadConfig = DEFAULT_ROAD_CONFIG,
) -> DataFrame:
    """Compute vehicle and speeder counts and speed and travel time statistics per regime."""
    return df.groupBy(*by, "cluster_num").agg(*_regime_statistics(stretch))


def time_of_day_summary(
    df: DataFrame, category_col: str, by: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Compute counts and speed and travel time statistics per slot and category (type or regime)."""
    return (
        with_slot(df)
        .groupBy(*by, "interval_index", category_col)
        .agg(F.count("*").alias("count"), *speed_and_time_aggregates())
    )


def cluster_frequencies(df: DataFrame, by: Sequence[str] = SENSOR_KEYS) -> DataFrame:
    """Count vehicles per regime and slot."""
    return (
        with_slot(df)
        .groupBy(*by, "cluster_num", "interval_index")
        .agg(F.count("*").alias("frequency"))
    )


def accident_details(
    df: DataFrame, category_col: str, by: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Return the timestamp, speed and ``category_col`` of every vehicle that had an accident."""
    return df.filter(is_accident()).select(*by, "datetime", "velocity", category_col)


def volume_distribution(
    intervals: DataFrame, by: Sequence[str] = SENSOR_KEYS
) -> DataFrame:
    """Compute volume moments per slot from one row per interval (see ``interval_volume``).

    ``mean_volume`` and ``stddev_volume`` weight each interval by its volume, so they describe what
    the average vehicle experiences. ``interval_mean`` and ``interval_stddev`` are unweighted.
    """
    slot_stats = (
        with_slot(intervals)
        .groupBy(*by, "interval_index")
        .agg(
            *volume_power_sums(),
            F.count("*").alias("intervals"),
            avg("volume").alias("interval_mean"),
            stddev_samp("volume").alias("interval_stddev"),
        )
    )
    unweighted_cols = ["interval_mean", "interval_stddev"]
    return slot_stats.select(
        *by, "interval_index", "count", "intervals", *volume_moments(), *unweighted_cols
    )


def volume_power_sums() -> list[Column]:
    """Return exact power sums of interval volumes, which are additive across days."""
    volume = col("volume").cast("decimal(19, 0)")
    return [
        F.sum("volume").alias("count"),
        F.sum(volume * volume).alias("squares"),
        F.sum(volume * volume * volume).alias("cubes"),
    ]


def volume_moments() -> list[Column]:
    """Derive ``mean_volume`` and ``stddev_volume`` from the ``volume_power_sums`` columns."""
    # Centre the power sums on the integer part of the mean using exact arithmetic. In floating
    # point, catastrophic cancellation would erase the variance of a busy road with steady volumes.
    count, squares = col("count"), col("squares")
    mean_floor = expr("squares div count")
    remainder = squares % count
    mean_frac = remainder.cast("double") / count
    shifted_sum_squares = (col("cubes") - mean_floor * (squares + remainder)).cast(
        "double"
    )
    variance = try_divide(
        shifted_sum_squares - count * mean_frac * mean_frac, count - 1
    )
    return [
        (mean_floor + mean_frac).alias("mean_volume"),
        sqrt(variance).alias("stddev_volume"),
    ]


def build_volume_dataset(intervals: DataFrame) -> DataFrame:
    """Build a result set's ``volume_distribution`` dataset from per-scenario interval volumes."""
    angle = slot_angle("interval_index")
    return (
        volume_distribution(intervals, SCENARIO_KEYS)
        .withColumn(
            "time_vector", array(F.round(cos(angle), 9), F.round(sin(angle), 9))
        )
        .select(*SCENARIO_KEYS, *RESULT_SCHEMAS["volume_distribution"])
    )


def aggregate_scenario_totals(
    forecast: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Aggregate each sensor and scenario by regime, by slot and regime, and by interval in one pass.

    The interval level has by far the most groups, so it is only counted. Native grouping sets
    would shuffle every statistic for that level too.
    """
    key_cols = ["interval_index", "cluster_num", "datetime"]
    measure_cols = ["velocity", "travel_time"]

    def build_grouping_set(*included_cols: str) -> Column:
        fields = [
            when(lit(name in included_cols), col(name)).alias(name)
            for name in key_cols + measure_cols
        ]
        return struct(*fields)

    grouping_sets = array(
        build_grouping_set("cluster_num", *measure_cols),
        build_grouping_set("interval_index", "cluster_num", *measure_cols),
        build_grouping_set("datetime"),
    )
    exploded_df = with_slot(forecast).select(*SCENARIO_KEYS, inline(grouping_sets))
    return exploded_df.groupBy(*SCENARIO_KEYS, *key_cols).agg(
        *_regime_statistics(stretch)
    )


def build_scenario_datasets(totals: DataFrame) -> dict[str, DataFrame]:
    """Build a result set's four aggregate datasets from ``aggregate_scenario_totals`` of usable rows."""
    has_slot = col("interval_index").isNotNull()
    has_time = col("datetime").isNotNull()
    datasets = {
        "cluster_summary": totals.filter(~has_slot & ~has_time),
        "time_distribution": totals.filter(has_slot),
        "cluster_frequencies": totals.filter(has_slot).withColumnRenamed(
            "count", "frequency"
        ),
        "volume_distribution": build_volume_dataset(
            totals.filter(has_time).withColumnRenamed("count", "volume")
        ),
    }
    return {
        name: df.select(
            *SCENARIO_KEYS,
            *[column for column in RESULT_SCHEMAS[name] if column in df.columns],
        )
        for name, df in datasets.items()
    }


def order_clusters(df: DataFrame, by: Sequence[str] = SENSOR_KEYS) -> DataFrame:
    """Renumber each group's regimes from 0 by ascending mean speed, breaking ties by old label.

    The original label is kept as ``old_cluster_num``. Null labels stay null.
    """
    renamed_df = df.withColumnRenamed("cluster_num", "old_cluster_num")
    speed_window = Window.partitionBy(*by).orderBy("mean_speed", "old_cluster_num")
    label_mapping = (
        renamed_df.filter(col("old_cluster_num").isNotNull())
        .groupBy(*by, "old_cluster_num")
        .agg(F.round(avg("velocity"), 6).alias("mean_speed"))
        .select(
            *by,
            "old_cluster_num",
            (row_number().over(speed_window) - 1).alias("cluster_num"),
        )
    )
    return skew_safe_join(
        renamed_df, broadcast_if_small(label_mapping), [*by, "old_cluster_num"], "left"
    )
