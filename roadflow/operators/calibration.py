"""Calibrate each road's class speeds and period multipliers to replace the default norms."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from roadflow.operators.joins import skew_safe_join
from roadflow.operators.norms import aggregate_by_vehicle_type, with_expected_conditions
from roadflow.runtime import checkpoint, pickle_by_value

_PERIOD_KEYS = ["sensor_id", "period_name"]
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 1_000_000


def calibrate_speed_norms(
    passages: DataFrame, incidents: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the mean ``free_speed`` and fitted norm per sensor, period and vehicle type.

    Free speed is the observed speed corrected for lane closures and congestion. ``norm_speed`` is
    the type's ``class_speed`` times the period's ``speed_multiplier``. Its mean matches the mean
    free speed for each type and each period. A road's multipliers have a vehicle-weighted mean of 1.
    """
    free_speed_sum = expr(
        "vehicles * mean_velocity / (lane_factor * congestion_factor)"
    )
    type_window = Window.partitionBy("sensor_id", "vehicle_type")
    cells = checkpoint(
        with_expected_conditions(
            aggregate_by_vehicle_type(passages), incidents, periods
        )
        .groupBy(*_PERIOD_KEYS, "vehicle_type")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.sum(free_speed_sum).alias("free_speeds"),
        )
        .withColumn("periods", count("*").over(type_window))
    )

    # A type seen in only one period is fitted exactly by its class speed, so it does not
    # constrain the multipliers.
    fitted_factors = (
        cells.where(col("periods") > 1)
        .groupBy("sensor_id")
        .applyInPandas(
            _fit_multipliers, "sensor_id bigint, period_name string, factor double"
        )
    )
    sensor_window = Window.partitionBy("sensor_id")
    vehicles = col("vehicles")
    factor = col("factor")
    mean_factor = F.sum(vehicles * factor).over(sensor_window) / F.sum(vehicles).over(
        sensor_window
    )
    multipliers = (
        cells.groupBy(*_PERIOD_KEYS)
        .agg(F.sum(vehicles).alias("vehicles"))
        .join(fitted_factors, _PERIOD_KEYS, "left")
        .fillna({"factor": 1.0})
        .select(*_PERIOD_KEYS, (factor / mean_factor).alias("speed_multiplier"))
    )

    multiplier = col("speed_multiplier")
    total_weight = F.sum(vehicles * multiplier).over(type_window)
    class_speed = F.sum("free_speeds").over(type_window) / total_weight
    return skew_safe_join(cells, multipliers, _PERIOD_KEYS).select(
        *_PERIOD_KEYS,
        "vehicle_type",
        "vehicles",
        (col("free_speeds") / vehicles).alias("free_speed"),
        class_speed.alias("class_speed"),
        multiplier,
        (class_speed * multiplier).alias("norm_speed"),
    )


@pickle_by_value
def _fit_multipliers(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one road's period factors by iterative proportional fitting (Deming and Stephan, 1940)."""
    type_idx, _ = pd.factorize(cells["vehicle_type"])
    period_idx, period_names = pd.factorize(cells["period_name"])
    vehicles = cells["vehicles"].to_numpy()
    speed_sums = cells["free_speeds"].to_numpy()
    type_totals = np.bincount(type_idx, speed_sums)
    period_totals = np.bincount(period_idx, speed_sums)
    factors = np.ones(len(period_names))
    for _ in range(_MAX_ITERATIONS):
        class_speeds = type_totals / np.bincount(
            type_idx, vehicles * factors[period_idx]
        )
        prev_factors = factors
        factors = period_totals / np.bincount(
            period_idx, vehicles * class_speeds[type_idx]
        )
        if not abs(factors / prev_factors - 1).max() > _TOLERANCE:
            return pd.DataFrame(
                {"period_name": period_names, "factor": factors}
            ).assign(sensor_id=cells["sensor_id"].iloc[0])
    raise ArithmeticError(f"The norms did not settle in {_MAX_ITERATIONS} steps.")
