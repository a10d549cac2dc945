"""Bootstrap standard errors for the policy KPIs, estimated by resampling sensor-days."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    lit,
    pmod,
    stddev_samp,
    when,
    xxhash64,
)

from roadflow.functions.measures import (
    accident_rate,
    is_accident,
    is_speeding,
    percentage,
)
from roadflow.operators.comparison import KPIS
from roadflow.operators.intervals import with_day
from roadflow.operators.joins import skew_safe_join
from roadflow.runtime import checkpoint, pickle_by_value, get_target_parallelism

DEFAULT_NUM_RESAMPLES = 16_000
UNITS_PER_STRATUM = 4_000

_RESAMPLE_BATCH_SIZE = 1_000
_STRATUM_KEYS = ["scenario", "stratum"]
_TOTAL_COLUMNS = ["vehicles", "accidents", "speeders", "minutes"]


def bootstrap_kpis(
    forecast: DataFrame,
    seed: int,
    num_resamples: int = DEFAULT_NUM_RESAMPLES,
    units_per_stratum: int = UNITS_PER_STRATUM,
) -> DataFrame:
    """Return each scenario's network-wide KPIs with their bootstrap standard errors.

    Vehicles from the same sensor and day are not independent, so the sensor-day is the resampling
    unit. Each scenario's units are hashed into strata of bounded size. A multinomial draw sets how
    many units a resample takes from each stratum, and each stratum's task then samples those
    units. This is equivalent to the ordinary bootstrap for any number of strata.
    """
    units = checkpoint(
        with_day(forecast)
        .groupBy("scenario", "sensor_id", "day")
        .agg(
            count("*").alias("vehicles"),
            count_if(is_accident()).alias("accidents"),
            count_if(is_speeding()).alias("speeders"),
            F.sum("travel_time").alias("minutes"),
        )
        .select(
            "scenario",
            xxhash64(lit(str(seed)), "sensor_id", "day").alias("lot"),
            *_TOTAL_COLUMNS,
        )
    )
    unit_counts = units.groupBy("scenario").agg(count("*").alias("units"))
    stratum = pmod("lot", ceil(col("units") / units_per_stratum))
    totals_schema = ", ".join(f"{name} double" for name in _TOTAL_COLUMNS)
    stratified_units = skew_safe_join(units, unit_counts, ["scenario"]).withColumn(
        "stratum", stratum
    )
    sample_sizes = (
        stratified_units.groupBy(*_STRATUM_KEYS)
        .agg(count("*").alias("size"), F.min("lot").alias("lot"))
        .groupBy("scenario")
        .applyInPandas(
            lambda strata: _sample_stratum_sizes(strata, num_resamples),
            "scenario string, stratum bigint, quotas array<bigint>",
        )
    )
    stratified_units, sample_sizes = (
        df.repartition(
            get_target_parallelism(forecast.sparkSession), *_STRATUM_KEYS
        ).groupBy(*_STRATUM_KEYS)
        for df in (stratified_units, sample_sizes)
    )
    resampled = stratified_units.cogroup(sample_sizes).applyInPandas(
        _resample_stratum,
        f"scenario string, units bigint, resample int, {totals_schema}",
    )
    value = col("value")
    is_observed = col("resample") == 0
    std_error = stddev_samp(when(~is_observed, value))
    return (
        resampled.groupBy("scenario", "units", "resample")
        .agg(*_kpi_aggregates())
        .unpivot(["scenario", "units", "resample"], KPIS, "kpi", "value")
        .groupBy("scenario", "kpi", "units")
        .agg(
            F.max(when(is_observed, value)).alias("estimate"),
            when(F.max(value) > F.min(value), std_error)
            .otherwise(0.0)
            .alias("std_error"),
        )
    )


def _kpi_aggregates() -> list[Column]:
    vehicles = F.sum("vehicles")
    return [
        accident_rate(F.sum("accidents"), vehicles).alias("accident_rate"),
        percentage(F.sum("speeders"), vehicles).alias("percent_speeders"),
        (F.sum("minutes") / vehicles).alias("average_time"),
    ]


def _create_rng(unit_hashes: pd.Series, stream_id: int) -> np.random.Generator:
    return np.random.default_rng([abs(int(unit_hashes.min())), stream_id])


@pickle_by_value
def _sample_stratum_sizes(strata: pd.DataFrame, num_resamples: int) -> pd.DataFrame:
    """Draw the number of units that each resample takes from each of a scenario's strata."""
    strata = strata.sort_values("stratum")
    sizes = strata["size"].to_numpy()
    sample_sizes = _create_rng(strata["lot"], 1).multinomial(
        sizes.sum(), sizes / sizes.sum(), num_resamples
    )
    return strata[_STRATUM_KEYS].assign(quotas=list(sample_sizes.T))


@pickle_by_value
def _resample_stratum(units: pd.DataFrame, stratum: pd.DataFrame) -> pd.DataFrame:
    """Return a stratum's observed totals (resample 0) and its totals in each resample."""
    totals = units.sort_values("lot")[_TOTAL_COLUMNS].to_numpy(dtype=float)
    rng = _create_rng(units["lot"], 2)
    sample_sizes = stratum["quotas"].iloc[0]
    probabilities = np.full(len(totals), 1 / len(totals))
    resampled = [totals.sum(axis=0)]
    for start in range(0, len(sample_sizes), _RESAMPLE_BATCH_SIZE):
        draw_counts = rng.multinomial(
            sample_sizes[start : start + _RESAMPLE_BATCH_SIZE], probabilities
        )
        resampled.append(draw_counts @ totals)
    return pd.DataFrame(np.vstack(resampled), columns=_TOTAL_COLUMNS).assign(
        scenario=units["scenario"].iloc[0],
        units=units["units"].iloc[0],
        resample=np.arange(len(sample_sizes) + 1),
    )
