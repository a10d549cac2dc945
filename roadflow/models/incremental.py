"""Models and profiles as of many days at once, from daily summaries that add up.

Vehicles are pooled on a grid whose cells are under 1% wide in speed and in travel time. A cell
lies in one regime and one speed segment, and all else that the fits need is a sum. So a day's
vehicles are read when they arrive, and a fit never reads them again.
"""

import datetime as dt
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    date_diff,
    exp,
    explode,
    expr,
    greatest,
    lead,
    lit,
    log,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
)

from roadflow import road
from roadflow.functions import clock
from roadflow.functions.columns import typed_literal
from roadflow.models import kmeans, risk, speed
from roadflow.models.grid_fits import fit_logit
from roadflow.models.linear import LinearModel, pairs
from roadflow.models.regimes import RegimeModel
from roadflow.models.seeding import starting_centres
from roadflow.models.training import NO_THRESHOLD, TrafficModels
from roadflow.operators.features import (
    is_test_row,
    with_fourth_roots,
    with_time_features,
)
from roadflow.operators.intervals import INTERVAL_KEYS, SLOT_KEYS, with_day
from roadflow.operators.ordering import sum_preceding
from roadflow.operators.profiles import join_profiles
from roadflow.operators.ranking import (
    FASTEST_FRACTION,
    reaches_percent_rank,
    assign_segment,
)
from roadflow.operators.summaries import volume_moments, volume_power_sums
from roadflow.runtime import checkpoint, run_concurrently, get_target_parallelism

_CELLS_PER_LOG_UNIT = 128
_CELL_KEY = ["velocity_cell", "travel_time_cell"]
_TIME_ORDER = ["datetime", "sensor_id"]
_VEHICLE_TERMS = ("one", speed.SECONDARY_FEATURE, speed.TARGET)
_CELL_TERMS = (
    "one",
    *[name for name in speed.PRIMARY_FEATURES if name != "cluster_num"],
    speed.TARGET,
)


def _fields(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_POINT_SUMS = {"vehicles": "bigint", **_fields("double", "speeds", "times")}

# The keys of each summary, besides the day, and the columns that add up.
_SUMMARY_KEYS = {
    "cells": _fields("bigint", *_CELL_KEY),
    "outcomes": {"interval_index": "int", "velocity_cell": "bigint"},
    "roads": {
        "sensor_id": "bigint",
        "interval_index": "int",
        **_fields("bigint", *_CELL_KEY),
    },
    "volumes": {"sensor_id": "bigint", "interval_index": "int"},
}
_SUMMARY_SUMS = {
    "cells": _POINT_SUMS
    | {speed.product_name(*pair): "double" for pair in pairs(_CELL_TERMS)},
    "outcomes": {"vehicles": "bigint", "accidents": "bigint", "speeds": "double"},
    "roads": _POINT_SUMS
    | _fields("double", "times_squared", "log_times", "log_times_squared"),
    "volumes": {"count": "bigint", **_fields("decimal(38, 0)", "squares", "cubes")},
}
SUMMARY_SCHEMAS = {
    name: {**_SUMMARY_KEYS[name], **_SUMMARY_SUMS[name], "day": "date"}
    for name in _SUMMARY_KEYS
}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def summarize_days(history: DataFrame, key: Sequence[str]) -> dict[str, DataFrame]:
    """The ``SUMMARIES`` of whole days of usable history, from one shuffle of the vehicles.

    The sums for the supervised models leave out the tenth that ``key`` holds out. Most pools hold
    one vehicle and are far wider than it, so vehicles are laid out by time before they are pooled.
    ``roads``, the only large summary, keeps that layout, and may have several rows for a key.
    """
    minutes = col("travel_time")
    training = ~is_test_row(key)
    known = col("accident").isin(0, 1)
    amounts = {
        "vehicles": lit(1),
        "speeds": col("velocity"),
        "times": minutes,
        "times_squared": minutes * minutes,
        "log_times": log(minutes),
        "log_times_squared": F.pow(log(minutes), 2),
        "accidents": when(known, col("accident")),
    }
    cell = [kmeans.grid_cell(name, _CELLS_PER_LOG_UNIT) for name in kmeans.POINT]
    vehicles = history.select(
        *INTERVAL_KEYS, *kmeans.POINT, "accident", training.alias("training")
    )
    pools = checkpoint(
        with_fourth_roots(
            vehicles.repartitionByRange(
                get_target_parallelism(history.sparkSession), *_TIME_ORDER
            )
        )
        .withColumns(amounts)
        .groupBy(*INTERVAL_KEYS, *cell, "training", known.alias("known"))
        .agg(*_sum_columns(*amounts), *speed.summed_products(_VEHICLE_TERMS))
        .withColumn(
            "volume", F.sum("vehicles").over(Window.partitionBy(*INTERVAL_KEYS))
        )
    )
    pools = with_day(with_time_features(pools))
    products = (speed.product_name(*pair) for pair in pairs(_VEHICLE_TERMS))
    fitted = {
        name: when(col("training"), col(name)).otherwise(0.0) for name in products
    }

    def summary(name: str, rows: DataFrame, *sums: Column) -> DataFrame:
        return rows.groupBy("day", *_SUMMARY_KEYS[name]).agg(
            *sums or _sum_columns(*_SUMMARY_SUMS[name])
        )

    cell_sums = [
        *_sum_columns(*_POINT_SUMS),
        *speed.summed_products(_CELL_TERMS, _VEHICLE_TERMS),
    ]
    intervals = pools.select("day", *SLOT_KEYS, "datetime", "volume").distinct()
    return {
        "cells": summary("cells", pools.withColumns(fitted), *cell_sums),
        "outcomes": summary("outcomes", pools.where("training AND known")),
        "roads": pools.select(*SUMMARY_SCHEMAS["roads"]),
        "volumes": summary("volumes", intervals, *volume_power_sums()),
    }


def value_for_step(values: Sequence, data_type: str = "double") -> Column:
    """The value for the row's ``step``, which numbers the days that are being fitted from 0."""
    return typed_literal(list(values), f"array<{data_type}>")[col("step")]


def _cumulative_totals(
    summaries: Mapping[str, DataFrame], name: str, days: Sequence[dt.date]
) -> DataFrame:
    """A summary added up through each of ``days``, whose number is its ``step``.

    A sensor's slot, which the grid and the days bound, comes in one task. Totals, which are many
    times the rows of the summary, can thus be grouped within it without being shuffled.
    """
    keys = _SUMMARY_KEYS[name]
    sums = _SUMMARY_SUMS[name]
    rows = summaries[name].where(col("day") <= days[-1])
    if "sensor_id" in keys:
        rows = rows.repartition(get_target_parallelism(rows.sparkSession), *SLOT_KEYS)
    span = [
        days[0] + dt.timedelta(days=after)
        for after in range((days[-1] - days[0]).days + 1)
    ]
    steps = typed_literal(
        [sum(day < date for day in days) for date in span], "array<int>"
    )
    first_step = steps[greatest(date_diff("day", lit(days[0])), lit(0))]

    so_far = Window.partitionBy(*keys).orderBy("step")
    until_next = sequence("step", lead("step", 1, len(days)).over(so_far) - 1)
    return (
        rows.groupBy(*keys, first_step.alias("step"))
        .agg(*_sum_columns(*sums))
        .withColumns(
            {"step": until_next, **{own: F.sum(own).over(so_far) for own in sums}}
        )
        .withColumn("step", explode("step"))
    )


def _with_means(pools: DataFrame) -> DataFrame:
    means = {
        "velocity": expr("speeds / vehicles"),
        "travel_time": expr("times / vehicles"),
    }
    return pools.withColumns(means)


def _with_regime(pools: DataFrame, centres: Sequence[Sequence]) -> DataFrame:
    listed = [[dict(zip(kmeans.POINT, centre)) for centre in own] for own in centres]
    own_centres = value_for_step(
        listed, "array<struct<velocity double, travel_time double>>"
    )
    return kmeans.with_nearest(pools, own_centres, road.REGIME_COUNT)


def _fit_centroids(cells: DataFrame) -> dict[int, list]:
    points = cells.select(
        "step", lit(road.REGIME_COUNT).alias("k"), *kmeans.POINT, "vehicles"
    )
    fitted = points.groupBy("step").applyInPandas(
        lambda grid: starting_centres(grid, ["step"], seed=1),
        "step int, velocity double, travel_time double",
    )
    centres = defaultdict(list)
    for step, *centre in sorted(fitted.collect()):
        centres[step].append(tuple(centre))
    return centres


def _find_thresholds(cells: DataFrame) -> dict[int, float]:
    """The top of the first travel-time cell that has a fifth of the vehicles before it."""
    step = Window.partitionBy("step")
    reaching = (
        cells.groupBy("step", "travel_time_cell")
        .agg(*_sum_columns("vehicles"))
        .withColumn(
            "rows_before", sum_preceding("vehicles", step.orderBy("travel_time_cell"))
        )
        .withColumn("rows_total", F.sum("vehicles").over(step))
        .where(reaches_percent_rank(col("rows_before"), FASTEST_FRACTION))
    )
    top = exp((F.min("travel_time_cell") + 1) / _CELLS_PER_LOG_UNIT)
    return dict(reaching.groupBy("step").agg(top).collect())


def _fit_risks(outcomes: DataFrame) -> dict[int, risk.RiskModel]:
    features, penalty = risk.FEATURES, risk.L2_PENALTY

    def fit(tally: pd.DataFrame) -> pd.DataFrame:
        weights = fit_logit(tally, features, penalty)
        return tally[["step"]][:1].assign(
            rows=tally["vehicles"].sum(), weights=[weights]
        )

    angle = clock.slot_angle("interval_index")
    values = (expr("speeds / vehicles"), cos(angle), sin(angle))
    by_day = outcomes.withColumns(dict(zip(features, values))).groupBy("step")
    fitted = by_day.applyInPandas(fit, "step int, rows bigint, weights array<double>")
    return {
        step: risk.RiskModel(LinearModel(intercept, dict(zip(features, slopes)), rows))
        for step, rows, (intercept, *slopes) in fitted.collect()
    }


def fit_models_as_of(
    summaries: Mapping[str, DataFrame], days: Sequence[dt.date]
) -> tuple[dict[dt.date, TrafficModels], dict[dt.date, str]]:
    """The models of history through each of the ascending ``days``, and why some days have none.

    All days share the same few jobs, and only their coefficients reach the calling process.
    """
    cells = checkpoint(_with_means(_cumulative_totals(summaries, "cells", days)))
    centres, thresholds, risks = run_concurrently(
        cells.sparkSession,
        lambda: _fit_centroids(cells),
        lambda: _find_thresholds(cells),
        lambda: _fit_risks(_cumulative_totals(summaries, "outcomes", days)),
    )
    steps = range(len(days))
    products = defaultdict(dict)
    segments = (
        _with_regime(cells, [centres[step] for step in steps])
        .groupBy(
            "step",
            assign_segment("travel_time", value_for_step(map(thresholds.get, steps))),
        )
        .agg(*speed.summed_products(pooled=_CELL_TERMS))
    )
    for step, name, *sums in segments.collect():
        products[step][name] = sums

    models, reasons = {}, {}
    for step, day in enumerate(days):
        if step not in thresholds:
            reasons[day] = NO_THRESHOLD
        elif (
            step not in risks
            or sum(sums[0] > 0 for sums in products[step].values()) < 2
        ):
            reasons[day] = "A model has no training vehicle yet."
        else:
            lines = speed.solve_speed_model(products[step], thresholds[step])
            models[day] = TrafficModels(
                RegimeModel(tuple(centres[step])), risks[step], lines
            )
    return models, reasons


def _moments(sums: str, name: str) -> list[Column]:
    count, total = col("vehicles"), col(sums)
    variance = try_divide(col(f"{sums}_squared") - total * total / count, count - 1)
    spread = sqrt(greatest(variance, lit(0.0)))
    return [(total / count).alias(f"mean_{name}"), spread.alias(f"stddev_{name}")]


def profiles_as_of(
    summaries: Mapping[str, DataFrame], models: Mapping[dt.date, TrafficModels]
) -> DataFrame:
    """The ``slot_profiles`` of history through each day under that day's regimes, by ``step``."""
    days = list(models)
    centres = [own.regimes.centres for own in models.values()]
    regimes = checkpoint(
        _with_regime(_with_means(_cumulative_totals(summaries, "roads", days)), centres)
        .groupBy("step", *SLOT_KEYS, "cluster_num")
        .agg(*_sum_columns(*_SUMMARY_SUMS["roads"]))
    )
    congested = (
        regimes.where(col("cluster_num") == road.CONGESTED_REGIME)
        .groupBy("step", "sensor_id")
        .agg(*_sum_columns(*_SUMMARY_SUMS["roads"]))
    )
    frequency = col("vehicles").alias("frequency")
    return join_profiles(
        _cumulative_totals(summaries, "volumes", days)
        .select("step", *SLOT_KEYS, *volume_moments())
        .fillna(0),
        regimes.select(
            "step", *SLOT_KEYS, "cluster_num", frequency, *_moments("times", "time")
        ),
        congested.select("step", "sensor_id", *_moments("log_times", "log_time")),
        by=["step"],
    )


def _stack_linear_models(lines: Sequence[LinearModel]) -> LinearModel:
    names = lines[0].coefficients
    slopes = {
        name: value_for_step([line.coefficients[name] for line in lines])
        for name in names
    }
    return LinearModel(value_for_step([line.intercept for line in lines]), slopes)


def stack_models(
    models: Sequence[TrafficModels],
) -> tuple[speed.SpeedModel, risk.RiskModel]:
    """Models whose numbers are columns, so that each row is scored by those of its ``step``."""
    speed_model = speed.SpeedModel(
        value_for_step([own.speed.threshold for own in models]),
        _stack_linear_models([own.speed.primary for own in models]),
        _stack_linear_models([own.speed.secondary for own in models]),
    )
    return speed_model, risk.RiskModel(
        _stack_linear_models([own.risk.logit for own in models])
    )
