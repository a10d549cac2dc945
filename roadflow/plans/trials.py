"""Unpublished forecasts used for evaluation: backtesting and policy shortlisting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import percent_rank

from roadflow.functions.clock import slot_start
from roadflow.models.training import train_models
from roadflow.operators import comparison
from roadflow.operators.forecasting import (
    ForecastSettings,
    forecast_scenarios,
    forecast_vehicles,
)
from roadflow.operators.intervals import SENSOR_DAY_KEYS, with_day
from roadflow.operators.joins import broadcast_if_small, skew_safe_join
from roadflow.operators.policies import (
    CONTROL_SCENARIO,
    CONTROL_POLICY,
    Policy,
    select_fastest_policies,
)
from roadflow.operators.profiles import build_slot_profiles


def backtest_forecast(
    history: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = 0.25,
    seed: int = 1,
) -> DataFrame:
    """Hold out each sensor's most recent days, forecast them, and compare with the actuals.

    The train/test split is per sensor because sensors are active over different periods. A sensor
    with only one day of data is not tested. Returns the output of ``control_versus_history``.
    """
    history_with_day = with_day(history)
    day_rank = percent_rank().over(Window.partitionBy("sensor_id").orderBy("day"))
    days = (
        history_with_day.select(*SENSOR_DAY_KEYS)
        .distinct()
        .withColumn("unseen", day_rank > 1 - test_fraction)
    )
    test_days = broadcast_if_small(days.filter("unseen").select(*SENSOR_DAY_KEYS))
    train_df = skew_safe_join(history_with_day, test_days, SENSOR_DAY_KEYS, "left_anti")
    test_df = skew_safe_join(history_with_day, test_days, SENSOR_DAY_KEYS, "left_semi")

    models = train_models(train_df, key_cols)
    calendar = (
        build_slot_profiles(models.regimes.label(train_df))
        .join(test_days, "sensor_id")
        .withColumn("datetime", slot_start("day", "interval_index"))
    )
    forecast = forecast_vehicles(
        calendar, models.speed, models.risk, [CONTROL_POLICY], seed
    )
    return comparison.control_versus_history(test_df, forecast)


def forecast_top_policies(
    history: DataFrame,
    key_cols: Sequence[str],
    candidates: Sequence[Policy],
    top_n: int = 3,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Screen ``candidates`` on history, then forecast the ``top_n`` that save the most time.

    Screening uses travel times only; the forecast adds the impact on speeding and accidents.
    Returns the output of ``scenario_kpis`` for the control and the shortlisted policies.
    """
    models = train_models(history, key_cols)
    labelled_df = models.regimes.label(history)
    eligible_policies = [
        policy for policy in candidates if policy.name not in ("", CONTROL_SCENARIO)
    ]
    shortlist_settings = replace(
        settings,
        policies=(
            CONTROL_POLICY,
            *select_fastest_policies(labelled_df, eligible_policies, top_n),
        ),
    )
    forecast = forecast_scenarios(
        build_slot_profiles(labelled_df), models.speed, models.risk, shortlist_settings
    )
    return comparison.scenario_kpis(forecast)
