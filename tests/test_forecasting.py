"""Tests that forecast samples match their profiles and policies affect only rows in their scope."""

import datetime as dt
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from roadflow.models.risk import PRESET_RISK_MODEL
from roadflow.operators.features import with_fixed_regime
from roadflow.operators.profiles import backtest_volume_profile, build_slot_profiles
from roadflow.runtime import checkpoint
from tests.builders import make_observation, make_input_df
from tests.compare import collect_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_interval_index(timestamps: pd.Series) -> pd.Series:
    return (timestamps.dt.hour * 4 + timestamps.dt.minute // 15).rename(
        "interval_index"
    )


def assert_standard_normal(z_scores: pd.Series) -> None:
    cdf_values = np.array([NormalDist().cdf(value) for value in np.sort(z_scores)])
    assert np.abs(
        cdf_values - np.arange(len(z_scores)) / len(z_scores)
    ).max() < 2 / np.sqrt(len(z_scores))


@pytest.fixture(scope="module")
def profiles(spark):
    """Slot profiles for two days (80 and 120 vehicles) at 08:00 and 20:00, with a 25/25/50% regime split."""
    speeds = [18.0, 22.0, 44.0, 48.0, 70.0, 72.0, 74.0, 76.0]
    rows = [
        make_observation(obs_id, f"2024-06-0{day} {time}", speeds[obs_id % 8])
        for day, volume in ((3, 80), (4, 120))
        for time in ("08:00", "20:00")
        for obs_id in range(volume)
    ]
    return checkpoint(
        build_slot_profiles(
            with_fixed_regime(make_input_df(spark, "observations", rows))
        )
    )


def test_vehicle_weighting_overestimates_volume_in_backtest(spark):
    volumes = {
        "2024-06-01 08:00": 1,
        "2024-06-02 08:07": 3,
        "2024-06-03 08:00": 2,
        "09:00": 5,
    }
    rows = [
        make_observation(0, time)
        for time, volume in volumes.items()
        for _ in range(volume)
    ]
    single_day_sensor_row = make_observation(0, sensor_id=2)
    errors_df = backtest_volume_profile(
        make_input_df(spark, "observations", [*rows, single_day_sensor_row])
    )
    assert sorted(collect_rows(errors_df)) == [
        (1, "interval", 1, 2, 2.0, 0.0, 0.0),
        (1, "vehicle", 1, 2, 2.5, 0.5, 0.5),
    ]
