"""Tests for the forecast backtest and policy shortlist, using two roads with known outcomes."""

import random

import numpy as np
import pandas as pd
import pytest
from roadflow.operators.features import filter_usable_rows
from roadflow.plans import trials
from tests.builders import make_observation, make_input_df


@pytest.fixture(scope="module")
def history(spark):
    """Ten days of observations. Road 1 is stable; road 2 has no data on day 9 and is congested on day 10."""
    rng = random.Random(4)
    road_days = [
        (road, day) for road in (1, 2) for day in range(1, 11) if (road, day) != (2, 9)
    ]
    rows = [
        make_observation(
            road * 10_000 + day * 200 + vehicle_index,
            f"2024-06-{day:02} 08:00",
            rng.uniform(8, 12) if (road, day) == (2, 10) else rng.uniform(20, 80),
            sensor_id=road,
            accident=int(rng.random() < 0.02),
        )
        for road, day in road_days
        for vehicle_index in range(150)
    ]
    invalid_rows = [
        make_observation(-1, datetime=None),
        make_observation(-2, velocity=float("nan")),
    ]
    return filter_usable_rows(make_input_df(spark, "observations", rows + invalid_rows))


def test_backtest_matches_stable_road_and_detects_drift_on_congested_road(history):
    stable, congested = sorted(
        trials.backtest_forecast(history, ["obs_id"], 0.12).collect()
    )
    assert stable.control_vehicles == stable.history_vehicles == 300
    assert stable.control_mean_time == pytest.approx(stable.history_mean_time, rel=0.1)
    assert stable.max_gap < 0.15
    assert congested.control_vehicles == congested.history_vehicles == 150
    assert congested.max_gap > 0.95
