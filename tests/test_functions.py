"""Tests for time bucketing, traffic measures and deterministic random sampling."""

import math

import numpy as np
import pytest

from roadflow.functions import clock, measures
from tests.builders import at, make_df
from tests.compare import collect_rows

NUM_SAMPLES = 100_000


def evaluate_column_function(spark, function, data_type: str, values: list) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(function("x")))]


def draw_samples(spark, *columns) -> list[np.ndarray]:
    aliased_columns = [
        column.alias(f"draw_{index}") for index, column in enumerate(columns)
    ]
    return [
        column.to_numpy()
        for column in spark.range(NUM_SAMPLES)
        .select(*aliased_columns)
        .toArrow()
        .columns
    ]


def test_interval_is_start_inclusive_and_end_exclusive(spark):
    timestamps = [at("00:14:59.999999"), at("00:15"), at("23:59:59"), None]
    assert evaluate_column_function(
        spark, clock.interval_index, "timestamp_ntz", timestamps
    ) == [0, 1, 95, None]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def round_trip_interval_name(timestamp):
        return clock.parse_interval_name(
            clock.interval_name(clock.interval_start(timestamp))
        )

    def round_trip_instant(timestamp):
        return clock.as_wall_clock(clock.as_instant(timestamp))

    gap_times = [at("2024-03-10 02:44:59.000001")]
    assert evaluate_column_function(
        spark, round_trip_interval_name, "timestamp_ntz", gap_times
    ) == [at("2024-03-10 02:30")]
    assert (
        evaluate_column_function(spark, round_trip_instant, "timestamp_ntz", gap_times)
        == gap_times
    )


def test_is_weekday_is_true_for_monday_to_friday(spark):
    days = [at(f"2024-06-0{day} 12:00") for day in (1, 2, 3, 7)] + [None]
    expected = [False, False, True, True, False]
    assert (
        evaluate_column_function(spark, clock.is_weekday, "timestamp_ntz", days)
        == expected
    )


@pytest.mark.parametrize(
    "function, speeds, expected",
    [
        (measures.travel_time, [60.0, 75.0, 0.0], [5.0, 4.0, None]),
        (measures.is_speeding, [69.99, 70.0], [False, True]),
        (measures.fixed_regime, [32.45, 32.45435, 53.31, 53.31816], [0, 1, 1, 2]),
        (measures.speed_band, [30.0, 30.01, 75.0, 75.01], [1, 2, 5, 6]),
    ],
)
def test_measures_at_boundary_values(spark, function, speeds, expected):
    assert evaluate_column_function(spark, function, "double", speeds) == expected
