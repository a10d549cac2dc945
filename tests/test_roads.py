"""Tests for custom road configurations and speed norms calibrated from traffic data."""

import numpy as np
import pytest

from roadflow import cli
from roadflow.operators import incidents, norms
from roadflow.operators.intervals import interval_stats
from roadflow.operators.network import assess_roads
from roadflow.queries.norms import EXPECTED_CONDITIONS_SQL, calibrate_speed_norms
from roadflow.road import RoadConfig
from roadflow.sources.tables import read_table
from roadflow.streaming.feed import read_interval_stats
from roadflow.streaming.incidents import read_incident_impact
from tests.builders import (
    make_df,
    make_incident,
    make_passage,
    make_reading,
    make_input_df,
)
from tests.compare import assert_same_rows, collect_rows

CUSTOM_STRETCH = RoadConfig(2.0, 4, 30, 40.0, 1, (35.0,), (10.0, 30.0), {"car": 32.0})


@pytest.fixture
def traffic(spark, tiny_dir):
    """Two cars on each of two roads, just after a closure that leaves three lanes open."""
    rows = [
        make_passage(n, "08:15", sensor_id=n % 2, velocity=30.0 * (1 + n // 2))
        for n in range(4)
    ]
    closures = [make_incident(n, "08:00", sensor_id=n, lanes_open=3) for n in range(2)]
    periods_df = read_table(spark, tiny_dir, "day_periods").drop("speed_multiplier")
    periods_df = periods_df.selectExpr("*", "1.0D AS speed_multiplier")
    return (
        make_input_df(spark, "passages", rows),
        make_input_df(spark, "incidents", closures),
        periods_df,
    )


def test_streaming_jobs_accept_custom_road_config(spark, tmp_path):
    readings = [
        make_reading(n, "08:15", velocity=speed) for n, speed in enumerate([30.0, 45.0])
    ]
    make_input_df(spark, "sensor_feed", readings).write.parquet(
        str(tmp_path / "sensor_feed")
    )
    closure_df = make_input_df(
        spark, "incidents", [make_incident(1, "08:00", lanes_open=3)]
    )
    closure_df.write.parquet(str(tmp_path / "incidents"))
    options = ["--input", str(tmp_path), "--once", "--partitions", "1"]
    for job, road_option in (
        ("interval-stats", "--speeding=40"),
        ("incident-impact", "--lanes=4"),
    ):
        cli.main(
            ["stream", job, "--output", str(tmp_path / job), road_option, *options]
        )
    assert (
        read_interval_stats(spark, str(tmp_path / "interval-stats")).first().speeders
        == 1
    )
    impact_df = read_incident_impact(spark, str(tmp_path / "incident-impact"))
    assert collect_rows(impact_df.select("lane_factor")) == [(0.75,)] * 2


def test_road_registry_overrides_only_listed_roads_and_fields(spark, traffic):
    schema = "sensor_id bigint, miles double, lanes int, speeding_mph int"
    assessment_df = assess_roads(
        *traffic, make_df(spark, schema, [(1, 2.0, 4, 40), (7, 9.0, None, 1)])
    )
    expected = [
        (0, 5.0, 3, 55, 2, 0.0, 0.0, 7.5, 0, 3.75 / 200_000, 61.0),
        (1, 2.0, 4, 55, 2, 0.0, 50.0, 3.0, 0, 1.5 / 200_000, 61 * 0.75),
    ]
    assert_same_rows(collect_rows(assessment_df), expected)
    with pytest.raises(ValueError, match="more than once"):
        assess_roads(*traffic, make_df(spark, schema, [(1, 2.0, 4, 40)] * 2))
