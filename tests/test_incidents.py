"""Tests for identifying primary incidents and the intervals that incidents affect."""

import random

import pytest

from roadflow.operators import incidents
from roadflow.queries.norms import PRIMARY_INCIDENTS_SQL
from tests.builders import at, make_df, make_incident, make_input_df, write_tables
from tests.compare import assert_matches_sql, collect_rows


def get_counted_incidents(spark, *reports):
    return incidents.get_distinct_closures(make_input_df(spark, "incidents", reports))


def test_only_primary_incidents_open_a_window_and_windows_end_by_midnight(spark):
    closures_df = get_counted_incidents(
        spark,
        make_incident(2, "10:00", duration=600),
        make_incident(1, "10:00"),
        make_incident(3, "10:30"),
        make_incident(4, "10:45"),
        make_incident(5, "23:50"),
        make_incident(6, "2024-06-04 00:00"),
    )
    classified_df = incidents.primary_incidents(closures_df).select(
        "incident_id", "primary_id"
    )
    assert dict(collect_rows(classified_df)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


@pytest.mark.parametrize("per_minute", [1, 3, incidents.MAX_STARTS_PER_MINUTE])
def test_dense_incidents_match_reference_sql_for_any_per_minute_limit(
    spark, tmp_path, per_minute
):
    rng = random.Random(5)
    start_times = [f"10:0{rng.randrange(9)}:{rng.randrange(60):02}" for _ in range(150)]
    reports = [
        make_incident(
            incident_id,
            start_time,
            duration=rng.choice([1, 2]),
            sensor_id=incident_id % 3,
        )
        for incident_id, start_time in enumerate(start_times)
    ]
    classified_df = incidents.primary_incidents(
        get_counted_incidents(spark, *reports), per_minute
    )
    actual_df = classified_df.drop("lanes_open", "duration_min")
    assert_matches_sql(
        actual_df, PRIMARY_INCIDENTS_SQL, write_tables(tmp_path, incidents=reports)
    )


def test_closure_window_is_start_exclusive_and_end_inclusive(spark):
    expected_factors = {
        at("10:00"): 1.0,
        at("10:15"): 1 / 12,
        at("10:30"): 1 / 12,
        at("10:45"): 2 / 3,
        at("23:45"): 2 / 3,
        at("2024-06-04 00:00"): 1.0,
    }
    intervals_df = make_df(
        spark,
        "sensor_id bigint, datetime timestamp_ntz",
        [(1, t) for t in expected_factors],
    )
    full_closure = make_incident(1, "10:00", lanes_open=0)
    long_closure = make_incident(2, "10:20", 9_000, lanes_open=2)
    closures_df = get_counted_incidents(spark, full_closure, long_closure)
    tagged_df = incidents.tag_incident_impact(intervals_df, closures_df).select(
        "datetime", "lane_factor"
    )
    assert dict(collect_rows(tagged_df)) == pytest.approx(expected_factors)
