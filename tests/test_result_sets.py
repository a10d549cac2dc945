"""Tests that result sets avoid shuffling and storing unnecessary data."""

import gzip

from roadflow.operators import summaries
from tests.builders import make_forecast_row, make_input_df
from tests.compare import collect_rows


def make_scenario_totals(spark):
    rows = [make_forecast_row(1, velocity=50.0), make_forecast_row(2, velocity=70.0)]
    return summaries.aggregate_scenario_totals(
        make_input_df(spark, "forecast_rows", rows)
    )


def test_interval_level_totals_contain_only_counts(spark):
    totals_df = make_scenario_totals(spark).selectExpr(
        "datetime IS NOT NULL", "count", "mean_vel", "max_time"
    )
    assert sorted(collect_rows(totals_df)) == [(False, 2, 60.0, 5.0)] * 2 + [
        (True, 2, None, None)
    ]
