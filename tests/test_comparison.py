"""Tests for policy comparison: bootstrap standard errors and reading result files from directories."""

import json

import numpy as np
import pytest

from roadflow.operators.bootstrap import bootstrap_kpis
from roadflow.queries import inputs
from tests.builders import make_forecast_row, make_input_df
from tests.compare import assert_same_rows, collect_rows


def reference_bootstrap(pdf) -> dict[str, tuple]:
    kpi_values = {
        "accident_rate": (pdf.accident == 1) * 200_000.0,
        "percent_speeders": (pdf.velocity >= 70) * 100.0,
        "average_time": pdf.travel_time,
    }
    results = {}
    for kpi, values in kpi_values.items():
        sensor_days = values.groupby([pdf.sensor_id, pdf.datetime.dt.date])
        units = sensor_days.agg(["sum", "size"]).to_numpy()
        resample_indices = np.random.default_rng(0).integers(
            len(units), size=(10_000, len(units))
        )
        totals = units[resample_indices].sum(axis=1)
        results[kpi] = len(units), values.mean(), (totals[:, 0] / totals[:, 1]).std()
    return results


def test_standard_errors_do_not_depend_on_row_order(spark, tiny_dir):
    forecast_df = inputs.load_forecast(spark, tiny_dir)
    shuffled_kpis_df = bootstrap_kpis(forecast_df.repartition(5), seed=1)
    assert_same_rows(
        collect_rows(shuffled_kpis_df),
        collect_rows(bootstrap_kpis(forecast_df, seed=1)),
    )


def test_single_sampling_unit_has_zero_standard_error(spark):
    one_day_df = make_input_df(
        spark,
        "forecast_rows",
        [make_forecast_row(1), make_forecast_row(2, travel_time=6.1)],
    )
    assert set(
        collect_rows(bootstrap_kpis(one_day_df, seed=1).select("units", "std_error"))
    ) == {(1, 0.0)}
