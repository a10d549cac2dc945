"""Tests that running totals, ranks and thresholds match brute-force results under any partitioning."""

import datetime as dt
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from roadflow.operators import ranking
from roadflow.operators.ordering import with_running_totals
from roadflow.queries.speed import approx_rank_threshold
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    group_sizes = {"hot": 400, "small": 7, "single": 1}
    rows = [
        (g, f"{key:03}", rng.randrange(9))
        for g, size in group_sizes.items()
        for key in range(size)
    ]
    rng.shuffle(rows)
    counts_df = make_df(spark, "g string, key string, n bigint", rows)
    totals_df = with_running_totals(counts_df, ["n"], "key", ["g"])
    expected = [
        (
            group,
            key,
            sum(n for g, k, n in rows if g == group and k < key),
            sum(n for g, _, n in rows if g == group),
        )
        for group, key, _ in rows
    ]
    assert_same_rows(
        collect_rows(totals_df.select("g", "key", "n_before", "n_total")), expected
    )


def brute_force_threshold(values: list[float], quantile: Fraction) -> tuple | None:
    for value in sorted(set(values)):
        if sum(other < value for other in values) >= max(
            1, quantile * (len(values) - 1)
        ):
            num_at_or_below = sum(other <= value for other in values)
            return value, num_at_or_below, len(values) - num_at_or_below
    return None


@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(9, 10)])
def test_rank_threshold_matches_brute_force_per_group(spark, share):
    rng = random.Random(2)
    groups = [
        list(range(1, 11)),
        [1, 1, 1, 1, 1, 2, 3, 4, 5, 6],
        [4, 4, 4],
        [7],
        [1e-300, 1e300],
    ]
    # Step sizes range from widely spaced to so small that all values fall into one histogram bin.
    for step in (1, 1e-3, 1e-12):
        groups += [
            [5 + step * rng.randrange(size) for _ in range(size)]
            for size in range(2, 40)
        ]
    rows = [
        (group, float(value)) for group, values in enumerate(groups) for value in values
    ]
    actual_df = ranking.rank_threshold(
        make_df(spark, "g int, x double", rows), "x", share, by=["g"]
    )
    thresholds = [
        (g, brute_force_threshold(values, share)) for g, values in enumerate(groups)
    ]
    assert sorted(collect_rows(actual_df)) == [
        (g, *threshold) for g, threshold in thresholds if threshold
    ]


def test_percent_rank_of_single_row_is_zero(spark):
    ranked_df = ranking.with_percent_rank(make_df(spark, "x double", [(3.0,)]), "x")
    assert collect_rows(ranked_df) == [(3.0, 0.0)]


def assert_near_quantile(
    value: float, values, quantile: float, relative_error: float
) -> None:
    assert (values == value).any()
    assert (values < value).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= value).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_quantiles_are_exact_when_values_share_one_bin(spark, many_partitions):
    values_df = spark.range(1, 2_001).selectExpr("id % 2 AS odd", "60 + id / 1e7 AS x")
    quantiles_df = ranking.approx_quantiles(
        values_df, "x", {"low": 0.15, "middle": 0.5}, ["odd"], 0.01
    )
    expected = [
        (odd, 1_000, 60 + (300 - odd) / 1e7, 60 + (1_000 - odd) / 1e7) for odd in (0, 1)
    ]
    assert sorted(collect_rows(quantiles_df)) == expected
