"""Tests for properties that jobs need in order to scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from roadflow import runtime
from roadflow.operators import joins, policies
from roadflow.operators.features import attach_interval_volume, interval_volume
from roadflow.operators.intervals import INTERVAL_KEYS
from roadflow.operators.ordering import with_range_bucket
from roadflow.queries import (
    exploration,
    regimes,
    speed,
)
from roadflow.sources.database import get_configured_database
from roadflow.sources.tables import read_table
from tests.builders import at
from tests.compare import collect_rows

# The JVM does not JIT-compile larger methods; they run interpreted, roughly ten times slower.
JIT_LIMIT_BYTES = 8_000


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count
        for _, row_count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]


@pytest.fixture
def one_hot_interval(spark, configure) -> DataFrame:
    """Skewed data with auto-broadcast disabled: 60,000 vehicles, a third of them in one interval."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    sensor_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(60_000, numPartitions=12).withColumns(
        {
            "sensor_id": sensor_id,
            "datetime": timestamp_seconds(sensor_id).cast("timestamp_ntz"),
        }
    )


def test_aqe_splits_skewed_partition_in_lookup_join(one_hot_interval, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    joined_df = joins.skew_safe_join(
        one_hot_interval, interval_volume(one_hot_interval), INTERVAL_KEYS
    )
    totals_df = (
        joined_df.groupBy(*INTERVAL_KEYS)
        .agg(F.max("volume"), F.max("id"))
        .drop("datetime")
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert min(collect_rows(totals_df)) == (0, 20_000, 59_997)


def test_volume_join_salts_hot_keys(one_hot_interval, monkeypatch):
    # With these limits every interval is a hot key, but only three fit in the broadcast key list.
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    joined_df = runtime.checkpoint(attach_interval_volume(one_hot_interval))
    assert max(count_rows_per_partition(joined_df)) < 10_000
    assert dict(collect_rows(joined_df.groupBy("volume").count())) == {
        20_000: 20_000,
        40: 40_000,
    }


def test_salted_left_join_preserves_unmatched_rows_and_existing_columns(
    one_hot_interval, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    left_df = one_hot_interval.withColumn("_salt", lit("own"))
    hot_intervals_df = interval_volume(left_df).filter("volume > 40")
    joined_df = runtime.checkpoint(
        joins.salted_join(left_df, hot_intervals_df, INTERVAL_KEYS, "volume", "left")
    )
    assert max(count_rows_per_partition(joined_df)) < 10_000
    counts = collect_rows(joined_df.groupBy("_salt", "volume").count())
    assert set(counts) == {("own", 20_000, 20_000), ("own", None, 40_000)}


@pytest.mark.parametrize("key", ["id", "xxhash64(id)", "id + id % 2 * 1000000000000"])
def test_range_buckets_are_balanced_for_any_key_distribution(spark, key):
    bucketed_df = with_range_bucket(
        spark.range(40_000).selectExpr(f"{key} AS key"), "key", "block"
    )
    buckets = sorted(
        collect_rows(
            bucketed_df.groupBy("block").agg(F.min("key"), F.max("key"), count("*"))
        )
    )
    assert all(
        previous[2] < current[1] for previous, current in zip(buckets, buckets[1:])
    )
    assert max(
        bucket[3] for bucket in buckets
    ) < 40_000 / runtime.get_target_parallelism(spark)


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, configure, monkeypatch, limit, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.skew_safe_join(
        spark.range(1_000), joins.broadcast_if_small(spark.range(50)), ["id"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 50


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_executed_plan(exploration.speeding_by_slot(spark, tiny_dir))
    assert "GreaterThan(velocity,0.0)" in plan
    assert (
        "ReadSchema: struct<sensor_id:bigint,table_name:string,velocity:double>" in plan
    )


@pytest.mark.parametrize(
    "query", [speed.approx_rank_threshold, exploration.approx_speed_percentiles]
)
def test_approx_quantile_queries_do_not_coalesce_scan(
    spark, tiny_dir, monkeypatch, query
):
    def fail_on_coalesce(*_):
        raise AssertionError("The scan was folded into fewer tasks.")

    monkeypatch.setattr(type(spark.range(0)), "coalesce", fail_on_coalesce)
    assert query(spark, tiny_dir).count() > 0


def test_oversized_rule_table_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="at most 5 policies"):
        policies.policies_from_rules(
            read_table(spark, tiny_dir, "policy_rules"), max_policies=5
        )


def test_scratch_paths_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "job").startswith(shared_dir)
    assert runtime.new_scratch_path(spark, "job") != runtime.new_scratch_path(
        spark, "job"
    )
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def make_unconfigured_session(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default, getAll={}),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_local_session_gets_default_shared_directory():
    assert Path(runtime.get_shared_dir(make_unconfigured_session("local[2]"))).is_dir()


def test_cluster_session_does_not_fall_back_to_local_defaults():
    cluster_session = make_unconfigured_session("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(cluster_session, "job")
    with pytest.raises(RuntimeError, match="spark.roadflow.jdbc.url"):
        get_configured_database(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    assert runtime.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
