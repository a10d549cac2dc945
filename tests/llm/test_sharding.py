"""Tests for sharding with jump consistent hashing, checked against the published algorithm."""

import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from roadflow.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
)


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(2)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_columns = [
        jump_hash(col("key"), count).alias(f"of_{count}") for count in shard_counts
    ]
    for key, *actual in collect_rows(
        make_df(spark, "key bigint", zip(keys)).select("key", *shard_columns)
    ):
        assert actual == [
            brute_force.jump_hash(key % 2**64, count) for count in shard_counts
        ]
    with pytest.raises(ValueError):
        jump_hash(col("key"), 0)


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments_df = spark.range(50_000).select(
        shard_for_key("id", 24).alias("old"), shard_for_key("id", 25).alias("new")
    )
    assignments = assignments_df.toArrow().to_pandas()
    assert set(assignments.new[assignments.old != assignments.new]) == {24}
    assert list(assignments.new.value_counts()) == pytest.approx([2_000] * 25, rel=0.1)


def test_slots_are_contiguous_and_independent_of_row_order(
    spark, many_partitions, tmp_path
):
    rows = [*make_edge_case_rows(), *((n, None) for n in range(300))]
    sharded = assign_shards(
        make_documents_df(spark, rows, "slot", "slot_block", "a.b", "count"), 3
    )
    assert_extra_columns_preserved(sharded, "slot_block", "a.b", "count")
    assert not re.search(
        "Python|Arrow|Pandas", sharded._jdf.queryExecution().sparkPlan().toString()
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assignments = spark.read.parquet(str(tmp_path / "shards")).toArrow().to_pandas()
    assert len(assignments) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )

    forward_result, reversed_result = (
        set(collect_rows(assign_shards(make_documents_df(spark, input_rows), 3)))
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()


def test_slot_assignment_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(21_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS source")
    sharded = assign_shards(skewed_df, 4, key="source").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        sharded.where("source = -1 AND slot >= 0").groupBy("task").count()
    )
    assert max(n_rows for _, n_rows in collect_rows(partition_counts)) < 4_500
