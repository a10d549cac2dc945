"""Tests for SimHash, BK-trees and connected components, checked against all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from roadflow.llm.neardup import simhash
from roadflow.llm.neardup.bk_forest import BKForest
from roadflow.llm.neardup.components import connected_components
from roadflow.runtime import checkpoint
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def make_clustered_fingerprints(count: int) -> list[int]:
    """Return distinct unsigned fingerprints, most within a small Hamming distance of another."""
    rng, values = random.Random(3), [0, 2**64 - 1]
    while len(values) < count:
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 30]))
        )
        values.append(rng.choice(values) ^ flipped_bits)
    return sorted(set(values))


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_simhash_is_independent_of_chunk_size(monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", stretch_bytes)
    for text in [
        "a" + " " * 300 + "b",
        "a b c" + "\n" * 300,
        *(text for _, text in make_edge_case_rows(500)),
    ]:
        assert simhash.simhash((text or "").encode()) % 2**64 == brute_force.simhash(
            text
        )


@pytest.mark.parametrize("mask, radius", [(0, 3), (0xF00F, 5), (0, 0), (0, 63)])
def test_bk_forest_finds_all_neighbors_within_radius(mask, radius):
    values = np.array(make_clustered_fingerprints(300), np.uint64)
    forest = BKForest.build(np.uint64(mask), values[::2])
    actual = [
        pair
        for probe, node in forest.search(values, radius)
        for pair in zip(values[probe].tolist(), forest.fingerprints[node].tolist())
    ]
    candidate_pairs = [
        (a, b)
        for a in values.tolist()
        for b in values[::2].tolist()
        if not (a ^ b) & mask
    ]
    assert sorted(actual) == [
        (a, b) for a, b in candidate_pairs if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_three_bit_flips_leave_at_least_one_mask_unaffected(n_fingerprints, n_masks):
    masks = simhash._block_masks(n_fingerprints, 3)
    rng = random.Random(4)
    assert len(masks) == n_masks
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("forest_size, max_broadcast_bytes", [(4096, 10**6), (20, 0)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, forest_size, max_broadcast_bytes
):
    values = [value - 2**63 for value in make_clustered_fingerprints(500)]
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(values * 2))
    edges = collect_rows(
        simhash.find_fingerprint_edges(
            fingerprints_df, 3, forest_size, max_broadcast_bytes
        )
    )
    assert brute_force.components(values, edges) == brute_force.hamming_components(
        values, 3
    )


def test_connected_components_handles_chain_and_star_with_small_bundle_size(
    spark, many_partitions, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    edges = [
        *zip(range(200), range(1, 201)),
        *((-1, -n) for n in range(2, 150)),
        (500, 501),
        (7, 7),
    ]
    labels = collect_rows(
        connected_components(
            make_df(spark, "a bigint, b bigint", edges), bundle_size=40
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert brute_force.components(nodes, labels) == brute_force.components(nodes, edges)


def test_groups_match_brute_force(spark):
    original = generate_prose(8, 1_500)
    edited_rows = [
        (100 + n, original[: 30 * n].upper() + original[30 * n :] + "x " * n)
        for n in range(20)
    ]
    rows = [*make_edge_case_rows(34_000), *edited_rows, (None, original)]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    expected = []
    for group in brute_force.hamming_components(fingerprints, 3):
        members = [
            (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints) if fp in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    groups = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows, "label", "fingerprint")
    ).collect()
    assert_same_rows(
        [(g.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups], expected
    )
    assert len({group.fingerprint for group in groups if group.component_id == 100}) > 1


def test_hot_fingerprint_does_not_skew_partitions(spark, shuffled_joins):
    fingerprint = "CASE WHEN id % 3 = 1 THEN 0 WHEN id = 0 THEN 7 ELSE xxhash64(id) END"
    hashed = spark.range(9_000, numPartitions=12).selectExpr("id", fingerprint)
    groups = checkpoint(
        simhash.group_fingerprints(hashed.toDF("doc_id", "fingerprint"))
    )
    assert (
        max(
            n_rows
            for _, n_rows in collect_rows(groups.groupBy(spark_partition_id()).count())
        )
        < 1_500
    )
    duplicate_counts = (
        groups.filter("component_id != doc_id").groupBy("component_id").count()
    )
    assert collect_rows(duplicate_counts) == [(0, 3_000)] and groups.count() == 9_000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_prose(seed, 400) for seed in range(3))
    unique_rows = [(1, first), (1, second), (None, third), (5, None)]
    duplicates = [
        (1, first),
        (2, first.title()[:1] + first[1:]),
        (None, second),
        (None, third),
        (6, ""),
    ]
    docs = make_documents_df(
        spark, [*duplicates, *unique_rows], "kept_id", "component_id"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(collect_rows(deduplicated.select("doc_id", "text")), unique_rows)
    assert_extra_columns_preserved(deduplicated, "kept_id", "component_id")
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
