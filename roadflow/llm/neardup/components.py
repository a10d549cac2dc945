"""Connected components by local contraction, for graphs too large to fit in a single task.

In each iteration, tasks find the components within bounded batches of edges, every node takes its
lowest-ranked candidate label, and the edges are rewritten to connect labels. Labels are ranked
randomly, so a constant fraction of the nodes is contracted per iteration (Lacki, Mirrokni and
Wlodarczyk, 2018).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from roadflow.llm.batches import batch_by_size
from roadflow.operators.joins import skew_safe_join
from roadflow.runtime import checkpoint

EDGES_PER_BATCH = 500_000


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]`` in place.

    ``roots`` maps each element to the smallest member of its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _emit_candidate_labels(
    bundle_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(batches, len, bundle_size):
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batch_group)
        )
        nodes, first_idx, endpoint_idx = np.unique(
            [a, b], return_index=True, return_inverse=True
        )
        ranks = np.append(rank_a, rank_b)[first_idx]
        rank_order = np.argsort(ranks, kind="stable")
        roots = np.arange(len(nodes))
        union_sets(roots, *np.argsort(rank_order)[endpoint_idx.reshape(2, -1)])
        label_idx = rank_order[roots]
        yield pa.record_batch(
            {
                "node": nodes[rank_order],
                "label": nodes[label_idx],
                "rank": ranks[label_idx],
            }
        )


def _select_min_rank_labels(
    edges_df: DataFrame, seed: int, bundle_size: int
) -> DataFrame:
    bidirectional_df = edges_df.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    # Rebalancing co-locates each node's edges but splits partitions skewed by high-degree nodes.
    candidates_df = (
        bidirectional_df.hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .withColumns(
            {
                f"rank_{endpoint}": xxhash64(endpoint, lit(seed))
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            partial(_emit_candidate_labels, bundle_size),
            "node long, label long, rank long",
        )
    )
    return candidates_df.groupBy("node").agg(min_by("label", "rank").alias("label"))


def relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its label, leaving unlabelled nodes unchanged."""
    joined_df = skew_safe_join(
        df, labels_df.toDF(node_col, "new_label"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("new_label", node_col)).drop(
        "new_label"
    )


def connected_components(
    edges_df: DataFrame, bundle_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` and its component ``label``, given integer edge columns ``a`` and ``b``.

    The label is one of the component's nodes. Nodes that have only self-loops are omitted.
    """
    labels_by_iteration = []
    while True:
        canonical_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = checkpoint(canonical_df.filter(col("a") != col("b")).distinct())
        if edges_df.isEmpty():
            break
        labels_by_iteration.append(
            checkpoint(
                _select_min_rank_labels(edges_df, len(labels_by_iteration), bundle_size)
            )
        )
        edges_df = relabel(
            relabel(edges_df, "a", labels_by_iteration[-1]),
            "b",
            labels_by_iteration[-1],
        )

    labels_df = (
        labels_by_iteration.pop()
        if labels_by_iteration
        else edges_df.toDF("node", "label")
    )
    for previous_labels_df in reversed(labels_by_iteration):
        labels_df = relabel(previous_labels_df, "label", labels_df)
    return labels_df
