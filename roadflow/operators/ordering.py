"""Running totals and row ordering without sending a whole group to one task.

A window function sorts each group in a single task, which fails when the group is an entire
sensor, day or table. These operators split groups into balanced range partitions, compute within
each partition, and add an offset for the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from roadflow.runtime import checkpoint, get_target_parallelism


def sum_preceding(col_name: str, window: WindowSpec) -> Column:
    """Sum an integer column over the preceding rows of an ordered window."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col_name).over(cumulative_window) - col(col_name)


def with_running_totals(
    df: DataFrame, count_cols: Sequence[str], order_by: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each integer column in ``count_cols``.

    These are the sums over the group's preceding rows and over all its rows. ``df`` must be unique
    on ``by`` and ``order_by``, so aggregate ties first. The ``by`` columns must not be null.

    Range boundaries are sampled, so the repartitioned data is checkpointed to keep the offsets
    and the rows on the same partitioning, even if a task is retried.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, order_by).withColumn("_piece", spark_partition_id())
    )
    partition_keys = [*by, "_piece"]
    group_window = Window.partitionBy(*by)
    partition_window = Window.partitionBy(*partition_keys).orderBy(order_by)

    # After this aggregation, each group has at most one row per shuffle partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *partition_keys,
            *[
                sum_preceding(name, group_window.orderBy("_piece")).alias(
                    f"{name}_before"
                )
                for name in count_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
        )
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, partition_window)
        for name in count_cols
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_piece")
    )


def with_range_bucket(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add a bucket index that increases with the unique numeric column ``key_col``.

    Buckets are roughly equal in size and there are four per task, so any group split by bucket is
    small enough for one task. The boundaries are computed eagerly and fixed in the query plan.
    """
    num_buckets = 4 * get_target_parallelism(df.sparkSession)
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = sorted(
        set(df.approxQuantile(key_col, quantiles, 0.25 / num_buckets))
    ) or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=key_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, col(output_col).cast("int"))
