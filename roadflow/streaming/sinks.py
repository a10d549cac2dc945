"""Exactly-once streaming sinks for append-only and upsert tables.

Both kinds store their data in ``<output>/rows`` and their checkpoint in ``<output>/checkpoint``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from roadflow.runtime import checkpoint
from roadflow.schemas import Fields
from roadflow.sources.files import exists
from roadflow.sources.tables import (
    DayPartitionedTable,
    ParquetTable,
    collect_distinct_days,
)

# The update log rotates through this many directories. It is compacted into ``<output>/settled``
# before each new cycle.
COMPACTION_INTERVAL_BATCHES = 32


def for_each_batch(
    stream: DataFrame, output: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``batch_fn`` on each micro-batch. It must be idempotent, as the last may be retried."""
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return writer.outputMode("update").foreachBatch(batch_fn)


def write_batch(
    rows: DataFrame, batch_id: int, output: str, dataset: str = "rows"
) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is retried."""
    rows.write.parquet(f"{output}/{dataset}/batch_id={batch_id}", mode="overwrite")


def publish_updates(
    aggregates_df: DataFrame, output: str, key: Sequence[str], day: Column
) -> DataStreamWriter:
    """Upsert each key's value whenever it changes, so that open windows are also visible.

    The update log is compacted into a table partitioned by ``day``, which the key must determine.
    """
    fields = dict(aggregates_df.dtypes)

    def write_updates(batch_df: DataFrame, batch_id: int) -> None:
        cycle, log_slot = divmod(batch_id, COMPACTION_INTERVAL_BATCHES)
        if cycle and not log_slot:
            _compact(batch_df.sparkSession, output, fields, key, day)
        versioned_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        versioned_df.write.parquet(f"{output}/rows/place={log_slot}", mode="overwrite")

    return for_each_batch(aggregates_df, output, write_updates)


def _get_compacted_table(output: str, fields: Fields) -> DayPartitionedTable:
    return DayPartitionedTable(f"{output}/settled", {**fields, "day": "date"})


def _read_latest_from_log(
    spark: SparkSession, output: str, fields: Fields, key: Sequence[str]
) -> DataFrame:
    log_df = read_rows(spark, output, {**fields, "batch_id": "bigint"})
    latest_values = [
        max_by(name, "batch_id").alias(name) for name in fields if name not in key
    ]
    return log_df.groupBy(*key).agg(*latest_values)


def _compact(
    spark: SparkSession, output: str, fields: Fields, key: Sequence[str], day: Column
) -> None:
    """Merge the update log into the compacted table, rewriting only affected days. Idempotent."""
    updates_df = checkpoint(
        _read_latest_from_log(spark, output, fields, key).withColumn("day", day)
    )
    table = _get_compacted_table(output, fields)
    unchanged_df = table.read_days(spark, collect_distinct_days(updates_df)).join(
        updates_df, list(key), "left_anti"
    )
    table.replace_days(updates_df.unionByName(unchanged_df))


def read_latest(
    spark: SparkSession, output: str, fields: Fields, key: Sequence[str]
) -> DataFrame:
    """Read the latest value written by ``publish_updates`` for each key."""
    updates_df = _read_latest_from_log(spark, output, fields, key)
    table = _get_compacted_table(output, fields)
    if not exists(spark, table.path):
        return updates_df
    return updates_df.unionByName(
        table.read(spark).drop("day").join(updates_df, list(key), "left_anti")
    )


def publish_rows(rows: DataFrame, output: str) -> DataStreamWriter:
    """Write immutable rows to an append-only Parquet sink."""
    return rows.writeStream.format("parquet").options(
        path=f"{output}/rows", checkpointLocation=f"{output}/checkpoint"
    )


def read_rows(spark: SparkSession, output: str, fields: Fields) -> DataFrame:
    """Read all rows published so far."""
    return ParquetTable(f"{output}/rows", fields).read(spark)
