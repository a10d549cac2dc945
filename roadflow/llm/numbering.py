"""Consecutive row numbering within groups that are too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64
from pyspark.sql.types import BinaryType, NumericType, StringType

from roadflow.functions.columns import unique_column_name
from roadflow.operators.ordering import sum_preceding
from roadflow.runtime import get_target_parallelism


def with_group_row_number(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``group_col`` value (never null).

    A hash of each row's numeric, string and binary columns splits a group into one bucket per task
    and orders each bucket. The row number is the index within the bucket plus the total size of
    the preceding buckets. The order is therefore pseudorandom, and deterministic for a given number
    of shuffle partitions. ``df`` is read twice.
    """
    df = df.drop(output_col)
    hash_col, bucket_col, offset_col, group_key, bucket_key = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("draw", "block", "before", "g", "b")
    )
    hashable_columns = [
        "`" + field.name.replace("`", "``") + "`"
        for field in df.schema
        if isinstance(field.dataType, (NumericType, StringType, BinaryType))
    ]
    bucketed = df.withColumn(hash_col, xxhash64(*hashable_columns))
    bucketed = bucketed.withColumn(
        bucket_col, pmod(hash_col, lit(get_target_parallelism(df.sparkSession)))
    )

    bucket_sizes = bucketed.groupBy(
        col(group_col).alias(group_key), col(bucket_col).alias(bucket_key)
    ).count()
    preceding_count = sum_preceding(
        "count", Window.partitionBy(group_key).orderBy(bucket_key)
    )
    offsets = bucket_sizes.select(
        group_key, bucket_key, preceding_count.alias(offset_col)
    )

    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(hash_col))
        - 1
    )
    return (
        bucketed.withColumn(output_col, index_in_bucket)
        .join(
            offsets,
            [col(group_col) == col(group_key), col(bucket_col) == col(bucket_key)],
        )
        .withColumn(output_col, col(offset_col) + col(output_col))
        .drop(hash_col, bucket_col, offset_col, group_key, bucket_key)
    )
