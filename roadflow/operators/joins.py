"""Skew-safe joins between vehicle rows and lookup tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from roadflow.functions.columns import unique_column_name
from roadflow.runtime import checkpoint, get_target_parallelism

MAX_BROADCAST_BYTES = 128 * 1024**2

ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on ``keys`` so that Spark can split skewed partitions.

    Lookup tables grow with the road network, so no join hint is used: Spark broadcasts the table
    if it is small and shuffles otherwise. Adaptive query execution splits a skewed partition only
    when both sides come directly from a shuffle, which is not true of a table just aggregated on
    the join keys. Null-safe equality forces a separate shuffle. Null keys match each other.
    """
    aliases = {key: unique_column_name(rows, f"_lookup_{key}") for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left ``skew_safe_join`` with salting for hot keys.

    ``count`` names the column of ``lookup_df`` that holds each key's row count, so hot keys are
    known in advance. Their lookup rows are replicated once per salt, and ``rows`` is salted by
    input partition ID, which is stable across task retries. Only a bounded list of the hottest
    keys is broadcast; all other keys use salt 0.
    """
    num_salts_col, salt_col = (
        unique_column_name(rows, name) for name in ("_copies", "_salt")
    )
    required_salts = ceil(col(count) / ROWS_PER_SALT)
    num_salts = least(
        required_salts, lit(get_target_parallelism(rows.sparkSession))
    ).cast("int")
    hot_keys = (
        lookup_df.filter(col(count) > ROWS_PER_SALT)
        .orderBy(desc(count), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, num_salts.alias(num_salts_col))
    )
    salt = coalesce(spark_partition_id() % col(num_salts_col), lit(0))
    salted_rows = skew_safe_join(rows, broadcast(hot_keys), keys, "left").withColumn(
        salt_col, salt
    )
    replicated_lookup = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return skew_safe_join(salted_rows, replicated_lookup, [*keys, salt_col], how).drop(
        num_salts_col, salt_col
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` as JSON fits within ``MAX_BROADCAST_BYTES``. Triggers one full scan."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its measured size is small enough.

    Intended for aggregates that are usually tiny but unbounded, such as one row per sensor. Spark
    estimates their size from their input, and would shuffle all the vehicle rows before
    discovering that a broadcast was possible.
    """
    materialized = checkpoint(df)
    return broadcast(materialized) if is_broadcastable(materialized) else materialized
