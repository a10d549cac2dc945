"""Small helpers for building column expressions."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    try_divide,
    when,
)

from roadflow.schemas import Fields, to_ddl

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal of ``data_type``, such as an array of structs.

    A Column is returned unchanged.
    """
    if isinstance(value, Column):
        return value
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, fields: Fields, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Build a small DataFrame from ``rows``. Unlike ``createDataFrame``, needs no Python worker."""
    rows_array = typed_literal(
        [dict(zip(fields, row)) for row in rows], f"array<struct<{to_ddl(fields)}>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows_array))
        .filter(lit(bool(rows)))
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean, skipping null values and weights; null if the total weight is 0."""
    value = to_column(value)
    weight = to_column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
