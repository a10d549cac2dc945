"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Predicate pushdown inlines a column's expression into every filter that references it, which
    multiplies the cost of string parsing. The output of a generator is never inlined.
    """
    return df.withColumn(col_name, explode(array(expr)))
