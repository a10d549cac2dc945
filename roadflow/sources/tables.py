"""Parquet input tables and the tables that jobs persist between runs."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, sort_array

from roadflow.functions.columns import create_literal_df
from roadflow.schemas import TABLE_SCHEMAS, Fields, to_ddl
from roadflow.sources.files import exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def collect_distinct_days(df: DataFrame) -> list[dt.date]:
    """Return the sorted distinct ``day`` values. Dates are low-cardinality, so safe to collect."""
    return df.agg(sort_array(collect_set("day"))).first()[0]


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table owned by a job. Reads return an empty DataFrame until the first write."""

    path: str
    fields: Fields

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entire table."""
        return self._read_folders(spark, [self.path])

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table, regardless of the session's ``partitionOverwriteMode``."""
        self._overwrite(rows, "static")

    def _read_folders(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(spark, path)]
        if not existing_paths:
            return create_literal_df(spark, self.fields, [])
        reader = spark.read.schema(to_ddl(self.fields)).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.fields)

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        self._writer(rows).option("partitionOverwriteMode", mode).parquet(
            self.path, "overwrite"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.fields).write


@dataclass(frozen=True)
class DayPartitionedTable(ParquetTable):
    """A Parquet table partitioned by ``day``.

    Set ``laid_out`` to skip the shuffle on write when each input partition spans only a few days.
    """

    laid_out: bool = False

    def read_days(self, spark: SparkSession, days: list[dt.date]) -> DataFrame:
        """Read the partitions for ``days`` without listing any other partition."""
        return self._read_folders(spark, [f"{self.path}/day={day}" for day in days])

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Existing files are kept until every task has succeeded, so ``rows`` may be derived from them.
        """
        self._overwrite(rows, "dynamic")

    def empty_day(self, spark: SparkSession, day: dt.date) -> None:
        """Overwrite the partition for ``day`` with an empty Parquet file."""
        empty_df = create_literal_df(spark, self.fields, []).drop("day")
        empty_df.write.parquet(f"{self.path}/day={day}", "overwrite")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        rows = rows.select(*self.fields)
        return (
            rows if self.laid_out else rows.hint("rebalance", "day")
        ).write.partitionBy("day")
