"""Helpers for reading input tables and materializing intermediate results to shared storage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadflow.runtime import new_scratch_path
from roadflow.sources.files import resolve_hadoop_path
from roadflow.sources.tables import table_path

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and authority Spark resolves."""
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file to any file system that Spark can access, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class ScratchTable:
    """A DataFrame eagerly materialized as a new Parquet table in the shared scratch directory.

    The table survives executor loss, so upstream shuffle files are released immediately.
    As a context manager, it returns the DataFrame and deletes the table on exit.
    """

    def __init__(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ):
        spark = rows.sparkSession
        self._path = new_scratch_path(spark, label)
        previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            rows.write.options(**(options or {})).parquet(self._path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_cleanup)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete this table's scratch directory."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.rows.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()
