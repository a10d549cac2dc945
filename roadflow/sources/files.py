"""File utilities for any Hadoop-compatible file system."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core, unless already configured.

    By default Spark launches one task per directory, which costs far more than the listing itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def move_part_files_in_order(
    spark: SparkSession, staging_dir: str, target_dir: str
) -> None:
    """Move staged part files to ``target_dir`` in name order, with increasing modification times.

    The streaming file source orders files by modification time, but parallel tasks can finish
    writing in any order.
    """
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    target_path = resolve_hadoop_path(spark, target_dir)[1]
    fs.mkdirs(target_path)
    names = sorted(status.getPath().getName() for status in fs.listStatus(staging_path))
    mtime_ms = 0
    for name in names:
        if name.startswith("part-"):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            fs.setTimes(staging_path.suffix(f"/{name}"), mtime_ms, -1)
            if not fs.rename(
                staging_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
            ):
                raise OSError(
                    f"Could not move {name} from {staging_dir} to {target_dir}."
                )


def write_report(df: DataFrame, path: str) -> None:
    """Write a report or quarantined rows as Parquet, overwriting any previous output.

    The rebalance hint avoids one small file per task when a large scan returns few rows.
    """
    df.hint("rebalance").write.parquet(path, mode="overwrite")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, to avoid reparsing data that is read repeatedly."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write ``document`` as JSON. Spark's commit protocol prevents partial output."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(document)))
    json_df.write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str) -> Any | None:
    """Read a document written by ``write_document``, or return None if none was committed."""
    row = spark.read.text(path).first() if exists(spark, path) else None
    return json.loads(row.value) if row else None
