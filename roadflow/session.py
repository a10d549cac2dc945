"""SparkSession builders with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on AQE to split skewed partitions and to broadcast sides that are small at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark records only average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Allow AQE to resize the partitions of cached tables too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is far slower than
    # running without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A study compiles several hundred generated classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "roadflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``, which only ``settings`` can override.

    Master, memory and parallelism come from ``spark-submit``.
    """
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # File and task overhead is low in local mode, so split even small inputs across cores.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_conf, **(settings or {})})
