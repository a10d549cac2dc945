"""Publish reruns of individual forecast days by overwriting them in the stored forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.operators.intervals import with_day
from roadflow.operators.joins import broadcast_if_small, skew_safe_join
from roadflow.runtime import checkpoint, run_concurrently
from roadflow.schemas import FORECAST_FIELDS, TABLE_SCHEMAS
from roadflow.sources.files import exists, write_report
from roadflow.sources.forecast_csv import (
    FOLDERS,
    gather_by_folder,
    read_forecasts,
    write_forecasts,
)
from roadflow.sources.tables import collect_distinct_days

OVERWRITE_KEYS = ["sensor_id", *FOLDERS]

_RERUN_FIELDS = TABLE_SCHEMAS["forecast_reruns"]


def publish_run(df: DataFrame, run_no: int, store_dir: str) -> None:
    """Overwrite only the (sensor, scenario, day) combinations present in this run.

    Other sensors' rows in a rewritten partition are preserved, and other partitions are untouched.
    Rows with a null ``datetime`` go to ``<store_dir>/quarantine``. Publishing is idempotent.
    """
    has_timestamp = col("datetime").isNotNull()
    run_df = with_day(df.filter(has_timestamp)).withColumn("run_no", lit(run_no))
    rejected_df = df.filter(~has_timestamp).select(*FORECAST_FIELDS)
    run_concurrently(
        df.sparkSession,
        lambda: _overwrite_sensor_partitions(run_df, f"{store_dir}/forecasts"),
        lambda: write_report(rejected_df, f"{store_dir}/quarantine/run_no={run_no}"),
    )


def publish_reruns(reruns: DataFrame, store_dir: str, max_runs: int = 10_000) -> None:
    """Publish each run in ``reruns`` in ascending ``run_no`` order.

    Each run is a separate job, so exceeding ``max_runs`` raises ``ValueError`` before any run is
    published.
    """
    runs = reruns.select("run_no").distinct().take(max_runs + 1)
    if len(runs) > max_runs:
        raise ValueError(f"Expected at most {max_runs} runs; raise max_runs for more.")
    for run_no in sorted(run.run_no for run in runs):
        publish_run(reruns.filter(col("run_no") == run_no), run_no, store_dir)


def _overwrite_sensor_partitions(run_df: DataFrame, path: str) -> None:
    spark = run_df.sparkSession
    if exists(spark, path):
        run_keys_df = checkpoint(run_df.select(*OVERWRITE_KEYS).distinct())
        affected_days = [day.isoformat() for day in collect_distinct_days(run_keys_df)]
        stored_df = read_forecasts(spark, path, _RERUN_FIELDS).filter(
            col("day").isin(affected_days)
        )
        affected_partitions = broadcast_if_small(
            run_keys_df.select(*FOLDERS).distinct()
        )
        affected_df = skew_safe_join(
            stored_df, affected_partitions, FOLDERS, "left_semi"
        )
        run_df = run_df.unionByName(
            skew_safe_join(affected_df, run_keys_df, OVERWRITE_KEYS, "left_anti")
        )
    write_forecasts(gather_by_folder(run_df), path, _RERUN_FIELDS)


def read_published_forecast(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current forecast, including each row's ``day`` and ``run_no``."""
    leading_cols = [*OVERWRITE_KEYS, "run_no"]
    df = read_forecasts(spark, f"{store_dir}/forecasts", _RERUN_FIELDS)
    return df.select(
        *leading_cols, *[name for name in df.columns if name not in leading_cols]
    )
