"""Export a forecast for external consumers as CSV files sorted by vehicle, plus volume profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from roadflow.operators.features import interval_volume
from roadflow.operators.intervals import with_day, with_slot
from roadflow.operators.joins import broadcast_if_small, skew_safe_join
from roadflow.operators.ordering import sum_preceding
from roadflow.operators.summaries import SCENARIO_KEYS, build_volume_dataset
from roadflow.plans.modelling import forecast_folder, forecast_results
from roadflow.runtime import checkpoint, run_concurrently, get_target_parallelism
from roadflow.sources.forecast_csv import FOLDERS, read_forecasts, write_forecasts
from roadflow.sources.result_sets import read_results, write_results

_SENSOR_PARTITION_KEYS = [*FOLDERS, "sensor_id"]
_PROFILES_DIR = "volume_distribution"


def publish_delivery(vehicles: DataFrame, output_dir: str) -> None:
    """Write usable forecast rows and their volume profiles, overwriting the previous export.

    When the files of a scenario-day partition are read in name order, each sensor's vehicles are
    sorted by ``id`` and then time. Range partitioning spreads a high-volume sensor across several
    tasks and files.
    """
    spark = vehicles.sparkSession
    sort_cols = ["sensor_id", "id", "datetime"]
    partitioned_df = with_day(vehicles).repartitionByRange(
        get_target_parallelism(spark), *FOLDERS, *sort_cols
    )
    profiles = {
        _PROFILES_DIR: build_volume_dataset(interval_volume(vehicles, SCENARIO_KEYS))
    }
    run_concurrently(
        spark,
        lambda: write_forecasts(
            partitioned_df,
            forecast_folder(output_dir),
            line_order=sort_cols,
            compress=False,
        ),
        lambda: write_results(spark, profiles, forecast_results(output_dir)),
    )


def read_delivery(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the exported vehicles, adding ``position``, the row number per partition and sensor.

    ``mean_volume`` and ``time_vector`` are joined from the exported profiles by slot.
    """
    # A sensor's lines are contiguous within each file split.
    location_cols = {
        "split": struct("_metadata.file_name", "_metadata.file_block_start"),
        "line": monotonically_increasing_id(),
    }
    lines = checkpoint(
        read_forecasts(spark, forecast_folder(output_dir)).withColumns(location_cols)
    )
    preceding_lines = sum_preceding(
        "lines", Window.partitionBy(*_SENSOR_PARTITION_KEYS).orderBy("split")
    )
    split_offsets = (
        lines.groupBy(*_SENSOR_PARTITION_KEYS, "split")
        .agg(count("*").alias("lines"), F.min("line").alias("first_line"))
        .select(
            *_SENSOR_PARTITION_KEYS,
            "split",
            (preceding_lines - col("first_line") + 1).alias("shift")
        )
    )
    numbered_df = skew_safe_join(
        lines, broadcast_if_small(split_offsets), [*_SENSOR_PARTITION_KEYS, "split"]
    )
    numbered_df = numbered_df.withColumn("position", col("line") + col("shift")).drop(
        *location_cols, "shift"
    )

    join_keys = [*SCENARIO_KEYS, "interval_index"]
    profiles = read_results(spark, forecast_results(output_dir), _PROFILES_DIR)
    return skew_safe_join(
        with_slot(numbered_df),
        profiles.select(*join_keys, "mean_volume", "time_vector"),
        join_keys,
    )
