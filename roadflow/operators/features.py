"""Feature engineering and train/test splitting for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, count, sin, when

from roadflow.functions import clock, draws
from roadflow.functions.measures import fixed_regime, fourth_root, is_valid_measurement
from roadflow.operators.intervals import INTERVAL_KEYS, with_slot
from roadflow.operators.joins import salted_join

SPLIT_SEED = 68
TEST_FRACTION = 0.1


def is_usable() -> Column:
    """Return whether a row has a timestamp and a valid speed and travel time."""
    return (
        col("datetime").isNotNull()
        & is_valid_measurement("velocity")
        & is_valid_measurement("travel_time")
    )


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep the observation or forecast rows that are valid input for models and summaries."""
    return df.filter(is_usable())


def with_fixed_regime(df: DataFrame) -> DataFrame:
    """Add ``cluster_num`` using the standard speed thresholds."""
    return df.withColumn("cluster_num", fixed_regime())


def interval_volume(df: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Count rows as ``volume`` per group and exact ``datetime``."""
    return df.groupBy(*by, "datetime").agg(count("*").alias("volume"))


def attach_interval_volume(
    df: DataFrame, traffic: DataFrame | None = None
) -> DataFrame:
    """Add the interval's ``volume`` to each vehicle, counted from ``traffic`` (default: ``df``)."""
    volumes = interval_volume(df if traffic is None else traffic)
    return salted_join(df, volumes, INTERVAL_KEYS, "volume")


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``weekday``, the slot index, and its cyclical encoding (angle, cosine and sine)."""
    angle = clock.slot_angle("interval_index")
    return with_slot(df).withColumns(
        {
            "weekday": clock.is_weekday("datetime"),
            "interval_rad": angle,
            "interval_cos": cos(angle),
            "interval_sin": sin(angle),
        }
    )


def with_fourth_roots(
    df: DataFrame, columns: Sequence[str] = ("velocity", "travel_time")
) -> DataFrame:
    """Add the fourth root of each of ``columns`` as ``root4_<name>``."""
    return df.withColumns({f"root4_{name}": fourth_root(name) for name in columns})


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the row-level features, which need no aggregation or join."""
    return with_fourth_roots(with_time_features(df))


def build_observation_features(observations: DataFrame) -> DataFrame:
    """Add every model feature to usable observations."""
    return with_row_features(attach_interval_volume(observations))


def is_test_row(
    key_cols: Sequence[str],
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
) -> Column:
    """Return whether a row is in the test set, based only on ``key_cols`` and the seed."""
    return draws.uniform(seed, "split", *key_cols) < test_fraction


def train_test_split(
    df: DataFrame, key_cols: Sequence[str], seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test'), which is stable across reruns, reordering and new rows."""
    return df.withColumn(
        "split", when(is_test_row(key_cols, seed), "test").otherwise("train")
    )
