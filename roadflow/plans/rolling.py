"""Rolling forecast that is recomputed as each day of history arrives.

The job maintains the following under ``output_dir``::

    summaries/  daily aggregates of history, used to fit the models
    models/     the models as of each day
    profiles/   the slot profiles as of each day
    forecasts/  the current forecast
    done/       each processed day's checksum and, if it could not be fitted, the reason
"""

import datetime as dt
import json
import logging
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, date_add, explode, sequence, xxhash64

from roadflow.functions.clock import slot_start
from roadflow.functions.columns import create_literal_df
from roadflow.models import incremental
from roadflow.models.training import TrafficModels
from roadflow.operators.forecasting import ForecastSettings, forecast_vehicles
from roadflow.operators.intervals import INTERVAL_KEYS, with_day
from roadflow.plans import modelling
from roadflow.runtime import checkpoint, run_concurrently, get_target_parallelism
from roadflow.schemas import FORECAST_FIELDS
from roadflow.sources.files import exists, read_json_document, write_document
from roadflow.sources.forecast_csv import read_forecasts, write_forecasts
from roadflow.sources.model_store import models_from_dict
from roadflow.sources.tables import DayPartitionedTable

FORECAST_HORIZON_DAYS = 7

_OBSERVATION_KEY = ["obs_id"]
_ROLLING_FORECAST_FIELDS = {**FORECAST_FIELDS, "as_of": "date"}

logger = logging.getLogger(__name__)


def reforecast_new_days(
    history: DataFrame,
    output_dir: str,
    since: dt.date = dt.date.min,
    settings: ForecastSettings = ForecastSettings(days=FORECAST_HORIZON_DAYS),
) -> list[dt.date]:
    """Refit and forecast as of each day affected by new or changed usable observations.

    Processes and returns the new or changed days and all later days, from ``since`` onwards. Each
    gets models and profiles built from all history up to that day, and its forecast overwrites the
    following days. A day with insufficient history is recorded and leaves the forecast unchanged.
    Progress is committed only after all outputs are written, so an interrupted run is safe to retry.
    """
    spark = history.sparkSession
    history_with_day = with_day(history)
    progress = read_progress(spark, output_dir)
    checksum_expr = bit_xor(
        xxhash64(
            *_OBSERVATION_KEY, *INTERVAL_KEYS, "velocity", "travel_time", "accident"
        )
    )
    checksums = dict(history_with_day.groupBy("day").agg(checksum_expr).collect())
    changed_days = [
        day
        for day, checksum in checksums.items()
        if progress.get(day, {}).get("checksum") != checksum
    ]
    if not changed_days:
        return []

    summaries = _update_summaries(
        history_with_day.filter(col("day").isin(changed_days)), output_dir
    )
    progress |= {day: {"checksum": checksums[day]} for day in changed_days}
    refit_days = sorted(day for day in progress if day >= max(since, min(changed_days)))
    models_by_day, skip_reasons = (
        incremental.fit_models_as_of(summaries, refit_days) if refit_days else ({}, {})
    )
    if models_by_day:
        _publish_forecasts(
            checkpoint(incremental.profiles_as_of(summaries, models_by_day)),
            models_by_day,
            output_dir,
            settings,
        )
    for day in refit_days:
        progress[day]["not_fitted"] = skip_reasons.get(day)
        if day in skip_reasons:
            logger.warning("No forecast as of %s. %s", day, skip_reasons[day])
    write_document(
        spark,
        f"{output_dir}/done",
        {str(day): entry for day, entry in progress.items()},
    )
    return refit_days


def _update_summaries(changed_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the summaries of the days in ``changed_df`` and return the full summary tables."""
    spark = changed_df.sparkSession
    new_summaries = incremental.summarize_days(changed_df, _OBSERVATION_KEY)
    tables = {
        name: DayPartitionedTable(
            f"{output_dir}/summaries/{name}", schema, laid_out=name == "roads"
        )
        for name, schema in incremental.SUMMARY_SCHEMAS.items()
    }
    run_concurrently(
        spark,
        *[partial(tables[name].replace_days, df) for name, df in new_summaries.items()],
    )
    return {name: table.read(spark) for name, table in tables.items()}


def _publish_forecasts(
    profiles: DataFrame,
    models_by_day: Mapping[dt.date, TrafficModels],
    output_dir: str,
    settings: ForecastSettings,
) -> None:
    """Write the models, profiles and forecast for each as-of day.

    Forecast days that the next as-of day would immediately overwrite are not generated.
    """
    spark = profiles.sparkSession
    days = list(models_by_day)
    horizons = [
        min((next_day - day).days, settings.days)
        for day, next_day in zip(days, days[1:])
    ]
    as_of = incremental.value_for_step(map(str, days), "date")
    last_day = date_add(
        as_of, incremental.value_for_step([*horizons, settings.days], "int")
    )
    calendar = (
        profiles.repartition(get_target_parallelism(spark), "sensor_id")
        .withColumn("day", explode(sequence(date_add(as_of, 1), last_day)))
        .withColumn("datetime", slot_start("day", "interval_index"))
        .withColumn("as_of", as_of)
    )
    stacked_models = incremental.stack_models(list(models_by_day.values()))
    vehicles = forecast_vehicles(
        calendar, *stacked_models, settings.policies, settings.seed, ["as_of"]
    )

    daily_profiles = profiles.withColumn("day", as_of).drop("step")
    profile_table = DayPartitionedTable(
        f"{output_dir}/profiles", dict(daily_profiles.dtypes)
    )
    model_table = _model_table(output_dir)
    model_rows = [
        (json.dumps(asdict(models)), str(day)) for day, models in models_by_day.items()
    ]
    run_concurrently(
        spark,
        lambda: write_forecasts(
            vehicles, modelling.forecast_folder(output_dir), _ROLLING_FORECAST_FIELDS
        ),
        lambda: profile_table.replace_days(daily_profiles),
        lambda: model_table.replace_days(
            create_literal_df(spark, model_table.fields, model_rows)
        ),
    )


def _model_table(output_dir: str) -> DayPartitionedTable:
    return DayPartitionedTable(
        f"{output_dir}/models", {"models": "string", "day": "date"}
    )


def read_progress(spark: SparkSession, output_dir: str) -> dict[dt.date, dict]:
    """Read each processed day's ``checksum`` and, if it has no forecast, its ``not_fitted`` reason."""
    progress = read_json_document(spark, f"{output_dir}/done") or {}
    return {dt.date.fromisoformat(day): entry for day, entry in progress.items()}


def read_models(
    spark: SparkSession, output_dir: str, as_of: dt.date
) -> TrafficModels | None:
    """Load the models fitted on history through ``as_of``, or return None if there are none."""
    row = _model_table(output_dir).read_days(spark, [as_of]).first()
    return models_from_dict(json.loads(row.models)) if row else None


def read_rolling_forecast(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current forecast. ``as_of`` is the last day of history used for each row."""
    path = modelling.forecast_folder(output_dir)
    if not exists(spark, path):
        return create_literal_df(spark, {**_ROLLING_FORECAST_FIELDS, "day": "date"}, [])
    return read_forecasts(spark, path, _ROLLING_FORECAST_FIELDS)
