"""Command-line interface with one subcommand per job."""

import argparse
import datetime as dt
import logging
from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.features import filter_usable_rows
from roadflow.operators.forecasting import ForecastSettings
from roadflow.plans import (
    evaluate,
    explore,
    ingest,
    modelling,
    prepare,
    rolling,
    scoring,
    study,
)
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.session import build_session
from roadflow.sources.database import get_configured_database
from roadflow.sources.files import write_report
from roadflow.sources.result_sets import read_result_lines
from roadflow.sources.tables import read_table
from roadflow.streaming import feed, incidents, landing, regimes

# Maps each streaming job name to its function and the landing directories it reads.
_STREAMING_JOBS = {
    "ingest": (feed.ingest_feed, ["sensor_feed"]),
    "interval-stats": (feed.track_interval_stats, ["sensor_feed"]),
    "accident-risk": (feed.track_accident_risk, ["sensor_feed"]),
    "regimes": (regimes.track_regimes, ["sensor_feed"]),
    "alerts": (incidents.alert_primary_incidents, ["incidents"]),
    "incident-impact": (incidents.match_incident_impact, ["sensor_feed", "incidents"]),
    "daily-files": (regimes.track_daily_files, [landing.DAILY_FILES_SOURCE]),
}
# Streaming jobs whose results depend on the road configuration.
_ROAD_STREAMING_JOBS = {"interval-stats", "regimes", "alerts", "incident-impact"}

_DEFAULTS = ForecastSettings()

_OPTIONS = {
    "--seed": {"type": int, "default": _DEFAULTS.seed, "help": "seed of all draws"},
    "--start": {
        "type": dt.date.fromisoformat,
        "default": _DEFAULTS.start,
        "help": "first day",
    },
    "--days": {
        "type": int,
        "default": _DEFAULTS.days,
        "help": "number of days to forecast",
    },
    "--since": {
        "type": dt.date.fromisoformat,
        "default": dt.date.min,
        "help": "first day to fit",
    },
    "--ahead": {
        "type": int,
        "default": rolling.FORECAST_HORIZON_DAYS,
        "help": "number of days to forecast",
    },
    "--through": {
        "type": dt.date.fromisoformat,
        "default": dt.date.max,
        "help": "last day",
    },
    "--sensor": {"type": int, "required": True, "help": "id of the sensor"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--load-no": {
        "type": int,
        "required": True,
        "help": "number that identifies this load",
    },
    "--once": {"action": "store_true", "help": "process what has landed, then stop"},
    "--partitions": {
        "type": int,
        "default": 16,
        "help": "state partitions; fixed at first start",
    },
    "--files": {
        "type": int,
        "default": 64,
        "help": "most files of a source in one micro-batch",
    },
    "--miles": {
        "type": float,
        "default": DEFAULT_ROAD_CONFIG.miles,
        "help": "length of the stretch",
    },
    "--lanes": {
        "type": int,
        "default": DEFAULT_ROAD_CONFIG.lanes,
        "help": "lanes of the stretch",
    },
    "--speeding": {
        "type": float,
        "default": DEFAULT_ROAD_CONFIG.speeding_mph,
        "help": "least speeding mph",
    },
    "name": {"choices": _STREAMING_JOBS, "help": "which streaming job to run"},
}
_FORECAST_OPTIONS = ["--seed", "--start", "--days"]
_ROAD_OPTIONS = ["--miles", "--speeding"]


def _build_forecast_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(start=args.start, days=args.days, seed=args.seed)


def _build_road_segment(args: Namespace) -> RoadConfig:
    return RoadConfig(miles=args.miles, lanes=args.lanes, speeding_mph=args.speeding)


def _read_raw_tables(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_table(spark, args.input, name) for name in ("passages", "interval_catalog")
    ]


def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Run or resume an end-to-end study, from the raw tables to the policy comparison."""
    study.run_traffic_study(
        spark,
        args.input,
        args.output,
        _build_forecast_settings(args),
        _build_road_segment(args),
    ).show()


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploration report on the raw tables."""
    explore.explore_history(
        *_read_raw_tables(spark, args), args.output, _build_road_segment(args)
    ).show()


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Export all raw tables as daily CSV files and quarantine rejected passages."""
    prepare.prepare_daily_files(
        *_read_raw_tables(spark, args), args.output, stretch=_build_road_segment(args)
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export daily CSV files from the raw tables for days not yet fully exported."""
    days = prepare.export_missing_days(
        *_read_raw_tables(spark, args),
        args.output,
        args.through,
        stretch=_build_road_segment(args),
    )
    print(f"Exported {len(days)} days.")


def _run_extract(spark: SparkSession, args: Namespace) -> None:
    """Export one sensor's database as daily CSV files. The input is its JDBC URL."""
    source = get_configured_database(spark, url=args.input)
    prepare.prepare_sensor_database(
        spark, source, args.sensor, args.output, stretch=_build_road_segment(args)
    )


def _run_model(spark: SparkSession, args: Namespace) -> None:
    """Train models on a directory of daily CSV files, forecast, and write all result sets."""
    modelling.model_and_forecast(
        spark,
        args.input,
        args.output,
        _build_forecast_settings(args),
        _build_road_segment(args),
    )


def _run_reforecast(spark: SparkSession, args: Namespace) -> None:
    """For each new day of observations, refit and overwrite the forecast for later days."""
    history_df = filter_usable_rows(read_table(spark, args.input, "observations"))
    settings = ForecastSettings(days=args.ahead, seed=args.seed)
    days = rolling.reforecast_new_days(history_df, args.output, args.since, settings)
    print(f"Forecast afresh for {len(days)} new days of history.")


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score the raw passages with saved models."""
    passages_df = read_table(spark, args.input, "passages")
    scored_df = scoring.score_passages(
        passages_df, args.models, _build_road_segment(args)
    )
    write_report(scored_df, f"{args.output}/scored_passages")


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compare history and policies in a directory of result files."""
    lines_df = read_result_lines(spark, args.input)
    evaluate.evaluate_studies(lines_df, args.output, _build_road_segment(args)).show()


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of sensor feed readings into the interval store."""
    ingest.upsert_readings(read_table(spark, args.input, "sensor_feed"), args.output)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of passages into the stored interval statistics."""
    passages_df = read_table(spark, args.input, "passages")
    ingest.merge_interval_statistics(
        passages_df, args.load_no, args.output, _build_road_segment(args)
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the landing directories under the input path."""
    job, sources = _STREAMING_JOBS[args.name]
    if args.name in _ROAD_STREAMING_JOBS:
        job = partial(job, stretch=_build_road_segment(args))
    session = landing.create_stream_session(spark, args.partitions)
    report = landing.run_live(
        session, job, sources, args.input, args.output, args.files, args.once
    )
    print(f"Caught up; {report.late_rows} rows came too late to be counted.")


_COMMANDS = {
    "study": (_run_study, _FORECAST_OPTIONS + _ROAD_OPTIONS),
    "explore": (_run_explore, _ROAD_OPTIONS),
    "prepare": (_run_prepare, ["--miles"]),
    "export": (_run_export, ["--through", "--miles"]),
    "extract": (_run_extract, ["--sensor", "--miles"]),
    "model": (_run_model, _FORECAST_OPTIONS + ["--speeding"]),
    "reforecast": (_run_reforecast, ["--since", "--ahead", "--seed"]),
    "score": (_run_score, ["--models", "--miles"]),
    "evaluate": (_run_evaluate, ["--miles"]),
    "merge": (_run_merge, []),
    "refresh": (_run_refresh, ["--load-no", "--speeding"]),
    "stream": (
        _run_stream,
        ["name", "--once", "--partitions", "--files", "--lanes", *_ROAD_OPTIONS],
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate the arguments. ``run`` is set to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-sensor jobs on Spark."
    )
    parser.set_defaults(
        miles=DEFAULT_ROAD_CONFIG.miles,
        lanes=DEFAULT_ROAD_CONFIG.lanes,
        speeding=DEFAULT_ROAD_CONFIG.speeding_mph,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument(
            "--output", required=True, help="folder that the job writes into"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    if not all(
        0 < value < float("inf") for value in (args.miles, args.lanes, args.speeding)
    ):
        parser.error("--miles, --lanes and --speeding must be positive")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    args.run(build_session(f"roadflow {args.command}"), args)
