"""Tests that the data stores stay consistent across loads, retries and reruns."""

from roadflow.plans import ingest, reruns
from tests.builders import (
    at,
    get_data_file_mtimes,
    make_forecast_row,
    make_passage,
    make_reading,
    make_input_df,
)
from tests.compare import assert_same_rows, collect_rows

TUESDAY = "2024-06-04 08:00"
WEDNESDAY = "2024-06-05 08:00"


def test_full_load_overwrites_all_partitions_and_quarantines_invalid_rows(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ingest.load_readings(
        make_input_df(spark, "sensor_feed", [make_reading(1, TUESDAY)]), str(tmp_path)
    )
    invalid_cases = {
        "missing_time": {"passed_at": None},
        "missing_vehicle_type": {"vehicle_type": None},
        "bad_velocity": {"velocity": None},
        "bad_accident_code": {"accident": 2},
    }
    readings = [
        make_reading(2),
        make_reading(2),
        *[make_reading(3, **overrides) for overrides in invalid_cases.values()],
    ]
    ingest.load_readings(make_input_df(spark, "sensor_feed", readings), str(tmp_path))

    stored_df = ingest.read_loaded_readings(spark, str(tmp_path))
    assert (
        collect_rows(stored_df.select("reading_id", "table_name"))
        == [(2, "dt_2024_06_03_08_00_00")] * 2
    )
    reasons_df = spark.read.parquet(str(tmp_path / "quarantine")).select("reason")
    assert_same_rows(collect_rows(reasons_df), [(reason,) for reason in invalid_cases])


def merge(spark, store_dir, *rows) -> list[tuple]:
    ingest.upsert_readings(make_input_df(spark, "sensor_feed", rows), str(store_dir))
    current_df = ingest.read_merged_readings(spark, str(store_dir))
    return sorted(collect_rows(current_df.select("reading_id", "datetime")))


def test_upsert_moves_reading_between_partitions_without_rewriting_others(
    spark, tmp_path
):
    merge(spark, tmp_path, make_reading(1), make_reading(2, TUESDAY))
    tuesday_mtimes = get_data_file_mtimes(tmp_path / "versions" / "day=2024-06-04")
    assert merge(spark, tmp_path, make_reading(1, WEDNESDAY)) == [
        (1, at(WEDNESDAY)),
        (2, at(TUESDAY)),
    ]
    assert (
        tuesday_mtimes
        and get_data_file_mtimes(tmp_path / "versions" / "day=2024-06-04")
        == tuesday_mtimes
    )
    assert spark.read.parquet(str(tmp_path / "versions")).count() == 2

    all_mtimes = get_data_file_mtimes(tmp_path)
    merge(spark, tmp_path, make_reading(1, WEDNESDAY), make_reading(1))
    assert get_data_file_mtimes(tmp_path) == all_mtimes


def test_deleted_reading_is_restored_only_by_newer_version(spark, tmp_path):
    assert merge(spark, tmp_path, make_reading(1, delay_min=60, passed_at=None)) == []
    assert merge(spark, tmp_path, make_reading(1, delay_min=1)) == []
    assert merge(spark, tmp_path, make_reading(1, delay_min=90)) == [(1, at("08:00"))]


def test_retrying_load_with_missing_commit_marker_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    late_df = make_input_df(
        spark,
        "passages",
        [make_passage(2, velocity=60.0), make_passage(3, velocity=70.0)],
    )
    ingest.merge_interval_statistics(
        make_input_df(spark, "passages", [make_passage(1, velocity=50.0)]), 1, store_dir
    )
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_document", lambda *_: None)
        ingest.merge_interval_statistics(late_df, 2, store_dir)
    ingest.merge_interval_statistics(late_df, 2, store_dir)
    statistics = collect_rows(ingest.read_interval_statistics(spark, store_dir))
    assert_same_rows(statistics, [(1, at("08:00"), 3, 1, 0, 60.0, 10.0)])

    committed_mtimes = get_data_file_mtimes(tmp_path)
    ingest.merge_interval_statistics(late_df, 2, store_dir)
    assert get_data_file_mtimes(tmp_path) == committed_mtimes


def test_rerun_replaces_only_rows_with_matching_keys(spark, tmp_path):
    def publish_and_read(*rows):
        reruns.publish_reruns(
            make_input_df(spark, "forecast_reruns", rows), str(tmp_path)
        )
        return sorted(
            collect_rows(
                reruns.read_published_forecast(spark, str(tmp_path)).select(
                    "id", "run_no"
                )
            )
        )

    publish_and_read(
        make_forecast_row(1, run_no=1),
        make_forecast_row(2, run_no=1),
        make_forecast_row(3, run_no=1, sensor_id=2),
        make_forecast_row(4, run_no=1, scenario="extra_lane"),
    )
    other_partition_mtimes = get_data_file_mtimes(
        tmp_path / "forecasts" / "scenario=extra_lane"
    )
    rerun_rows = [
        make_forecast_row(5, run_no=2),
        make_forecast_row(6, run_no=2, sensor_id=2, datetime=None),
    ]
    assert (
        publish_and_read(*rerun_rows)
        == publish_and_read(*rerun_rows)
        == [(3, 1), (4, 1), (5, 2)]
    )
    assert other_partition_mtimes
    assert (
        get_data_file_mtimes(tmp_path / "forecasts" / "scenario=extra_lane")
        == other_partition_mtimes
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("id")
    ) == [(6,)]
