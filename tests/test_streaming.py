"""Tests for streaming job output across restarts. Final results are covered in test_queries."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from roadflow.queries.live import STREAM_ACCIDENT_RISK_SQL, stream_regime_tracking
from roadflow.runtime import get_target_parallelism
from roadflow.streaming import feed, incidents, landing, regimes, sinks
from roadflow.streaming.landing import (
    run_available_now,
    write_to_landing,
    read_landing,
    replay,
    create_stream_session,
)
from tests.builders import at, make_incident, make_reading, make_input_df
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, tmp_path, output, configure):
    """Return a function that writes source rows to the landing zone and runs a job from its checkpoint."""
    configure("spark.sql.shuffle.partitions", 2)

    def write_and_run(job, **sources):
        for source, rows in sources.items():
            write_to_landing(make_input_df(spark, source, rows), str(tmp_path), source)
        streams = [read_landing(spark, str(tmp_path), source) for source in sources]
        return run_available_now(job(*streams, output))

    return write_and_run


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a function that makes the next micro-batch fail after writing but before Spark commits it."""
    for_each_batch = sinks.for_each_batch

    def failing_for_each_batch(stream, output, batch_handler):
        def write_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("lost the machine")

        monkeypatch.undo()
        return for_each_batch(stream, output, write_then_crash)

    return lambda: monkeypatch.setattr(sinks, "for_each_batch", failing_for_each_batch)


def test_stream_session_overrides_only_shuffle_partitions_and_state_store(
    spark, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    session = create_stream_session(spark, partitions=3)
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_rows_dropped_by_watermark_are_reported(spark, run):
    assert (
        run(feed.track_interval_stats, sensor_feed=[make_reading(1, "12:00")]).late_rows
        == 0
    )
    assert (
        run(
            feed.track_interval_stats, sensor_feed=[make_reading(2), make_reading(3)]
        ).late_rows
        == 2
    )


def test_replay_state_does_not_grow_with_archive_size(spark, tmp_path):
    def measure_peak_state_rows(days: int) -> int:
        timestamps = [
            f"2024-06-{day + 10} {hour:02}:00"
            for day in range(days)
            for hour in range(24)
        ]
        archive = {
            "sensor_feed": make_input_df(
                spark,
                "sensor_feed",
                map(make_reading, range(len(timestamps)), timestamps),
            )
        }
        output = str(tmp_path / str(days))
        hours_per_file = 24 // get_target_parallelism(spark)
        report = replay(archive, feed.track_interval_stats, output, 1, hours_per_file)
        assert report.late_rows == 0
        assert feed.read_interval_stats(spark, output).count() == len(timestamps)
        return report.peak_state_rows

    assert measure_peak_state_rows(days=6) == measure_peak_state_rows(days=2) > 0


def test_replay_state_partition_count_is_capped(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 150)
    monkeypatch.setattr(landing, "_REPLAYED_ROWS_PER_PARTITION", 1)
    partition_counts = []

    def job(stream, output):
        partition_counts.append(
            int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return sinks.publish_rows(stream, output)

    for num_rows in (70, 140):
        archive = {
            "sensor_feed": make_input_df(
                spark, "sensor_feed", map(make_reading, range(num_rows))
            )
        }
        replay(archive, job, str(tmp_path / str(num_rows)), deliveries=1)
        assert (
            spark.read.parquet(str(tmp_path / str(num_rows) / "rows")).count()
            == num_rows
        )
    assert partition_counts[0] == partition_counts[1] < 70


def test_replay_flushes_pending_alerts(spark, output):
    reports_df = make_input_df(
        spark,
        "incidents",
        [make_incident(1, "08:00"), make_incident(2, "23:59", delay_min=0)],
    )
    replay({"incidents": reports_df}, incidents.alert_primary_incidents, output)
    alerts_df = incidents.read_alerts(spark, output).select("incident_id")
    assert sorted(collect_rows(alerts_df)) == [(1,), (2,)]


def test_ingest_is_exactly_once_despite_late_data_and_crash(
    spark, run, output, crash_after_writing
):
    run(
        feed.ingest_feed,
        sensor_feed=[
            make_reading(1, "2024-06-30 08:00"),
            make_reading(2, velocity=0.0),
        ],
    )
    crash_after_writing()
    with pytest.raises(StreamingQueryException):
        run(
            feed.ingest_feed,
            sensor_feed=[
                make_reading(3),
                make_reading(3),
                make_reading(3, delay_min=31),
            ],
        )
    run(
        feed.ingest_feed,
        sensor_feed=[
            make_reading(1, "2024-06-30 08:00"),
            make_reading(2, velocity=0.0),
        ],
    )

    stored_df = feed.read_ingested_readings(spark, output).select(
        "reading_id", "on_time"
    )
    assert sorted(collect_rows(stored_df)) == [(1, True), (3, False), (3, True)]
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        "reading_id", "reason"
    )
    assert collect_rows(quarantined_df) == [(2, "bad_velocity")]


def test_open_interval_is_published_then_updated_by_late_data(
    spark, run, output, crash_after_writing
):
    def read_volumes():
        return dict(
            collect_rows(
                feed.read_interval_stats(spark, output).select("datetime", "volume")
            )
        )

    future_dated_reading = make_reading(9, "2024-06-04 08:00", delay_min=-1440)
    latest_reading = make_reading(2, "08:44", delay_min=0)
    run(
        feed.track_interval_stats,
        sensor_feed=[make_reading(1), future_dated_reading, latest_reading],
    )
    assert read_volumes() == {at("08:00"): 1, at("08:30"): 1}
    crash_after_writing()
    with pytest.raises(StreamingQueryException):
        run(
            feed.track_interval_stats,
            sensor_feed=[latest_reading, make_reading(3, "08:14", delay_min=30)],
        )
    run(feed.track_interval_stats, sensor_feed=[])
    assert read_volumes() == {at("08:00"): 2, at("08:30"): 1}


def test_alert_is_emitted_only_after_watermark_passes_incident(spark, run, output):
    def run_and_get_alert_ids(*reports):
        run(incidents.alert_primary_incidents, incidents=reports)
        return sorted(
            row.incident_id for row in incidents.read_alerts(spark, output).collect()
        )

    def make_heartbeat(time):
        return {"reported_at": at(time)}

    assert run_and_get_alert_ids(make_incident(2, "10:20", duration=120)) == []
    assert run_and_get_alert_ids(
        make_incident(1, "10:00", delay_min=30), make_incident(3, "10:45")
    ) == [1]
    assert run_and_get_alert_ids(
        make_incident(3, "10:45"), make_incident(4, "11:15"), make_heartbeat("12:00")
    ) == [1, 3]
    assert run_and_get_alert_ids(make_heartbeat("2024-06-04 01:00")) == [1, 3]
    assert spark.read.format("statestore").load(f"{output}/checkpoint").isEmpty()


def test_readings_join_incidents_regardless_of_arrival_order(spark, run, output):
    job = incidents.match_incident_impact
    run(
        job,
        sensor_feed=[make_reading(1, "10:16")],
        incidents=[make_incident(7, "00:05", duration=5_000)],
    )
    run(
        job,
        sensor_feed=[make_reading(2, "20:00")],
        incidents=[make_incident(8, "10:10", delay_min=30)],
    )
    midnight_readings = [
        make_reading(3, "23:59", delay_min=30),
        make_reading(4, "2024-06-04 00:15", delay_min=20),
    ]
    run(job, sensor_feed=midnight_readings, incidents=[])
    matches_df = incidents.read_incident_impact(spark, output).select(
        "reading_id", "incident_id"
    )
    assert sorted(collect_rows(matches_df)) == [(1, 7), (1, 8), (2, 7), (3, 7)]


@pytest.mark.parametrize(
    "job, sources",
    [
        (feed.track_accident_risk, ["sensor_feed"]),
        (incidents.match_incident_impact, ["sensor_feed", "incidents"]),
    ],
)
def test_state_size_stays_bounded_over_time(spark, tmp_path, output, job, sources):
    session = create_stream_session(spark, partitions=1)
    state_row_counts = []
    for day in (10, 13, 16):
        rows_by_source = {
            "sensor_feed": [make_reading(day, f"2024-06-{day} 10:16")],
            "incidents": [make_incident(day, f"2024-06-{day} 10:00")],
        }
        for source in sources:
            write_to_landing(
                make_input_df(spark, source, rows_by_source[source]),
                str(tmp_path),
                source,
            )
        streams = [read_landing(session, str(tmp_path), source) for source in sources]
        query = job(*streams, output).trigger(availableNow=True).start()
        query.awaitTermination()
        state_row_counts.append(
            [operator.numRowsTotal for operator in query.lastProgress.stateOperators]
        )
    assert state_row_counts[0] == state_row_counts[-1] and all(state_row_counts[0])


def test_regime_centroids_update_incrementally_and_recover_after_crash(
    spark, run, output, crash_after_writing
):
    speeds = (20.0, 50.0, 80.0)
    run(
        regimes.track_regimes,
        sensor_feed=[make_reading(n, velocity=v) for n, v in enumerate(speeds)],
    )
    readings_after_half_life = [make_reading(9, "2024-06-10 08:00", velocity=56.0)]
    crash_after_writing()
    with pytest.raises(StreamingQueryException):
        run(regimes.track_regimes, sensor_feed=readings_after_half_life)
    run(regimes.track_regimes, sensor_feed=readings_after_half_life)

    labelled_df = regimes.read_tracked_regimes(spark, output)
    expected = [(0, 0, 22.0), (1, 1, 43.0), (2, 2, 63.0), (9, 1, (0.5 * 50 + 43) / 1.5)]
    assert_same_rows(
        collect_rows(labelled_df.select("reading_id", "cluster_num", "centre_vel")),
        expected,
    )
