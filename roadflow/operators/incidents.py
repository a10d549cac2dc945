"""Lane closure analysis: primary incidents, affected intervals and travel time delay."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from roadflow import road
from roadflow.functions import clock
from roadflow.operators.intervals import (
    INTERVAL_KEYS,
    SENSOR_DAY_KEYS,
    SLOT_KEYS,
    with_slot,
)
from roadflow.operators.joins import skew_safe_join
from roadflow.road import DEFAULT_ROAD_CONFIG, RoadConfig
from roadflow.runtime import checkpoint

INCIDENT_COLUMNS = [
    "incident_id",
    "sensor_id",
    "started_at",
    "lanes_open",
    "duration_min",
]

# Caps the incident starts that one task collects per sensor-day at 1,440 times this value.
MAX_STARTS_PER_MINUTE = 64


def is_valid_closure(stretch: RoadConfig = DEFAULT_ROAD_CONFIG) -> Column:
    """Return whether a report has a start time, at least one closed lane and a positive duration."""
    has_closed_lane = col("lanes_open").between(0, stretch.lanes - 1)
    return col("started_at").isNotNull() & has_closed_lane & (col("duration_min") > 0)


def get_distinct_closures(
    reports: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Return deduplicated valid closures. Reports with the same ID are assumed to be identical."""
    return (
        reports.filter(is_valid_closure(stretch)).select(*INCIDENT_COLUMNS).distinct()
    )


def with_day_and_end_time(incidents: DataFrame) -> DataFrame:
    """Add each incident's start date as ``day`` and its end time as ``ends_at``."""
    ends_at = col("started_at") + clock.minutes(col("duration_min"))
    return incidents.withColumns(
        {"day": clock.date_of("started_at"), "ends_at": ends_at}
    )


def explode_incident_intervals(incidents: DataFrame) -> DataFrame:
    """Explode incidents into one row per covered interval, with the remaining ``open_lanes``.

    An incident covers the intervals that begin after its start and no later than its end, until
    midnight. This yields at most 95 rows per incident and turns a range join into an equi-join.
    """
    end_minute = clock.minute_of_day("started_at") + col("duration_min").cast("long")
    first_slot = clock.interval_index("started_at") + 1
    last_slot = least(
        floor(end_minute / clock.SLOT_MINUTES), lit(clock.LAST_SLOT)
    ).cast("int")
    slots = incidents.withColumn(
        "slot", explode(when(first_slot <= last_slot, sequence(first_slot, last_slot)))
    )
    return slots.withColumns(
        {
            "datetime": clock.slot_start(clock.date_of("started_at"), "slot"),
            "open_lanes": greatest("lanes_open", lit(road.CLOSURE_LANES)),
        }
    ).drop("slot")


def lane_factor(stretch: RoadConfig = DEFAULT_ROAD_CONFIG) -> Column:
    """Return ``open_lanes`` as a fraction of the road's lanes."""
    return col("open_lanes") / stretch.lanes


def tag_incident_impact(
    df: DataFrame, incidents: DataFrame, stretch: RoadConfig = DEFAULT_ROAD_CONFIG
) -> DataFrame:
    """Add ``active_incidents`` and the most severe incident's ``open_lanes`` and ``lane_factor``."""
    impact = (
        explode_incident_intervals(incidents)
        .groupBy(*INTERVAL_KEYS)
        .agg(
            count("*").alias("active_incidents"),
            F.min("open_lanes").alias("open_lanes"),
        )
    )
    return (
        skew_safe_join(df, impact, INTERVAL_KEYS, "left")
        .fillna({"active_incidents": 0})
        .withColumn("open_lanes", coalesce("open_lanes", lit(stretch.lanes)))
        .withColumn("lane_factor", lane_factor(stretch))
    )


def incident_delay(stats: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compare the travel time of the vehicles affected by each incident with a baseline.

    The baseline is the mean travel time of unaffected vehicles for the same sensor and slot. Takes
    pre-aggregated ``interval_stats`` to avoid joining individual vehicles to incidents.
    """
    incident_intervals = explode_incident_intervals(incidents).select(
        "incident_id", *INTERVAL_KEYS
    )
    traffic = with_slot(stats).withColumn(
        "minutes", col("avg_travel_time") * col("volume")
    )
    baseline = (
        traffic.join(
            incident_intervals.select(*INTERVAL_KEYS).distinct(),
            INTERVAL_KEYS,
            "left_anti",
        )
        .groupBy(*SLOT_KEYS)
        .agg((F.sum("minutes") / F.sum("volume")).alias("usual_time"))
    )
    totals = (
        skew_safe_join(
            skew_safe_join(incident_intervals, traffic, INTERVAL_KEYS),
            baseline,
            SLOT_KEYS,
        )
        .groupBy("incident_id")
        .agg(
            F.sum("volume").alias("vehicles"),
            F.sum("minutes").alias("actual_minutes"),
            F.sum(col("volume") * col("usual_time")).alias("usual_minutes"),
        )
    )
    return (
        incidents.select("incident_id", "sensor_id")
        .join(totals, "incident_id", "left")
        .fillna(0, ["vehicles", "actual_minutes", "usual_minutes"])
        .withColumn("delay_ratio", try_divide("actual_minutes", "usual_minutes"))
    )


def primary_incidents(
    incidents: DataFrame, max_starts_per_minute: int = MAX_STARTS_PER_MINUTE
) -> DataFrame:
    """Add ``is_primary`` and ``primary_id``, the primary incident active when each incident starts.

    An incident is primary if it starts after the previous primary incident for the same sensor and
    day has ended. Secondary incidents do not extend the primary incident's duration.
    """
    spans = with_day_and_end_time(incidents)
    started_primaries = F.filter(
        "primaries", lambda primary: primary.started_at <= col("started_at")
    )
    return (
        skew_safe_join(
            spans, _find_daily_primaries(spans, max_starts_per_minute), SENSOR_DAY_KEYS
        )
        .withColumn("primary_id", element_at(started_primaries, -1).incident_id)
        .withColumn("is_primary", col("primary_id") == col("incident_id"))
        .select(*incidents.columns, "is_primary", "primary_id")
    )


def _find_daily_primaries(spans: DataFrame, max_starts_per_minute: int) -> DataFrame:
    """Return each sensor-day's ``primaries`` in time order.

    Incidents last at least a minute, so there are at most 1,440. Each primary depends on the
    previous one, so a day must be scanned sequentially. The next primary is almost always among
    the earliest starts of its minute, so each pass scans only those. If that is not enough for a
    day, another pass resumes from the end of its last primary.
    """
    starts = spans.groupBy(*SENSOR_DAY_KEYS, "started_at").agg(
        F.min("incident_id").alias("incident_id"),
        min_by("ends_at", "incident_id").alias("ends_at"),
    )
    scans, pending = [], starts
    while True:
        scans.append(checkpoint(_scan_earliest_starts(pending, max_starts_per_minute)))
        unfinished = scans[-1].filter("unfinished")
        if unfinished.isEmpty():
            break
        resume_times = unfinished.select(
            *SENSOR_DAY_KEYS,
            _last_primary_end_time(col("primaries")).alias("cleared_at")
        )
        pending = skew_safe_join(starts, resume_times, SENSOR_DAY_KEYS).filter(
            "started_at > cleared_at"
        )
    return (
        reduce(DataFrame.union, scans)
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(sort_array(flatten(collect_list("primaries"))).alias("primaries"))
    )


def _last_primary_end_time(primaries: Column) -> Column:
    return element_at(primaries, -1).ends_at


def _scan_earliest_starts(starts: DataFrame, max_starts_per_minute: int) -> DataFrame:
    """Collect each sensor-day's ``primaries`` by scanning the earliest starts of every minute.

    The scan stops and sets ``unfinished`` if the next primary could be one of the starts dropped
    by the per-minute limit.
    """

    def update_state(state: Column, incident: Column) -> Column:
        cleared_at = _last_primary_end_time(state.primaries)
        updated_primaries = array_append(state.primaries, incident)
        return (
            when(state.unfinished, state)
            .when(
                incident.started_at > cleared_at,
                state.withField("primaries", updated_primaries),
            )
            .when(
                incident.unseen_until > cleared_at,
                state.withField("unfinished", lit(True)),
            )
            .otherwise(state)
        )

    minute = clock.minute_of_day("started_at")
    minute_end = col("day").cast("timestamp_ntz") + clock.minutes(minute + 1)
    rank_in_minute = row_number().over(
        Window.partitionBy(*SENSOR_DAY_KEYS, minute).orderBy("started_at")
    )
    candidate = struct("started_at", "incident_id", "ends_at", "unseen_until")
    initial_state = struct(
        F.slice("shown", 1, 1).alias("primaries"), lit(False).alias("unfinished")
    )
    return (
        starts.withColumn("place", rank_in_minute)
        .filter(col("place") <= max_starts_per_minute)
        .withColumn(
            "unseen_until", when(col("place") == max_starts_per_minute, minute_end)
        )
        .groupBy(*SENSOR_DAY_KEYS)
        .agg(sort_array(collect_list(candidate)).alias("shown"))
        .select(
            *SENSOR_DAY_KEYS,
            aggregate("shown", initial_state, update_state).alias("walk")
        )
        .select(*SENSOR_DAY_KEYS, "walk.*")
    )
