"""Cleaned inputs shared across queries, as DataFrames and as SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.features import filter_usable_rows, with_fixed_regime
from roadflow.operators.intervals import interval_stats, filter_usable_passages
from roadflow.runtime import new_scratch_path
from roadflow.sources.daily_csv import restore_daily_files
from roadflow.sources.tables import read_table

# Random seed for all sampling queries, and the key that identifies each sampled observation.
SEED = 1
OBSERVATION_KEY = ["obs_id"]


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load passages that have a well-formed table name and a finite, positive speed."""
    return filter_usable_passages(read_table(spark, data_dir, "passages"))


def load_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-interval statistics for the passages in ``vehicles``."""
    return interval_stats(read_table(spark, data_dir, "passages"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable observations and assign regimes using the fixed speed thresholds."""
    return with_fixed_regime(
        filter_usable_rows(read_table(spark, data_dir, "observations"))
    )


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable rows of the stored forecast."""
    return filter_usable_rows(read_table(spark, data_dir, "forecast_rows"))


def daily_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived daily CSV files to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "daily-files")
    restore_daily_files(read_table(spark, data_dir, "observation_lines"), output_dir)
    return output_dir


def slot_sql(timestamp_col: str) -> str:
    """Return a SQL expression for a timestamp's 15-minute time-of-day slot (0-95)."""
    return f"CAST(hour({timestamp_col}) * 4 + minute({timestamp_col}) // 15 AS INTEGER)"


TABLE_TIME_SQL = r"""
    CASE WHEN regexp_full_match(table_name, 'dt_\d{4}_\d\d_\d\d_([01]\d|2[0-3])_(00|15|30|45)_00')
         THEN try_strptime(table_name, 'dt_%Y_%m_%d_%H_%M_%S') END"""

VALID_SPEED_SQL = "isfinite(velocity) AND velocity > 0"

USABLE_SQL = f"""
    datetime IS NOT NULL AND {VALID_SPEED_SQL} AND isfinite(travel_time) AND travel_time > 0"""

REGIME_SQL = (
    "CASE WHEN velocity < 32.45435 THEN 0 WHEN velocity < 53.31816 THEN 1 ELSE 2 END"
)

SPEEDERS_SQL = "count(*) FILTER (velocity >= 70)"

ACCIDENTS_SQL = "count(*) FILTER (accident = 1)"

STATISTICS_SQL = """
    avg(velocity) AS mean_vel, avg(travel_time) AS mean_time,
    stddev_samp(velocity) AS stddev_vel, stddev_samp(travel_time) AS stddev_time,
    min(velocity) AS min_vel, max(velocity) AS max_vel,
    min(travel_time) AS min_time, max(travel_time) AS max_time"""

PRESET_LOGIT_SQL = """
    (-4 + 0.05 * velocity + 0.1 * cos(2 * pi() * interval_index / 96)
        - 0.1 * sin(2 * pi() * interval_index / 96))"""

LISTED_SQL = f"""
listed AS (
    SELECT sensor_id, table_name, {TABLE_TIME_SQL} AS datetime
    FROM interval_catalog WHERE table_schema = 'public' AND table_type = 'BASE TABLE')"""

VEHICLES_SQL = f"""
vehicles AS (
    SELECT *, CAST(datetime AS DATE) AS day, {slot_sql("datetime")} AS interval_index,
           isodow(datetime) <= 5 AS weekday, 60 / velocity * 5 AS travel_time
    FROM (SELECT *, {TABLE_TIME_SQL} AS datetime FROM passages)
    WHERE datetime IS NOT NULL AND {VALID_SPEED_SQL})"""

HISTORY_SQL = f"""
history AS (
    SELECT *, {slot_sql("datetime")} AS interval_index, {REGIME_SQL} AS cluster_num,
           isodow(datetime) <= 5 AS weekday,
           count(*) OVER (PARTITION BY sensor_id, datetime) AS volume
    FROM observations WHERE {USABLE_SQL})"""

FORECAST_SQL = f"""
forecast AS (
    SELECT *, {slot_sql("datetime")} AS interval_index FROM forecast_rows WHERE {USABLE_SQL})"""

FEED_SQL = f"""
feed AS (
    SELECT *, CAST(passed_at AS DATE) AS day, {slot_sql("passed_at")} AS interval_index,
           time_bucket(INTERVAL 15 MINUTES, passed_at) AS datetime,
           received_at BETWEEN passed_at AND passed_at + INTERVAL 30 MINUTES AS on_time,
           passed_at IS NOT NULL AND vehicle_type IS NOT NULL AND {VALID_SPEED_SQL}
               AND accident IN (0, 1) AS valid
    FROM sensor_feed),
latest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1),
live AS (SELECT DISTINCT * FROM feed WHERE on_time AND {VALID_SPEED_SQL})"""

CLOSURES_SQL = """
closures AS (
    SELECT DISTINCT incident_id, sensor_id, started_at, lanes_open,
           CAST(started_at AS DATE) AS day, started_at + to_minutes(duration_min) AS ends_at,
           greatest(4 * lanes_open, 1) AS quarter_lanes,
           reported_at BETWEEN started_at AND started_at + INTERVAL 30 MINUTES AS on_time
    FROM incidents
    WHERE started_at IS NOT NULL AND lanes_open BETWEEN 0 AND 2 AND duration_min > 0)"""

# Range join condition: matches row v to closures c on the same sensor and day that are
# active at v.datetime.
CLOSURE_JOIN_CONDITION_SQL = """
    c.sensor_id = v.sensor_id AND c.day = v.day
    AND v.datetime > c.started_at AND v.datetime <= c.ends_at"""

_CSV_QUOTED_PATTERN = '"(?:[^"]|"")*"'
_CSV_FIELD_PATTERN = f'({_CSV_QUOTED_PATTERN}|(?:[^,"]|"[^,"]*")*)'


def _parse_integer_sql(field_index: int, data_type: str) -> str:
    field = f"f[{field_index}]"
    is_well_formed = rf"regexp_full_match({field}, '-?\d+')"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({field} AS {data_type}) END"


def _parse_double_sql(field_index: int) -> str:
    cast_expr = f"TRY_CAST(f[{field_index}] AS DOUBLE)"
    is_well_formed = (
        rf"regexp_full_match(f[{field_index}], '-?\d+(\.\d+)?([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_well_formed} AND isfinite({cast_expr}) THEN {cast_expr} END"


CSV_LINES_SQL = rf"""
classified AS (
    SELECT *,
           CASE WHEN line_text
                     = 'id,datetime,vehicle_type,vehicle_encoding,velocity,travel_time,accident'
                THEN 'header'
                WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{6}}') THEN 'record'
                ELSE 'broken' END AS kind,
           [CASE WHEN regexp_full_match(x, '{_CSV_QUOTED_PATTERN}')
                 THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM observation_lines),
lines AS (
    SELECT sensor_id, file_name, kind, {_parse_integer_sql(1, "BIGINT")} AS id,
           CASE WHEN regexp_full_match(
                    f[2], '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.000Z)')
                THEN try_strptime(f[2][1:10] || ' ' || f[2][12:19], '%Y-%m-%d %H:%M:%S')
           END AS datetime,
           nullif(f[3], '') AS vehicle_type, {_parse_integer_sql(4, "INTEGER")} AS vehicle_encoding,
           {_parse_double_sql(5)} AS velocity, {_parse_double_sql(6)} AS travel_time,
           {_parse_integer_sql(7, "INTEGER")} AS accident
    FROM (SELECT *, CASE WHEN kind = 'record' THEN fields END AS f FROM classified))"""

RESULTS_SQL = r"""
results AS (
    SELECT * FROM (
        SELECT study_id, split_part(file_path, '/', 1) AS scenario,
               split_part(file_path, '/', 2)[:-6] AS dataset,
               CAST(CASE WHEN json_valid(line_text) THEN line_text END AS JSON) AS record
        FROM result_lines WHERE regexp_full_match(file_path, '[^/]+/[^/]+\.json/[^/]+\.json'))
    WHERE json_type(record) = 'OBJECT')"""
