"""Column expressions for the 15-minute time grid.

An *interval* is a 15-minute window on a given date and its *slot* is its index within the day,
0 to 95. All timestamps are wall-clock times (``TIMESTAMP_NTZ``). These expressions avoid the
session time zone, whose daylight-saving gaps would shift timestamps; that rules out
``date_trunc`` and ``date_format``.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    hour,
    lit,
    minute,
    sequence,
    timestamp_micros,
    translate,
    try_make_timestamp_ntz,
    unix_micros,
    weekday,
    when,
)

from roadflow.functions.columns import ColumnOrName, to_column

SLOT_MINUTES = 15
SLOTS_PER_DAY = 96
LAST_SLOT = SLOTS_PER_DAY - 1

# Interval tables are named after their start time: dt_YYYY_MM_DD_HH_MM_00.
INTERVAL_NAME_PATTERN = (
    r"\Adt_(?!0000)\d{4}_\d\d_\d\d_(?:[01]\d|2[0-3])_(?:00|15|30|45)_00\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def minutes(count: Column | int) -> Column:
    """Return a duration of ``count`` minutes for timestamp arithmetic and comparisons."""
    return expr("INTERVAL 1 MINUTE") * count


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(time) * 60 + minute(time)


def interval_index(time: ColumnOrName) -> Column:
    """Return the slot that contains ``time``."""
    return (minute_of_day(time) / SLOT_MINUTES).cast("int")


def date_of(time: ColumnOrName) -> Column:
    """Return the date part of ``time``."""
    return to_column(time).cast("date")


def all_slots() -> Column:
    """Return an array of all slots in a day."""
    return sequence(lit(0), lit(LAST_SLOT))


def slot_start(day: ColumnOrName, slot: ColumnOrName) -> Column:
    """Return the start timestamp of ``slot`` on ``day``."""
    return to_column(day).cast("timestamp_ntz") + minutes(
        to_column(slot) * SLOT_MINUTES
    )


def interval_start(time: ColumnOrName) -> Column:
    """Truncate ``time`` to the start of its 15-minute interval."""
    return slot_start(date_of(time), interval_index(time))


def interval_name(start: ColumnOrName) -> Column:
    """Return the table name for the interval that begins at ``start``."""
    return concat(lit("dt_"), translate(to_column(start).cast("string"), "- :", "___"))


def parse_interval_name(name: ColumnOrName) -> Column:
    """Parse the start timestamp from an interval table name, or return null if it is malformed."""
    name = to_column(name)
    field_spans = [(4, 4), (9, 2), (12, 2), (15, 2), (18, 2)]
    # Slice as binary to avoid rescanning the string from the start for every field.
    fields = [
        name.cast("binary").substr(*span).cast("string").try_cast("int")
        for span in field_spans
    ]
    return when(
        name.rlike(INTERVAL_NAME_PATTERN), try_make_timestamp_ntz(*fields, lit(0))
    )


def is_weekday(time: ColumnOrName) -> Column:
    """Return true for Monday to Friday, and false for weekends and nulls."""
    return coalesce(weekday(time) < 5, lit(False))


def slot_angle(slot: ColumnOrName) -> Column:
    """Convert a slot to radians for cyclical encoding, so that 23:45 is adjacent to 00:00."""
    return to_column(slot) * (2 * math.pi) / SLOTS_PER_DAY


def to_micros(time: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to microseconds since the Unix epoch."""
    return call_function("div", to_column(time) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of ``to_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * to_column(micros)


def as_instant(time: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as a UTC instant, since watermarks require instants."""
    return timestamp_micros(to_micros(time))


def as_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to its UTC wall-clock timestamp. Inverse of ``as_instant``."""
    return from_micros(unix_micros(instant))
