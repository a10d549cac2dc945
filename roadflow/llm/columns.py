"""Column expressions that the text operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    transform,
)


def text_or_empty(name: str = "text") -> Column:
    """A string column with null read as empty."""
    return coalesce(col(name), lit(""))


def to_valid_utf8(name: str = "text") -> Column:
    """``text_or_empty`` with U+FFFD in place of any bytes that are not UTF-8."""
    return make_valid_utf8(text_or_empty(name))


def utf8_bytes(name: str = "text") -> Column:
    """The bytes of ``text_or_empty``."""
    return text_or_empty(name).cast("binary")


def to_hex64(value: Column) -> Column:
    """A 64-bit integer, read as unsigned, in 16 lower-case hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that is written inside a lambda is computed again for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
