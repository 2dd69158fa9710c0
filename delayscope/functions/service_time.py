"""Service-day clock times.

Timetables write times of day as ``H:MM:SS`` or ``HH:MM:SS`` counted from the
start of the service day, so hours run past 23 (trips after midnight belong to
the previous service day).  Spark's time types reject hour 25, so times stay
text and are turned into whole seconds since the start of the service day.

A time parses when it is three colon-separated digit fields, blanks around the
fields allowed.  Seconds are ``h*3600 + m*60 + s`` with no range check and no
wrap past 24 hours (``25:61:00`` is 93660).  Anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three colon-separated digit fields with optional blanks around each field.
TIME_PATTERN = r"^\s*(\d+)\s*:\s*(\d+)\s*:\s*(\d+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(c: str | Column) -> tuple[Column, Column, Column, Column]:
    c = _col(c)
    parts = F.split(c, ":")
    valid = c.rlike(TIME_PATTERN)
    h, m, s = (F.get(parts, i).try_cast("long") for i in range(3))
    return valid, h, m, s


def service_seconds(c: str | Column, strict: bool = False) -> Column:
    """Seconds since the start of the service day, or null if unparseable.

    With ``strict`` a non-null time that does not parse fails the query.
    """
    valid, h, m, s = _fields(c)
    value = F.when(valid, h * 3600 + m * 60 + s).cast("long")
    if not strict:
        return value
    cc = _col(c)
    return F.when(cc.isNotNull() & ~valid, F.raise_error(F.concat(F.lit("unparseable service-day time: "), cc)).cast("long")).otherwise(value)


def service_hour(c: str | Column, strict: bool = False) -> Column:
    """The first field of a parseable time as an int (not wrapped), else null.

    With ``strict`` a non-null time that does not parse fails the query.
    """
    valid, h, _, _ = _fields(c)
    value = F.when(valid, h).try_cast("int")
    if not strict:
        return value
    cc = _col(c)
    return F.when(cc.isNotNull() & ~valid, F.raise_error(F.concat(F.lit("unparseable service-day time: "), cc)).cast("int")).otherwise(value)


def format_service_time(seconds: str | Column) -> Column:
    """Whole seconds as ``HH:MM:SS``; at least two hour digits, no wrap."""
    sec = _col(seconds).cast("long")
    return F.when(
        sec.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(sec / 3600).cast("long"),
            F.floor((sec % 3600) / 60).cast("long"),
            (sec % 60).cast("long"),
        ),
    )


def shifted_arrival_seconds(planned: str | Column, delay_min: str | Column) -> Column:
    """``max(planned + 60*delay, 0)`` rounded to the second, halves away from zero."""
    raw = service_seconds(planned) + _col(delay_min) * F.lit(60.0)
    return F.round(F.greatest(raw, F.lit(0.0)), 0).cast("long")
