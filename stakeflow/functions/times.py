"""Date and time text at a fixed UTC offset, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time shapes and their patterns, tried in this order.
TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{14}$", "yyyyMMddHHmmss"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def wall_time(value: dt.datetime) -> Column:
    """A zone-free timestamp literal.  Spark would read a Python datetime in the
    zones of the process and the session; text goes through neither."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_wall_time(c) -> Column:
    """Text in one of the accepted shapes as a zone-free timestamp; a bare date
    means midnight.  Zero dates and unparsable text give null."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("timestamp_ntz")
    for shape, fmt in reversed(TIME_FORMATS):
        out = F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")).otherwise(out)
    return out


def epoch_seconds(wall: Column, offset_hours: int = 0) -> Column:
    """Epoch seconds of a wall time read at a fixed UTC offset, computed from its
    fields so that no session time zone is involved."""
    days = F.datediff(F.to_date(wall), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
    return days * 86400 + secs - offset_hours * 3600


def wall_time_from_seconds(seconds: Column, offset_hours: int = 0) -> Column:
    """Epoch seconds (may carry a fraction) as the wall time at a fixed UTC offset."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(offset_hours), F.lit(0), seconds.cast("decimal(18,6)")
    )


def add_hours(wall: Column, hours: int) -> Column:
    """A wall time moved by whole hours, as from UTC to a fixed offset."""
    return wall + F.make_dt_interval(F.lit(0), F.lit(hours))


def millis_to_text(millis: Column, offset_hours: int = 8, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Epoch milliseconds as text at a fixed offset; null outside years 1 to 9999."""
    safe = millis.between(-62_200_000_000_000, 253_500_000_000_000)
    wall = F.when(safe, wall_time_from_seconds(millis / 1000, offset_hours))
    return F.when(F.year(wall).between(1, 9999), F.date_format(wall, fmt))
