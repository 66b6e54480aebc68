"""Column expressions for wall-clock times.

All times are TIMESTAMP_NTZ: UTC wall-clock values that no session time
zone ever shifts. Offsets are plain interval arithmetic, never zone
conversions, so daylight-saving nights cannot move a reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text layout accepted as a time: YYYY-MM-DD HH:MM:SS, nothing around it.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text to TIMESTAMP_NTZ, or null unless it is an exact, valid calendar time.

    The layout check rejects trimmed, ISO-``T`` and short forms that a plain
    cast would accept; ``try_cast`` then rejects month 13, 30 February and
    hour 24 without raising under ANSI mode.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def is_on_hour(ts: str | Column) -> Column:
    """True when the time has zero minutes and seconds; null for a null time."""
    ts = _col(ts)
    return (F.minute(ts) == 0) & (F.second(ts) == 0)


def date_start(d: str | Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ."""
    return _col(d).cast("timestamp_ntz")


def shift_hours(ts: str | Column, hours: str | Column) -> Column:
    """``ts + hours`` hours, staying TIMESTAMP_NTZ; null when either is null."""
    return _col(ts) + F.make_dt_interval(F.lit(0), _col(hours).cast("int"))


def weekday(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6 (Spark's dayofweek is Sunday = 1)."""
    return F.weekday(_col(c))


def hour_sequence(start: Column, end: Column) -> Column:
    """Array of every whole hour from ``start`` to ``end`` inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, zone-free."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(ts))
