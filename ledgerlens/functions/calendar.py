"""Calendar helpers on zone-less timestamps.

All of them work on ``timestamp_ntz`` values without the session time zone,
so buckets never move with the machine's zone or daylight-saving shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                 "Friday", "Saturday"]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month(ts: Column) -> Column:
    """'yyyy-MM' text of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of a timestamp; NULL stays NULL."""
    return name_of_weekday(F.dayofweek(ts))


def name_of_weekday(dow: Column) -> Column:
    """Full English name of a Spark weekday number (1 = Sunday); NULL stays NULL."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(dow.between(1, 7), F.element_at(names, dow))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def time_bucket(micros: Column, width: int) -> Column:
    """floor(micros / width) as an exact long."""
    w = F.lit(width).cast("long")
    return ((micros - F.pmod(micros, w)) / w).cast("long")
