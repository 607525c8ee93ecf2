"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Trip times are local wall-clock times with no zone.  Some Spark functions
route such values through the session time zone (``timestamp_diff`` and
``date_trunc`` do, and give different answers across a daylight-saving
change), so durations here are computed by subtracting timestamps directly,
which is zone-free, and months are taken with ``trunc``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def ntz_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def _seconds_since_epoch(ts: Column) -> Column:
    """Exact seconds (with microseconds) since 1970-01-01 as ``decimal(20,6)``."""
    return (ts - ntz_literal(_EPOCH)).cast("decimal(20,6)")


def second_boundaries(pickup: Column, dropoff: Column) -> Column:
    """Whole-second boundaries crossed from pickup to dropoff.

    Floor of the dropoff's epoch seconds minus floor of the pickup's, so
    00:00:00.900 to 00:00:02.100 counts 2 even though only 1.2 s elapse.
    This is the duration the cleaning rules test.  NULL if either is NULL.
    """
    return (F.floor(_seconds_since_epoch(dropoff)) - F.floor(_seconds_since_epoch(pickup))).cast("long")


def elapsed_seconds(pickup: Column, dropoff: Column) -> Column:
    """Elapsed time from pickup to dropoff in seconds, fractions included (double)."""
    return (dropoff - pickup).cast("decimal(20,6)").cast("double")


def pickup_month(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def calendar_features(ts: Column) -> dict[str, Column]:
    """Hour 0-23, weekday 0 (Sunday) to 6, ISO week 1-53 and month 1-12 of a timestamp."""
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": (F.dayofweek(ts) - 1).cast("int"),
        "week_of_year": F.weekofyear(ts).cast("int"),
        "month_of_year": F.month(ts).cast("int"),
    }
