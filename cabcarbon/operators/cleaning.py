"""De-duplication and the cleaning rules.

A trip has no identifier: within a fleet, rows equal in the seven trip
columns are one trip (NULLs equal, NaN equal to NaN; ``payment_type`` plays no
part).  A trip is kept when it has passengers (negative counts pass), a
distance in ``(0, 100]`` miles and at most 86,400 whole-second boundaries from
pickup to dropoff (zero and negative durations pass).  A NULL in any tested
value drops the trip.

De-duplication is a ``distinct`` over the key: a partial hash aggregate on the
map side, then one shuffle on the full key.  A group of copies, however large,
is collapsed before the shuffle, so a hot trip never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, Period
from cabcarbon.functions.time import ntz_literal, second_boundaries
from cabcarbon.schema import CLEAN_COLUMNS


def boundaries() -> Column:
    """Whole-second boundaries from pickup to dropoff of a trip row."""
    return second_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def passengers_ok() -> Column:
    return F.col("passenger_count") != 0


def distance_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    # NaN compares above every number, so it fails the upper bound.
    return (F.col("trip_distance") > 0.0) & (F.col("trip_distance") <= rules.max_miles)


def duration_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return boundaries() <= rules.max_boundaries


def valid_trip(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True for a trip that passes every cleaning rule; NULL or false otherwise."""
    return passengers_ok() & distance_ok(rules) & duration_ok(rules)


def is_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """:func:`valid_trip` with NULL read as false."""
    return F.coalesce(valid_trip(rules), F.lit(False))


def in_period(period: Period = DEFAULT_PERIOD, column: str = "pickup_datetime") -> Column:
    """Pickup in ``[start, end)``; the bounds are ``timestamp_ntz`` literals so they reach the scan."""
    ts = F.col(column)
    return (ts >= ntz_literal(period.start)) & (ts < ntz_literal(period.end))


def dedup_trips(raw: DataFrame) -> DataFrame:
    """One row per distinct trip within each fleet, before any rule."""
    return raw.select(*CLEAN_COLUMNS).distinct()


def filter_valid_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that pass the cleaning rules, repeats kept."""
    return raw.where(valid_trip(rules))


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct valid trips.

    The rules test only key columns, so filtering before collapsing repeats
    gives the same trips and shrinks the shuffle.
    """
    return raw.where(valid_trip(rules)).select(*CLEAN_COLUMNS).distinct()


def clean_stored_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """:func:`clean_trips` for a stored table, whose parts can hold many millions of trips each.

    Hardly any trips are equal, so grouping a part keeps nearly all of them in
    the task's memory.  They are spread evenly over tasks of a bounded size first.
    """
    return clean_trips(raw.hint("rebalance"), rules)


def filter_period(df: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Rows picked up within the period.

    On a table partitioned by pickup ``month_start`` the months of the period
    are selected too, which prunes partition folders before any file is read.
    """
    rows = df.where(in_period(period))
    if "month_start" in df.columns:
        first_month = dt.date(period.start.year, period.start.month, 1)
        rows = rows.where((F.col("month_start") >= F.lit(first_month)) & (F.col("month_start") < F.lit(period.end)))
    return rows


def filter_plausible(
    raw: DataFrame, period: Period = DEFAULT_PERIOD, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Raw rows the load profile looks at: in the period, 0-200 miles and 0-8 passengers."""
    miles, pax = F.col("trip_distance"), F.col("passenger_count")
    return raw.where(
        in_period(period)
        & (miles >= 0.0)
        & (miles <= rules.profile_max_miles)
        & (pax >= 0)
        & (pax <= rules.profile_max_passengers)
    )
