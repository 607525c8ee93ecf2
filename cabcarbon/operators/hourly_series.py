"""CO2 emitted in every clock hour, each trip's CO2 spread over the time it drove.

The bucket reports count a trip in the hour of its pickup.  To set emissions
beside air-quality readings, a trip has to emit while it drives: its interval
is split at the full hours, and each piece gets the share of the trip's CO2
that its length has in the trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_PERIOD, Period
from cabcarbon.functions.time import ntz_literal
from cabcarbon.operators.reports import report_trips

_HOUR = 3_600_000_000  # microseconds
# Pieces of a trip are added up with twelve decimals, so that totals do not
# depend on how partitions are combined.
_PIECE_DECIMAL = "decimal(30,12)"


def _micros(name: str):
    """Microseconds from 1970-01-01 to a wall-clock time."""
    seconds = (F.col(name) - ntz_literal("1970-01-01 00:00:00")).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def hourly_emission_series(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, hour_start, co2_kg, trips``: one row per fleet and clock hour in which a trip runs.

    A trip that ends on the full hour does not run in the hour then
    beginning.  One whose dropoff is missing or not after its pickup emits in
    the pickup's hour alone.  Trips that run past the end of the period give
    hours after it.
    """
    trips = report_trips(enriched, period).select(
        "taxi_type", "trip_co2_kgs", _micros("pickup_datetime").alias("begins"), _micros("dropoff_datetime").alias("ends")
    )
    drives = F.coalesce(F.col("ends") > F.col("begins"), F.lit(False))
    first = F.floor(F.col("begins") / _HOUR)
    last = F.when(drives, F.floor((F.col("ends") - 1) / _HOUR)).otherwise(first)
    pieces = trips.select("*", drives.alias("drives"), F.explode(F.sequence(first, last)).alias("hour"))
    inside = F.least("ends", (F.col("hour") + 1) * _HOUR) - F.greatest("begins", F.col("hour") * _HOUR)
    share = F.when(F.col("drives"), inside / (F.col("ends") - F.col("begins"))).otherwise(1.0)
    hours = pieces.groupBy("taxi_type", "hour").agg(
        F.sum((F.col("trip_co2_kgs") * share).cast(_PIECE_DECIMAL)).alias("kg"), F.count(F.lit(1)).alias("trips")
    )
    # Whole days and hours are added to a time without a zone, so the session's zone plays no part.
    days, rest = F.floor(F.col("hour") / 24).cast("int"), F.pmod("hour", F.lit(24)).cast("int")
    start = ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(days, rest)
    return hours.select("taxi_type", start.alias("hour_start"), F.col("kg").cast("double").alias("co2_kg"), "trips")
