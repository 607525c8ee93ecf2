"""How unevenly trips emit: exact tenths of a fleet's trips by CO2.

Numbering a fleet's trips in one window would sort the whole fleet in one
task.  Instead trips with equal CO2 are counted first, and the values are cut
into ranges of about equally many values by approximate percentiles.  Each
range is ranked by itself and starts where the ranges above it end, so the
ranks are exact although the borders of the ranges are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_PERIOD, Period
from cabcarbon.functions.numeric import exact_kg
from cabcarbon.operators.reports import report_trips

# Ranges that a fleet's CO2 values are cut into.
RANGES = 500


def trips_per_co2_value(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, kg, n``: how many trips of a fleet emit exactly so much."""
    trips = report_trips(enriched, period)
    return trips.groupBy("taxi_type", F.col("trip_co2_kgs").alias("kg")).agg(F.count(F.lit(1)).alias("n"))


def _ranked(values: DataFrame, ranges: int) -> DataFrame:
    """Values with ``before``, the number of the fleet's trips that emit more, and the fleet's totals."""
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)]) if ranges > 1 else F.array(F.lit(0.5))
    borders = values.groupBy("taxi_type").agg(F.percentile_approx("kg", steps, 10_000).alias("borders"))
    # One row per fleet.
    ranged = values.join(F.broadcast(borders), "taxi_type").select(
        "taxi_type", "kg", "n", F.size(F.filter("borders", lambda border: border >= F.col("kg"))).alias("range")
    )
    # At most RANGES rows per fleet; range 0 has the highest values.
    sums = ranged.groupBy("taxi_type", "range").agg(F.sum("n").alias("n"), F.sum(exact_kg(F.col("kg")) * F.col("n")).alias("range_kg"))
    above = Window.partitionBy("taxi_type").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    fleet = Window.partitionBy("taxi_type")
    starts = sums.select(
        "taxi_type", "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("start"),
        F.sum("n").over(fleet).alias("fleet_trips"), F.sum("range_kg").over(fleet).alias("fleet_kg"),
    )
    inside = Window.partitionBy("taxi_type", "range").orderBy(F.desc("kg")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return ranked.join(F.broadcast(starts), ["taxi_type", "range"]).withColumn("before", F.col("start") + F.col("inside"))


def co2_share_by_tenth(values: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``taxi_type, tenth, trips, total_co2_kg, co2_share, min_co2_kg`` from :func:`trips_per_co2_value`.

    Tenth 1 emits most.  Tenths differ by at most one trip, the larger ones
    first; trips with equal CO2 are split where a cut falls among them.  A
    tenth without trips is absent, and the share of a fleet without CO2 is NULL.
    ``values`` is read twice, so it should be a stored table.
    """
    size, larger = F.floor(F.col("fleet_trips") / 10), F.col("fleet_trips") % 10
    tenth = F.col("tenth")
    parts = _ranked(values, ranges).withColumn("tenth", F.explode(F.sequence(F.lit(1), F.lit(10))))
    begins = (tenth - 1) * size + F.least(tenth - 1, larger)
    ends = tenth * size + F.least(tenth, larger)
    mine = F.least(F.col("before") + F.col("n"), ends) - F.greatest(F.col("before"), begins)
    parts = parts.withColumn("mine", mine.cast("long")).where("mine > 0")
    totals = parts.groupBy("taxi_type", "tenth").agg(
        F.sum("mine").alias("trips"),
        F.sum((exact_kg(F.col("kg")) * F.col("mine")).cast("decimal(38,6)")).cast("double").alias("total_co2_kg"),
        F.min("kg").alias("min_co2_kg"),
        F.first("fleet_kg").cast("double").alias("fleet_kg"),
    )
    share = F.when(F.col("fleet_kg") != 0, F.col("total_co2_kg") / F.col("fleet_kg"))
    return totals.select("taxi_type", "tenth", "trips", "total_co2_kg", share.alias("co2_share"), "min_co2_kg")
