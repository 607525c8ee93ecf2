"""What the monthly CO2 totals count twice, and what they miss.

A refund arrives as a copy of its trip with the amounts negated.  Cleaning
keeps both, so the trip's CO2 counts twice.  On the other hand cleaning drops
trips whose passenger count is unknown, although they were driven.

Refunds are matched with their trips without a join: rows that agree in all
columns but the sign of the total come together in one aggregation over the
size of the total, which also collapses repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, FleetSpec, Period
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators.cleaning import distance_ok, duration_ok, filter_period, is_valid
from cabcarbon.operators.enrichment import kg_over_listed_factors, listed_factors
from cabcarbon.operators.joins import join_dimension
from cabcarbon.schema import FLEET_TRIP_KEY


def co2_report_gaps(
    raw: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Per fleet and pickup month: reported CO2, the part of it from refunds, and CO2 of trips left out.

    A refund has a negative total, and its fleet has a distinct trip with the
    opposite total that is equal in the other six columns (NULLs equal).
    ``missing_*`` covers distinct trips that cleaning drops only because
    ``passenger_count`` is NULL, refunds left out.  Months without either are absent.
    """
    total = F.col("total_amount")
    same = [name for name in FLEET_TRIP_KEY if name != "total_amount"]
    trips = filter_period(raw, period).groupBy(*same, F.abs(total).alias("size")).agg(
        F.max(F.when(total < 0, 1).otherwise(0)).alias("negative"), F.max(F.when(total < 0, 0).otherwise(1)).alias("other")
    )
    unknown = F.col("passenger_count").isNull() & distance_ok(rules) & duration_ok(rules)
    trips = trips.withColumn("kept", is_valid(rules)).withColumn("unknown", F.coalesce(unknown, F.lit(False))).where("kept or unknown")
    refunds = F.col("negative") * F.col("other")
    rows = F.col("negative") + F.col("other")
    trips = join_dimension(trips, listed_factors(factors, fleets, rules.exact_fallback_gpm), ["cab_color"]).select(
        F.upper("cab_color").alias("taxi_type"),
        pickup_month(F.col("pickup_datetime")).alias("month_start"),
        kg_over_listed_factors().alias("kg"),
        F.when(F.col("kept"), rows).otherwise(0).alias("reported"),
        F.when(F.col("kept"), refunds).otherwise(0).alias("refunds"),
        F.when(F.col("unknown"), rows - refunds).otherwise(0).alias("missing"),
    )
    sums = {name: F.sum((F.col("kg") * F.col(name)).cast("decimal(38,6)")).cast("double") for name in ("reported", "refunds", "missing")}
    months = trips.groupBy("taxi_type", "month_start")
    return months.agg(
        sums["reported"].alias("reported_co2_kg"),
        F.sum("refunds").cast("long").alias("refund_trips"),
        sums["refunds"].alias("refund_co2_kg"),
        F.sum("missing").cast("long").alias("missing_trips"),
        sums["missing"].alias("missing_co2_kg"),
        F.sum(F.col("reported") + F.col("missing")).alias("counted"),
    ).where("counted > 0").drop("counted")
