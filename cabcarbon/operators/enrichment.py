"""Enriching clean trips with CO2, speed and calendar features.

``trip_co2_kgs`` is miles x grams per mile / 1000, rounded to 6 decimals;
``avg_mph`` is miles over elapsed hours when the elapsed time is positive,
else NULL (never capped); the calendar features are those of the pickup as
written, independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, FleetSpec, Period
from cabcarbon.functions.numeric import KG_DECIMAL, exact_kg, round_to_micro
from cabcarbon.functions.time import calendar_features, elapsed_seconds
from cabcarbon.operators.cleaning import filter_period
from cabcarbon.operators.factors import exact_factor_lookup, pattern_factor_lookup
from cabcarbon.operators.fleets import fleet_frame
from cabcarbon.operators.joins import join_dimension
from cabcarbon.schema import CLEAN_COLUMNS, ENRICHED_COLUMNS


def trip_co2_kgs(miles: Column, grams_per_mile: Column) -> Column:
    return round_to_micro(miles * grams_per_mile / F.lit(1000.0))


def trip_speed(miles: Column, seconds: Column) -> Column:
    return F.when(seconds > 0.0, miles / (seconds / F.lit(3600.0)))


def add_features(trips: DataFrame, grams_per_mile: str = "co2_grams_per_mile") -> DataFrame:
    """Add ``trip_co2_kgs``, ``avg_mph`` and the four calendar features; keep the enriched columns."""
    miles, pickup = F.col("trip_distance"), F.col("pickup_datetime")
    seconds = elapsed_seconds(pickup, F.col("dropoff_datetime"))
    derived = {
        "trip_co2_kgs": trip_co2_kgs(miles, F.col(grams_per_mile)),
        "avg_mph": trip_speed(miles, seconds),
        **calendar_features(pickup),
    }
    return trips.select(*CLEAN_COLUMNS, *[derived[c].alias(c) for c in ENRICHED_COLUMNS[len(CLEAN_COLUMNS):]])


def enrich_with_factors(clean: DataFrame, fleet_factors: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Enrich clean trips of the period with per-fleet factors (``cab_color, co2_grams_per_mile``).

    A fleet with several factor rows yields one enriched row per factor.
    """
    trips = filter_period(clean, period).select(*CLEAN_COLUMNS)
    joined = join_dimension(trips, fleet_factors.select("cab_color", "co2_grams_per_mile"), ["cab_color"])
    return add_features(joined)


def enrich_trips(
    clean: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """Enrichment with the exact factor lookup (fallback 300 g/mile)."""
    return enrich_with_factors(clean, exact_factor_lookup(factors, fleets, fallback), period)


def enrich_trips_pattern(
    clean: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Enrichment with the pattern factor: exactly one row per clean trip of the period."""
    return enrich_with_factors(clean, pattern_factor_lookup(factors, fleets), period)


def listed_factors(factors: DataFrame, fleets: Sequence[FleetSpec], fallback: float) -> DataFrame:
    """``cab_color, factors``: each fleet's exact factors as one array, equal ones once with their number."""
    values = exact_factor_lookup(factors, fleets, fallback).groupBy("cab_color", F.col("co2_grams_per_mile").alias("gpm"))
    return values.agg(F.count(F.lit(1)).alias("n")).groupBy("cab_color").agg(F.collect_list(F.struct("gpm", "n")).alias("factors"))


def kg_over_listed_factors() -> Column:
    """A trip's CO2 added up over the lookup rows that match its fleet, from the array ``factors``."""

    def add(total: Column, factor: Column) -> Column:
        kg = exact_kg(trip_co2_kgs(F.col("trip_distance"), factor["gpm"]))
        return (total + kg * factor["n"]).cast(KG_DECIMAL)

    return F.aggregate("factors", F.lit(0).cast(KG_DECIMAL), add)


def factor_policy_comparison(
    clean: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """Per fleet: clean trips of the period, the factor each policy picks and the CO2 each gives.

    One pass over the trips: each fleet's exact factors travel as a small
    array with its pattern factor, and every trip adds up its rounded CO2
    under every exact factor (one enriched row per factor) and under the
    pattern factor.
    """
    exact = listed_factors(factors, fleets, fallback)
    per_fleet_factors = exact.join(pattern_factor_lookup(factors, fleets), "cab_color", "left").select(
        "cab_color", "factors", F.col("co2_grams_per_mile").alias("pattern_factor")
    )
    trips = filter_period(clean, period).select("cab_color", "pickup_datetime", "trip_distance")
    joined = join_dimension(trips, per_fleet_factors, ["cab_color"])
    miles = F.col("trip_distance")
    totals = joined.groupBy("cab_color").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(kg_over_listed_factors()).alias("exact_kg"),
        F.sum(exact_kg(trip_co2_kgs(miles, F.col("pattern_factor")))).alias("pattern_kg"),
    )
    listed = fleet_frame(clean.sparkSession, fleets).select("cab_color", "fleet_order")
    out = listed.join(F.broadcast(per_fleet_factors), "cab_color", "left").join(
        F.broadcast(totals), "cab_color", "left"
    )
    return out.select(
        "cab_color",
        F.coalesce(F.col("trips"), F.lit(0).cast("long")).alias("trips"),
        F.when((F.size("factors") == 1) & (F.col("factors")[0]["n"] == 1), F.col("factors")[0]["gpm"]).alias("exact_factor"),
        "pattern_factor",
        F.coalesce(F.col("exact_kg").cast("double"), F.lit(0.0)).alias("exact_total_kg"),
        F.when(F.col("pattern_factor").isNotNull(), F.coalesce(F.col("pattern_kg").cast("double"), F.lit(0.0))).alias(
            "pattern_total_kg"
        ),
    )
