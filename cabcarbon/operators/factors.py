"""Resolving each fleet's CO2 factor from the emission-factor lookup.

Two policies exist:

* **exact** -- every lookup row whose lower-cased ``vehicle_type`` equals
  ``<fleet>_taxi`` (white space counts) gives a factor; a NULL factor or no
  match gives the fallback of 300 g/mile.  Several matching rows yield
  several factors, and enrichment then gives one row per factor.
* **pattern** -- the mean of the non-NULL factors of rows whose lower-cased
  type contains the fleet name, else the mean of all factors, else NULL.
  Exactly one factor per fleet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_RULES, FleetSpec


def exact_factor_lookup(
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """``cab_color, co2_grams_per_mile, matched``: max(1, matches) rows per fleet.

    Matching rows come from a filter on the lookup; a fleet without any gets
    its fallback row from a one-row count of matches.  No join is needed.
    """
    kind = F.lower(F.col("vehicle_type"))
    fleet_of = F.lit(None).cast("string")
    for f in fleets:
        fleet_of = F.when(kind == f.factor_key, F.lit(f.name)).otherwise(fleet_of)
    matched = factors.where(kind.isin([f.factor_key for f in fleets])).select(
        fleet_of.alias("cab_color"),
        F.coalesce(F.col("co2_grams_per_mile"), F.lit(fallback)).alias("co2_grams_per_mile"),
        F.lit(True).alias("matched"),
    )
    counts = factors.agg(*[F.count_if(kind == f.factor_key).alias(f"m{i}") for i, f in enumerate(fleets)])
    fallbacks = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("cab_color"), F.col(f"m{i}").alias("matches"))
                    for i, f in enumerate(fleets)
                ]
            )
        )
    ).where(F.col("matches") == 0)
    unmatched = fallbacks.select(
        "cab_color", F.lit(fallback).alias("co2_grams_per_mile"), F.lit(False).alias("matched")
    )
    return matched.unionByName(unmatched)


def factor_averages(factors: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """``cab_color, matched_mean, overall_mean`` from one pass over the lookup.

    ``matched_mean`` averages the non-NULL factors of rows whose lower-cased
    type contains the fleet name; ``overall_mean`` all non-NULL factors.
    """
    gpm, kind = F.col("co2_grams_per_mile"), F.lower(F.col("vehicle_type"))
    sums = factors.agg(
        F.avg(gpm).alias("overall_mean"),
        *[F.avg(F.when(kind.contains(f.name), gpm)).alias(f"m{i}") for i, f in enumerate(fleets)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("cab_color"),
                F.col(f"m{i}").alias("matched_mean"),
                F.col("overall_mean").alias("overall_mean"),
            )
            for i, f in enumerate(fleets)
        ]
    )
    return sums.select(F.inline(rows))


def pattern_factor_lookup(factors: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """``cab_color, co2_grams_per_mile``: exactly one (possibly NULL) factor per fleet."""
    return factor_averages(factors, fleets).select(
        "cab_color", F.coalesce("matched_mean", "overall_mean").alias("co2_grams_per_mile")
    )
