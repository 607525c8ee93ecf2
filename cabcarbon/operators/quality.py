"""Data-quality checks and quarantine of trips that cleaning drops.

The five trip checks are: groups of equal trips with more than one row
(``duplicates_remaining``, counting groups, not surplus rows), trips with zero
passengers, zero miles, more than 100 miles, and more than 86,400 whole-second
boundaries from pickup to dropoff.  A NULL never counts as a violation.

All checks come from one aggregation: trips are first grouped by their full
key (partial aggregation before the shuffle), and each rule is then
counted over the groups, weighting by the number of copies where rows count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_RULES, CleaningRules, FleetSpec
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators.cleaning import boundaries, distance_ok, duration_ok, is_valid, passengers_ok
from cabcarbon.operators.fleets import per_fleet
from cabcarbon.schema import FLEET_TRIP_KEY

CHECKS = ("duplicates_remaining", "zero_passengers", "zero_miles", "over_100_miles", "over_24_hours")


def trip_groups(trips: DataFrame, *, payment_types: bool = False) -> DataFrame:
    """One row per distinct trip with ``copies`` (rows collapsed into it).

    With ``payment_types`` it also counts the distinct non-NULL payment types
    among the copies.
    """
    aggs = [F.count(F.lit(1)).alias("copies")]
    if payment_types:
        aggs.append(F.size(F.collect_set("payment_type")).cast("long").alias("payment_types"))
    return trips.groupBy(*FLEET_TRIP_KEY).agg(*aggs)


def _count_rows(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))


def trip_checks(
    trips: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """``cab_color, check, violations, passed``: five rows per fleet.

    ``passed`` is true on all five rows of a fleet exactly when its five counts are 0.

    A part of a stored table can hold many millions of trips, hardly any of
    them equal, and grouping keeps them all in the task's memory.  So they are
    spread evenly over tasks of a bounded size first.
    """
    groups = trip_groups(trips.select(*FLEET_TRIP_KEY).hint("rebalance"))
    miles = F.col("trip_distance")
    counts = groups.groupBy("cab_color").agg(
        F.count_if(F.col("copies") > 1).alias("duplicates_remaining"),
        _count_rows(F.col("passenger_count") == 0).alias("zero_passengers"),
        _count_rows(miles == 0.0).alias("zero_miles"),
        _count_rows(miles > rules.max_miles).alias("over_100_miles"),
        _count_rows(boundaries() > rules.max_boundaries).alias("over_24_hours"),
    )
    zero = F.lit(0).cast("long")
    full = per_fleet(trips.sparkSession, counts, fleets, defaults={c: zero for c in CHECKS})
    ok = F.lit(True)
    for c in CHECKS:
        ok = ok & (F.col(c) == 0)
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in CHECKS])
    return full.select("cab_color", ok.alias("passed"), F.inline(rows)).select(
        "cab_color", "check", "violations", "passed"
    )


def check_not_null(
    enriched: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    columns: Sequence[str] = ("pickup_datetime", "trip_co2_kgs"),
) -> DataFrame:
    """``cab_color, column_name, null_rows, passed`` for each fleet and tested column."""
    counts = enriched.groupBy("cab_color").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    zero = F.lit(0).cast("long")
    full = per_fleet(enriched.sparkSession, counts, fleets, defaults={f"n{i}": zero for i in range(len(columns))})
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return full.select("cab_color", F.inline(rows)).withColumn("passed", F.col("null_rows") == 0)


def rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct raw trips that cleaning drops, with ``copies`` and the rules each breaks."""
    groups = trip_groups(raw.select(*FLEET_TRIP_KEY))
    bad_pax = F.coalesce(~passengers_ok(), F.lit(True))
    bad_miles = F.coalesce(~distance_ok(rules), F.lit(True))
    bad_time = F.coalesce(~duration_ok(rules), F.lit(True))
    return groups.where(~is_valid(rules)).select(
        *FLEET_TRIP_KEY,
        "copies",
        bad_pax.alias("bad_passengers"),
        bad_miles.alias("bad_distance"),
        bad_time.alias("bad_duration"),
    )


def duplicate_trip_groups(raw: DataFrame) -> DataFrame:
    """Raw trips occurring more than once: key, ``copies`` and distinct ``payment_types``."""
    return trip_groups(raw, payment_types=True).where(F.col("copies") > 1)


def quality_violations_by_month(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rule violations per fleet and pickup month (NULL pickups form a NULL month)."""
    pax, miles = F.col("passenger_count"), F.col("trip_distance")
    return raw.groupBy("cab_color", pickup_month(F.col("pickup_datetime")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(pax == 0).alias("zero_passengers"),
        F.count_if(pax.isNull()).alias("null_passengers"),
        F.count_if(miles == 0.0).alias("zero_miles"),
        F.count_if(miles.isNull() | F.isnan(miles) | (miles < 0.0) | (miles > rules.max_miles)).alias("bad_miles"),
        F.count_if(boundaries() > rules.max_boundaries).alias("over_24_hours"),
        F.count_if(F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull()).alias("null_times"),
    )


# A monthly trip file name: "<fleet>_tripdata_YYYY-MM.parquet".
SOURCE_FILE_PATTERN = r"^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet$"


def source_file_month(source_file: Column) -> Column:
    """First day of the month a monthly file is named for; NULL for other names."""
    year = F.regexp_extract(source_file, SOURCE_FILE_PATTERN, 2)
    month = F.regexp_extract(source_file, SOURCE_FILE_PATTERN, 3)
    return F.when(
        source_file.rlike(SOURCE_FILE_PATTERN) & month.between("01", "12"),
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )


def misfiled_trips(trips_with_source: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and pickup month."""
    # Only files named for the row's own fleet count as monthly files of that fleet.
    own_name = F.regexp_extract(F.col("source_file"), SOURCE_FILE_PATTERN, 1) == F.col("cab_color")
    file_month = F.when(own_name, source_file_month(F.col("source_file")))
    month = pickup_month(F.col("pickup_datetime"))
    rows = trips_with_source.select(
        "cab_color", "source_file", file_month.alias("file_month"), month.alias("pickup_month")
    ).where(F.col("file_month").isNotNull() & F.col("pickup_month").isNotNull() & (F.col("file_month") != F.col("pickup_month")))
    agg = rows.groupBy("cab_color", "source_file", "file_month", "pickup_month").agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    return agg.withColumn(
        "months_late", F.months_between("file_month", "pickup_month").cast("int")
    )


def source_file_profile(trips_with_source: DataFrame) -> DataFrame:
    """Rows, missing times and zones, and pickup range of each monthly source file."""
    return trips_with_source.groupBy("cab_color", "source_file").agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.count_if(F.col("pickup_datetime").isNull()).alias("null_pickups"),
        F.count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoffs"),
        F.count_if(F.col("pu_location_id").isNull()).alias("null_zones"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def check_duplicates(trips: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """``cab_color, duplicate_groups``: groups of equal trips with more than one row, per fleet."""
    groups = trip_groups(trips.select(*FLEET_TRIP_KEY))
    counts = groups.groupBy("cab_color").agg(F.count_if(F.col("copies") > 1).alias("duplicate_groups"))
    return per_fleet(trips.sparkSession, counts, fleets, defaults={"duplicate_groups": F.lit(0).cast("long")})
