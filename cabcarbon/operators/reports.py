"""Emission reports over enriched trips.

Every report reads enriched trips of the study period with a non-NULL CO2
value and labels the fleet in upper case (``taxi_type``).  CO2 is added up as
an exact decimal (each trip carries at most six decimals), so totals and means
do not depend on how partitions are combined.

All aggregations here group by the fleet and a small bucket, so the partial
aggregate on the map side leaves only a few rows per task to shuffle, however
skewed the fleets or zones are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, FleetSpec, Period
from cabcarbon.functions.numeric import exact_kg
from cabcarbon.functions.time import elapsed_seconds, pickup_month
from cabcarbon.operators.cleaning import filter_period, in_period
from cabcarbon.operators.enrichment import trip_speed
from cabcarbon.operators.fleets import fleet_frame

# The four time dimensions of the bucket reports, in report order.
DIMENSIONS = ("hour_of_day", "day_of_week", "week_of_year", "month_of_year")


def report_trips(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Enriched trips the reports count: in the period, with CO2, labelled by ``taxi_type``."""
    return enriched.where(in_period(period) & F.col("trip_co2_kgs").isNotNull()).withColumn(
        "taxi_type", F.upper("cab_color")
    )


def _sum_kg(col: str = "trip_co2_kgs") -> Column:
    return F.sum(exact_kg(F.col(col)))


def _mean_kg(total: Column, count: Column) -> Column:
    return total.cast("double") / count


def bucket_report(enriched: DataFrame, dimension: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, bucket, avg_co2, trips`` for one time dimension; empty buckets are absent."""
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", F.col(dimension).cast("int").alias("bucket"))
        .agg(_sum_kg().alias("kg"), F.count(F.lit(1)).alias("trips"))
    )
    return agg.select("taxi_type", "bucket", _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"), "trips")


def _grouped_by_sets(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``taxi_type, grouping, <keys>, kg, trips`` for the grouping sets (fleet, key) of each key.

    One scan feeds every trip to all sets at once; ``grouping`` names the key
    a row was grouped by (the other keys are NULL on it).
    """
    grouped = trips.groupingSets([["taxi_type", k] for k in keys], "taxi_type", *keys).agg(
        _sum_kg().alias("kg"), F.count(F.lit(1)).alias("trips"), F.grouping_id().alias("gid")
    )
    # grouping_id has one bit per grouping column (last column lowest); the set
    # that groups by key i leaves the bits of the other keys set.
    n = len(keys)
    name = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        name = F.when(F.col("gid") == gid, F.lit(k)).otherwise(name)
    return grouped.select("taxi_type", name.alias("grouping"), *keys, "kg", "trips")


def report_aggregates(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The four bucket reports and the monthly totals as one small aggregate, from one scan.

    ``taxi_type, grouping, hour_of_day, day_of_week, week_of_year,
    month_of_year, month_start, kg, trips``; see :func:`buckets_of` and
    :func:`monthly_of`.
    """
    trips = report_trips(enriched, period).select(
        "taxi_type", "trip_co2_kgs", *DIMENSIONS, pickup_month(F.col("pickup_datetime")).alias("month_start")
    )
    return _grouped_by_sets(trips, list(DIMENSIONS) + ["month_start"])


def buckets_of(aggregates: DataFrame) -> DataFrame:
    """``taxi_type, dimension, bucket, avg_co2, trips`` from :func:`report_aggregates`."""
    bucket = F.lit(None).cast("int")
    for d in DIMENSIONS:
        bucket = F.when(F.col("grouping") == d, F.col(d).cast("int")).otherwise(bucket)
    return aggregates.where(F.col("grouping").isin(*DIMENSIONS)).select(
        "taxi_type",
        F.col("grouping").alias("dimension"),
        bucket.alias("bucket"),
        _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"),
        "trips",
    )


def monthly_of(aggregates: DataFrame) -> DataFrame:
    """``taxi_type, month_start, total_co2_kg`` from :func:`report_aggregates`."""
    return aggregates.where(F.col("grouping") == "month_start").select(
        "taxi_type", "month_start", F.col("kg").cast("double").alias("total_co2_kg")
    )


def all_bucket_reports(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The four bucket reports from one scan: ``taxi_type, dimension, bucket, avg_co2, trips``."""
    trips = report_trips(enriched, period).select("taxi_type", "trip_co2_kgs", *DIMENSIONS)
    return buckets_of(_grouped_by_sets(trips, list(DIMENSIONS)))


def rank_buckets(buckets: DataFrame) -> DataFrame:
    """Add ``position``: 1 for the heaviest bucket of each fleet and dimension, ties to the lower bucket."""
    w = Window.partitionBy("taxi_type", "dimension").orderBy(F.desc("avg_co2"), F.asc("bucket"))
    return buckets.withColumn("position", F.row_number().over(w).cast("int"))


def bucket_extremes(buckets: DataFrame) -> DataFrame:
    """Heaviest and lightest bucket per fleet and dimension.

    Heaviest: highest mean, ties to the lowest bucket.  Lightest: lowest mean,
    ties to the highest bucket.  Both are picked with one aggregation over the
    (already tiny) bucket rows.
    """
    entry = F.struct(F.col("bucket"), F.col("avg_co2"), F.col("trips"))
    order = F.struct(F.col("avg_co2"), (-F.col("bucket")).alias("neg_bucket"))
    picked = buckets.groupBy("taxi_type", "dimension").agg(
        F.max_by(entry, order).alias("hi"), F.min_by(entry, order).alias("lo")
    )
    return picked.select(
        "taxi_type",
        "dimension",
        F.col("hi.bucket").alias("heaviest_bucket"),
        F.col("hi.avg_co2").alias("heaviest_avg_co2"),
        F.col("hi.trips").alias("heaviest_trips"),
        F.col("lo.bucket").alias("lightest_bucket"),
        F.col("lo.avg_co2").alias("lightest_avg_co2"),
        F.col("lo.trips").alias("lightest_trips"),
    )


def carbon_heavy_hours(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Most and least carbon-heavy pickup hour per fleet."""
    hours = bucket_report(enriched, "hour_of_day", period).withColumn("dimension", F.lit("hour_of_day"))
    return bucket_extremes(hours).select(
        "taxi_type",
        F.col("heaviest_bucket").alias("heaviest_hour"),
        "heaviest_avg_co2",
        "heaviest_trips",
        F.col("lightest_bucket").alias("lightest_hour"),
        "lightest_avg_co2",
        "lightest_trips",
    )


def largest_co2_trip(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Each fleet's highest-CO2 trip; ties go to the first trip by its key columns, NULLs last.

    The highest CO2 per fleet comes first, so that only the trips that reach it
    are ordered: a window over all trips would sort each task's whole input.
    """
    trips = report_trips(enriched, period)
    highest = trips.groupBy("taxi_type").agg(F.max("trip_co2_kgs").alias("trip_co2_kgs"))
    trips = trips.join(F.broadcast(highest), ["taxi_type", "trip_co2_kgs"], "left_semi")
    keys = [
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "pu_location_id",
        "do_location_id",
        "total_amount",
    ]
    w = Window.partitionBy("taxi_type").orderBy(F.desc("trip_co2_kgs"), *[F.asc_nulls_last(k) for k in keys])
    top = trips.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    speed = (
        F.col("avg_mph")
        if "avg_mph" in enriched.columns
        else trip_speed(F.col("trip_distance"), elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime")))
    )
    return top.select(
        "taxi_type",
        F.col("pickup_datetime").alias("pickup_ts"),
        F.col("dropoff_datetime").alias("dropoff_ts"),
        "trip_distance",
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("int").alias("passenger_count"),
        "trip_co2_kgs",
        speed.alias("avg_mph"),
    )


def co2_monthly_totals(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, month_start, total_co2_kg`` per calendar month of pickup with trips."""
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", pickup_month(F.col("pickup_datetime")).alias("month_start"))
        .agg(_sum_kg().alias("kg"))
    )
    return agg.select("taxi_type", "month_start", F.col("kg").cast("double").alias("total_co2_kg"))


def co2_yearly_totals(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, year, total_co2_kg`` per calendar year of pickup with trips."""
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", F.year("pickup_datetime").cast("int").alias("year"))
        .agg(_sum_kg().alias("kg"))
    )
    return agg.select("taxi_type", "year", F.col("kg").cast("double").alias("total_co2_kg"))


def month_axis(monthly: DataFrame, fleets: Sequence[FleetSpec], period: Period) -> DataFrame:
    """Every (fleet, month start) of the period, generated from the fleet list (no join)."""
    months = period.month_starts()
    fleet_rows = fleet_frame(monthly.sparkSession, fleets)
    if not months:
        return fleet_rows.select("taxi_type", "fleet_order", F.lit(None).cast("date").alias("month_start")).where(
            F.lit(False)
        )
    return fleet_rows.select(
        "taxi_type",
        "fleet_order",
        F.explode(F.sequence(F.lit(months[0]), F.lit(months[-1]), F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )


def monthly_gap_fill(
    monthly: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Monthly totals on the full month axis of the period, 0.0 where a fleet had no trips."""
    axis = month_axis(monthly, fleets, period)
    # The totals hold at most one row per fleet and month of the period: broadcast.
    joined = axis.join(F.broadcast(monthly), ["taxi_type", "month_start"], "left")
    return joined.select(
        "taxi_type", "month_start", F.coalesce(F.col("total_co2_kg"), F.lit(0.0)).alias("total_co2_kg")
    )


def monthly_by_fleet_wide(
    monthly: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """The gap-filled series with one column per fleet (``<fleet>_co2_kg``), one row per month."""
    filled = monthly_gap_fill(monthly, fleets, period)
    return filled.groupBy("month_start").agg(
        *[
            F.sum(F.when(F.col("taxi_type") == f.report_name, F.col("total_co2_kg"))).alias(f"{f.name}_co2_kg")
            for f in fleets
        ]
    )


def report_reconciliation(
    enriched: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    tolerance_kg: float = 0.01,
) -> DataFrame:
    """Check the reports agree per fleet: equal trip sums across bucket reports, monthly = yearly totals.

    The four bucket reports, the monthly and the yearly totals come from one
    grouping-sets scan of the enriched trips; each is then summed per fleet
    as its own report would be.
    """
    keys = list(DIMENSIONS) + ["month_start", "year"]
    trips = report_trips(enriched, period).select(
        "taxi_type",
        "trip_co2_kgs",
        *DIMENSIONS,
        pickup_month(F.col("pickup_datetime")).alias("month_start"),
        F.year("pickup_datetime").alias("year"),
    )
    grouped = _grouped_by_sets(trips, keys)
    in_set = {k: F.col("grouping") == k for k in keys}
    sums = grouped.groupBy("taxi_type").agg(
        *[F.sum(F.when(in_set[d], F.col("trips"))).alias(d) for d in DIMENSIONS],
        # Each monthly or yearly report row is a double; the checks add those rows up.
        F.sum(F.when(in_set["month_start"], F.col("kg").cast("double"))).alias("monthly_total_kg"),
        F.sum(F.when(in_set["year"], F.col("kg").cast("double"))).alias("yearly_total_kg"),
    )
    listed = fleet_frame(enriched.sparkSession, fleets).select("taxi_type")
    joined = listed.join(F.broadcast(sums), "taxi_type", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    by = {d: F.coalesce(F.col(d), zero_l) for d in DIMENSIONS}
    m, y = F.coalesce(F.col("monthly_total_kg"), zero_d), F.coalesce(F.col("yearly_total_kg"), zero_d)
    same_trips = (by["hour_of_day"] == by["day_of_week"]) & (by["hour_of_day"] == by["week_of_year"]) & (
        by["hour_of_day"] == by["month_of_year"]
    )
    return joined.select(
        "taxi_type",
        by["hour_of_day"].alias("trips_by_hour"),
        by["day_of_week"].alias("trips_by_weekday"),
        by["week_of_year"].alias("trips_by_week"),
        by["month_of_year"].alias("trips_by_month"),
        m.alias("monthly_total_kg"),
        y.alias("yearly_total_kg"),
        (same_trips & (F.abs(m - y) <= tolerance_kg)).alias("consistent"),
    )


def zone_co2_totals(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, pu_location_id, trips, total_co2_kg, avg_co2, share_of_fleet`` per pickup zone.

    Shows how much each pickup zone (NULL when unknown) adds to its fleet's
    CO2.  The aggregation leaves at most a few hundred rows per fleet, so the
    fleet-wide share is a window over those rows only.
    """
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", "pu_location_id")
        .agg(_sum_kg().alias("kg"), F.count(F.lit(1)).alias("trips"))
    )
    fleet_kg = F.sum("kg").over(Window.partitionBy("taxi_type"))
    return agg.select(
        "taxi_type",
        "pu_location_id",
        "trips",
        F.col("kg").cast("double").alias("total_co2_kg"),
        _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"),
        F.when(fleet_kg != 0, F.col("kg").cast("double") / fleet_kg.cast("double")).alias("share_of_fleet"),
    )


def monthly_trip_trend(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Per fleet and calendar month: trips, total and mean CO2 per trip, mean miles and mean speed.

    Separates how many trips a fleet made from how carbon-heavy each trip
    was, which the monthly totals mix together.  Mean speed skips trips
    without a positive duration.
    """
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", pickup_month(F.col("pickup_datetime")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _sum_kg().alias("kg"),
            F.avg("trip_distance").alias("avg_miles"),
            F.avg("avg_mph").alias("avg_mph"),
        )
    )
    return agg.select(
        "taxi_type",
        "month_start",
        "trips",
        F.col("kg").cast("double").alias("total_co2_kg"),
        _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"),
        "avg_miles",
        "avg_mph",
    )


def order_series(monthly: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """Monthly totals with ``position``: 1-based order of each fleet's months, fleets in configured order.

    The order is a column, not a property of the rows, so it survives any
    later shuffle or write.
    """
    order = fleet_frame(monthly.sparkSession, fleets).select("taxi_type", "fleet_order")
    ranked = monthly.join(F.broadcast(order), "taxi_type").withColumn(
        "position", F.row_number().over(Window.partitionBy("taxi_type").orderBy("month_start")).cast("int")
    )
    return ranked.select("taxi_type", "month_start", "total_co2_kg", "position")


def zone_pair_co2_totals(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, pu_location_id, do_location_id, trips, total_co2_kg, avg_co2`` per zone pair.

    The corridors that emit most.  Zone codes are bounded (a few hundred per
    side), so the result stays small however many trips there are, and the
    aggregation combines on the map side before its one shuffle.
    """
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", "pu_location_id", "do_location_id")
        .agg(_sum_kg().alias("kg"), F.count(F.lit(1)).alias("trips"))
    )
    return agg.select(
        "taxi_type",
        "pu_location_id",
        "do_location_id",
        "trips",
        F.col("kg").cast("double").alias("total_co2_kg"),
        _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"),
    )


def zone_hour_co2(enriched: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``taxi_type, pu_location_id, hour_of_day, avg_co2, trips`` per pickup zone and hour of day.

    Shows whether a heavy hour is heavy everywhere or only in some zones.
    Trips without a zone form rows of their own.
    """
    agg = (
        report_trips(enriched, period)
        .groupBy("taxi_type", "pu_location_id", "hour_of_day")
        .agg(_sum_kg().alias("kg"), F.count(F.lit(1)).alias("trips"))
    )
    return agg.select(
        "taxi_type", "pu_location_id", "hour_of_day", _mean_kg(F.col("kg"), F.col("trips")).alias("avg_co2"), "trips"
    )


def vehicle_switch_co2(enriched: DataFrame, clean: DataFrame, factors: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """What each fleet would have emitted with each vehicle type of the lookup, beside what it did emit.

    Types equal in lower case are one type, with the mean of their factors.
    The trips are reduced to one row per fleet before the types are paired
    with them, so the lookup meets a handful of rows.
    """
    miles = filter_period(clean, period).groupBy(F.upper("cab_color").alias("taxi_type")).agg(
        F.sum(F.col("trip_distance").cast("decimal(30,10)")).alias("miles")
    )
    emitted = report_trips(enriched, period).groupBy("taxi_type").agg(_sum_kg().cast("double").alias("current_co2_kg"))
    per_fleet = miles.join(emitted, "taxi_type", "left").select(F.struct("*").alias("fleet"))
    types = factors.where("vehicle_type is not null and co2_grams_per_mile is not null")
    types = types.groupBy(F.lower("vehicle_type").alias("vehicle_type")).agg(F.avg("co2_grams_per_mile").alias("grams_per_mile"))
    # A few fleets, as one array on every vehicle type.
    fleets = per_fleet.agg(F.collect_list("fleet").alias("fleets")).withColumn("every", F.lit(1))
    both = types.withColumn("every", F.lit(1)).join(F.broadcast(fleets), "every").select("vehicle_type", "grams_per_mile", F.inline("fleets"))
    switched = F.col("miles").cast("double") * F.col("grams_per_mile") / 1000.0
    return both.select("taxi_type", "vehicle_type", "grams_per_mile", switched.alias("switched_co2_kg"), "current_co2_kg")
