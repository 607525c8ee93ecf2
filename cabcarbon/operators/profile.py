"""Row counts through the stages, the raw load profile and distinct-trip estimates.

Stage counts for raw, distinct, clean and enriched rows all come from one
grouping of the raw trips by their full key: the copies of a group give the
raw rows, the groups give the distinct trips, and since the cleaning rules and
the period test only key columns, flags over the groups give the clean and
enriched counts.  The enriched count multiplies by the number of factor rows
the exact lookup gives the fleet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, FleetSpec, Period
from cabcarbon.functions.numeric import canonical_double
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators.cleaning import filter_period, filter_plausible, in_period, is_valid
from cabcarbon.operators.enrichment import kg_over_listed_factors, listed_factors
from cabcarbon.operators.joins import join_dimension
from cabcarbon.operators.fleets import per_fleet
from cabcarbon.operators.quality import trip_groups
from cabcarbon.schema import FLEET_TRIP_KEY, TRIP_KEY

# Accuracy of approximate medians: the returned value's rank is within
# row_count / accuracy of the exact median's rank.
APPROX_MEDIAN_ACCURACY = 10_000


def lookup_multiplicity(factors: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """``cab_color, factor_rows, lookup_rows``: exact-lookup rows per fleet (at least 1) and lookup size."""
    kind = F.lower(F.col("vehicle_type"))
    one = factors.agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        *[F.count_if(kind == f.factor_key).alias(f"m{i}") for i, f in enumerate(fleets)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("cab_color"),
                F.greatest(F.col(f"m{i}"), F.lit(1)).cast("long").alias("factor_rows"),
                F.col("lookup_rows").alias("lookup_rows"),
            )
            for i, f in enumerate(fleets)
        ]
    )
    return one.select(F.inline(rows))


def _stage_counts(period: Period, rules: CleaningRules) -> list[Column]:
    clean = is_valid(rules)
    return [
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & F.coalesce(in_period(period), F.lit(False))).alias("period_rows"),
    ]


def stage_row_counts(
    raw: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """``cab_color, raw_rows, distinct_rows, clean_rows, enriched_rows, lookup_rows`` per fleet."""
    groups = trip_groups(raw.select(*FLEET_TRIP_KEY))
    counts = groups.groupBy("cab_color").agg(*_stage_counts(period, rules))
    zero = F.lit(0).cast("long")
    full = per_fleet(
        raw.sparkSession, counts, fleets, defaults={c: zero for c in ("raw_rows", "distinct_rows", "clean_rows", "period_rows")}
    )
    multiplicity = lookup_multiplicity(factors, fleets)
    return full.join(F.broadcast(multiplicity), "cab_color", "left").select(
        "cab_color",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        "distinct_rows",
        "clean_rows",
        (F.col("period_rows") * F.col("factor_rows")).alias("enriched_rows"),
        "lookup_rows",
    )


def fleet_month_funnel(
    raw: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Rows surviving each stage per fleet and pickup month (NULL pickups form a NULL month)."""
    groups = trip_groups(raw.select(*FLEET_TRIP_KEY))
    counts = groups.groupBy("cab_color", pickup_month(F.col("pickup_datetime")).alias("month_start")).agg(
        *_stage_counts(period, rules)
    )
    multiplicity = lookup_multiplicity(factors, fleets).select("cab_color", "factor_rows")
    return counts.join(F.broadcast(multiplicity), "cab_color", "left").select(
        "cab_color",
        "month_start",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        "distinct_rows",
        "clean_rows",
        (F.col("period_rows") * F.coalesce(F.col("factor_rows"), F.lit(1))).alias("enriched_rows"),
    )


def monthly_row_counts(clean: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """``cab_color, month_start, trip_rows``: clean trips of the period per pickup month."""
    return (
        filter_period(clean, period)
        .groupBy("cab_color", pickup_month(F.col("pickup_datetime")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("trip_rows"))
    )


def median_sketches(values: Sequence[str], accuracy: int = APPROX_MEDIAN_ACCURACY) -> list[Column]:
    """Aggregate columns that bracket the median of each column (``n<i>`` and ``q<i>``).

    Add them to any aggregation grouped like the medians, so that the
    sketch costs no scan of its own.
    """
    margin = 5.0 / accuracy
    quantiles = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    return [F.count(F.col(v)).alias(f"n{i}") for i, v in enumerate(values)] + [
        F.percentile_approx(F.col(v).cast("double"), quantiles, accuracy).alias(f"q{i}") for i, v in enumerate(values)
    ]


def medians_from_sketches(df: DataFrame, group: str, values: Sequence[str], sketches: DataFrame) -> DataFrame:
    """``group`` and the exact median of each column, given :func:`median_sketches` per group.

    One pass builds, per group and column, the histogram of the distinct
    values inside the sketch's bracket, with all rows below the bracket
    folded into one NULL-keyed entry.  Only that small histogram is ranked
    to find the middle value or values; an even count gives the mean of the
    two middle values.
    """
    bounds = sketches.select(
        group,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("k"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"q{i}")[0].alias("a"),
                        F.col(f"q{i}")[1].alias("b"),
                    )
                    for i in range(len(values))
                ]
            )
        ),
    )
    long = df.select(
        group,
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("k"), F.col(v).cast("double").alias("v")) for i, v in enumerate(values)])
        ),
    ).where(F.col("v").isNotNull())
    # One row per group and column: broadcast.
    tagged = long.join(F.broadcast(bounds), [group, "k"]).where(F.col("v") <= F.col("b"))
    histogram = tagged.groupBy(group, "k", F.when(F.col("v") >= F.col("a"), F.col("v")).alias("v")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    running = (
        Window.partitionBy(group, "k").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = histogram.withColumn("upto", F.sum("cnt").over(running)).join(
        F.broadcast(bounds.select(group, "k", "n")), [group, "k"]
    )
    first, last = F.col("upto") - F.col("cnt"), F.col("upto") - 1  # 0-based ranks held by the value
    lo, hi = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    value = F.col("v")
    picked = ranked.where(value.isNotNull()).groupBy(group, "k").agg(
        F.max(F.when((first <= lo) & (lo <= last), value)).alias("v_lo"),
        F.max(F.when((first <= hi) & (hi <= last), value)).alias("v_hi"),
    )
    return picked.groupBy(group).agg(
        *[
            F.max(F.when(F.col("k") == i, (F.col("v_lo") + F.col("v_hi")) / 2.0)).alias(v)
            for i, v in enumerate(values)
        ]
    )


def exact_medians(
    df: DataFrame, group: str, values: Sequence[str], accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """``group`` and one exact median per column of ``values`` (non-NaN numbers), per group.

    No task ever sees a whole group: a quantile sketch (merged on the map
    side) brackets each median between two values whose ranks lie a few
    ``1/accuracy`` of the rows below and above it, and only the distinct
    values inside the bracket are ranked (:func:`medians_from_sketches`).
    """
    sketches = df.groupBy(group).agg(*median_sketches(values, accuracy))
    return medians_from_sketches(df, group, values, sketches)


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """``group, median``: :func:`exact_medians` of one column."""
    return exact_medians(df, group, [value], accuracy).withColumnRenamed(value, "median")


def raw_profile(
    raw: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Profile of each fleet's plausible raw trips.

    Medians are exact by default (:func:`exact_median`: bounded work per
    task however large a fleet); ``approximate`` returns the sketch's value,
    whose rank is within 0.01% of the row count of the exact median's.
    """
    pax, miles = F.col("passenger_count"), F.col("trip_distance")
    plausible = filter_plausible(raw, period, rules)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(pax).alias("avg_pax"),
        F.avg(miles).alias("avg_miles"),
        F.min(miles).alias("min_miles"),
        F.max(miles).alias("max_miles"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    ]
    if approximate:
        aggs += [
            F.percentile_approx(pax, 0.5, APPROX_MEDIAN_ACCURACY).cast("double").alias("med_pax"),
            F.percentile_approx(miles, 0.5, APPROX_MEDIAN_ACCURACY).cast("double").alias("med_miles"),
        ]
    if approximate:
        profile = plausible.groupBy("cab_color").agg(*aggs)
    else:
        # The median sketches ride along in the profile's own aggregation.
        values = ["passenger_count", "trip_distance"]
        sketched = plausible.groupBy("cab_color").agg(*aggs, *median_sketches(values))
        medians = medians_from_sketches(plausible, "cab_color", values, sketched).select(
            "cab_color", F.col("passenger_count").alias("med_pax"), F.col("trip_distance").alias("med_miles")
        )
        profile = sketched.join(F.broadcast(medians), "cab_color", "left")
    columns = ["cab_color", "rows", "avg_pax", "med_pax", "avg_miles", "med_miles", "min_miles", "max_miles",
               "first_pickup", "last_pickup"]
    full = per_fleet(raw.sparkSession, profile.select(*columns), fleets, defaults={"rows": F.lit(0).cast("long")})
    return full.select(*columns)


def approx_distinct_trips(
    raw: DataFrame, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS, relative_sd: float = 0.01
) -> DataFrame:
    """``cab_color, distinct_trips_estimate`` from a HyperLogLog++ sketch per fleet.

    The sketch is merged on the map side, so no trip is shuffled.  Doubles are
    made canonical first so that all NaNs (and 0.0 and -0.0) count as one value,
    as they do when trips are collapsed.
    """
    key = F.struct(
        *[
            canonical_double(F.col(c)).alias(c) if c in ("trip_distance", "total_amount") else F.col(c)
            for c in TRIP_KEY
        ]
    )
    est = raw.groupBy("cab_color").agg(F.approx_count_distinct(key, relative_sd).alias("distinct_trips_estimate"))
    return per_fleet(raw.sparkSession, est, fleets, defaults={"distinct_trips_estimate": F.lit(0).cast("long")})


def trip_funnel(
    raw: DataFrame,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """One row counting every stage over all fleets.

    ``raw_rows, distinct_rows, clean_rows, enriched_rows, fleet_months,
    total_co2_kg`` -- computed from one grouping of the raw trips: each
    distinct trip carries its fleet's exact factors (a small broadcast array)
    and adds its rounded CO2 under each of them when it is clean and in the
    period.
    """
    groups = trip_groups(raw.select(*FLEET_TRIP_KEY))
    flagged = join_dimension(groups, listed_factors(factors, fleets, rules.exact_fallback_gpm), ["cab_color"], "left")
    enriched = is_valid(rules) & F.coalesce(in_period(period), F.lit(False)) & F.col("factors").isNotNull()
    factor_rows = F.aggregate("factors", F.lit(0).cast("long"), lambda total, factor: total + factor["n"])
    # Per fleet and month first (a few hundred rows), then one row: no distinct count over all trips.
    per_month = flagged.groupBy("cab_color", pickup_month(F.col("pickup_datetime")).alias("month_start")).agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(is_valid(rules)).alias("clean_rows"),
        F.sum(F.when(enriched, factor_rows)).alias("enriched_rows"),
        F.sum(F.when(enriched, kg_over_listed_factors())).alias("kg"),
    )
    return per_month.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce(F.sum("enriched_rows"), F.lit(0)).cast("long").alias("enriched_rows"),
        F.count_if(F.col("enriched_rows") > 0).alias("fleet_months"),
        F.coalesce(F.sum("kg").cast("double"), F.lit(0.0)).alias("total_co2_kg"),
    )
