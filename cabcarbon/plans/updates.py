"""Bringing stored trip tables up to date when a trip file or the factor lookup is new or published again.

Only the fleet-months whose clean trips change are rewritten.  The file's
trips, and those of its earlier edition if it has one, are brought together
with the stored clean trips of the months they fall in; nothing else of the
stored tables is read.

Tables are replaced in an order that lets a stopped run be repeated: enriched
months first, then clean months, then the file's raw rows.  Until a month of
the clean table is replaced it still differs from what the file says, so the
next run finds it again; and the earlier edition is there to compare with until
everything else is done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, FleetSpec, Period
from cabcarbon.functions.numeric import exact_kg
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators import cleaning, enrichment, profile, quality
from cabcarbon.operators.factors import exact_factor_lookup
from cabcarbon.operators.fleets import per_fleet
from cabcarbon.plans import stages
from cabcarbon.plans.workspace import run_dir
from cabcarbon.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ENRICHED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cabcarbon.sources.writers import partition_path, path_exists, read_enriched, replace_months, write_table

_MONTH = ["cab_color", "month_start"]


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("month_start", pickup_month(F.col("pickup_datetime")))


def _month_totals(spark: SparkSession, warehouse: stages.Warehouse, when: str) -> DataFrame:
    """Enriched rows and CO2 per fleet-month, kept in memory: they are about to change."""
    totals = read_enriched(spark, warehouse.enriched).groupBy(*_MONTH).agg(
        F.count(F.lit(1)).alias(f"trips_{when}"), F.sum(exact_kg(F.col("trip_co2_kgs"))).cast("double").alias(f"co2_{when}_kg")
    )
    # One row per fleet and month.
    return spark.createDataFrame(totals.collect(), totals.schema)


def _compared(spark: SparkSession, warehouse: stages.Warehouse, name: str, trips: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean trips of the months that the file touches: ``stored`` before and ``wanted`` afterwards."""
    new = cleaning.clean_trips(trips, rules).withColumn("source", F.lit("new"))
    files = [new]
    if path_exists(spark, f"{warehouse.raw}/{name}"):
        earlier = spark.read.schema(RAW_SCHEMA).parquet(f"{warehouse.raw}/{name}")
        files.append(cleaning.clean_trips(earlier, rules).withColumn("source", F.lit("earlier")))
    touched = _with_month(files[0] if len(files) == 1 else files[0].unionByName(files[1]))
    months = touched.select(*_MONTH).distinct().collect()
    stored = warehouse.read_clean(spark)
    if not months:
        return stored.limit(0).withColumns({"stored": F.lit(True), "wanted": F.lit(True)})
    # Named one by one, so that only the folders of those months are read.
    inside = F.lit(False)
    for fleet in sorted({r["cab_color"] for r in months}):
        inside |= (F.col("cab_color") == fleet) & F.col("month_start").isin([r["month_start"] for r in months if r["cab_color"] == fleet])
    stored = stored.where(inside)
    rows = stored.withColumn("source", F.lit("stored")).unionByName(touched)
    if len(files) > 1:
        # A trip of the earlier edition stays if another file holds it too.
        others = warehouse.read_raw(spark).where(~F.col("_metadata.file_path").contains(f"/{name}/"))
        first, last = min(r["month_start"] for r in months), max(r["month_start"] for r in months)
        month = pickup_month(F.col("pickup_datetime"))
        others = cleaning.filter_valid_trips(others.where(month.between(F.lit(first), F.lit(last))), rules)
        others = _with_month(others.select(*CLEAN_COLUMNS)).where(inside)
        rows = rows.unionByName(others.withColumn("source", F.lit("other")))
    has = {source: F.bool_or(F.col("source") == source) for source in ("stored", "new", "earlier", "other")}
    seen = rows.groupBy(*CLEAN_COLUMNS, "month_start").agg(*[has[source].alias(source) for source in has])
    stays = F.col("new") | (F.col("stored") & (~F.col("earlier") | F.col("other")))
    return seen.select(*CLEAN_COLUMNS, "month_start", "stored", stays.alias("wanted")).where("stored or wanted")


def _empty_months(spark: SparkSession, path: str, schema: StructType, changes: Sequence[Row]) -> None:
    """Empty the folders of fleet-months that have lost all their trips: no row replaces them."""
    for month in changes:
        folder = partition_path(path, month["cab_color"], month["month_start"])
        if not month["kept"] and path_exists(spark, folder):
            write_table(spark.createDataFrame([], schema).drop("cab_color"), folder)


def apply_trip_file(
    spark: SparkSession,
    warehouse: stages.Warehouse,
    trips: DataFrame,
    name: str,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Put a delivery's raw trips into the stored tables, in place of its earlier edition if there is one.

    ``name`` names the delivery; its raw rows are kept in a folder of that name
    in the raw table.  Runs the five trip checks and writes the reports anew.
    Returns one row per fleet and pickup month that has enriched trips before
    or afterwards: ``trips_before``, ``trips_after``, ``trips_removed``,
    ``trips_added``, ``co2_before_kg`` and ``co2_after_kg``.
    """
    before = _month_totals(spark, warehouse, "before")
    delivered, compared = (f"{run_dir(spark, 'update')}/{table}" for table in ("trips", "compared"))
    write_table(trips.select(*RAW_COLUMNS), delivered)
    delivered = spark.read.schema(RAW_SCHEMA).parquet(delivered)
    found = _compared(spark, warehouse, name, delivered, rules)
    found.write.partitionBy("month_start").parquet(compared)
    found = spark.read.schema(found.schema).parquet(compared)
    reported = F.coalesce(cleaning.in_period(period), F.lit(False))
    changes = found.groupBy(*_MONTH).agg(
        F.count_if(F.col("stored") != F.col("wanted")).alias("changed"),
        F.count_if("wanted").alias("kept"),
        F.count_if(~F.col("wanted") & reported).alias("removed"),
        F.count_if(~F.col("stored") & reported).alias("added"),
    )
    # One row per month of a fleet that changes.
    changes = changes.where("changed > 0").collect()
    lookup = warehouse.read_factors(spark)
    if changes:
        changed = F.broadcast(spark.createDataFrame([tuple(r)[:2] for r in changes], "cab_color string, month_start date"))
        clean = found.where("wanted").join(changed, _MONTH, "left_semi").select(*CLEAN_COLUMNS, "month_start")
        replace_months(_with_month(enrichment.enrich_trips(clean, lookup, fleets, period, rules.exact_fallback_gpm)), warehouse.enriched)
        _empty_months(spark, warehouse.enriched, ENRICHED_SCHEMA, changes)
        replace_months(clean, warehouse.clean)
        _empty_months(spark, warehouse.clean, CLEAN_SCHEMA, changes)
    write_table(delivered, f"{warehouse.raw}/{name}")
    stored = warehouse.read_clean(spark).drop("month_start")
    write_table(quality.trip_checks(stored, fleets, rules).repartition(1), warehouse.findings("trip_checks"))
    stages.report(spark, warehouse.enriched_table(spark), warehouse.reports, fleets, period)
    # Every clean trip has as many enriched rows as its fleet has matching factors.
    copies = {r["cab_color"]: r["factor_rows"] for r in profile.lookup_multiplicity(lookup, fleets).collect()}
    counts = [(r["cab_color"], r["month_start"], *(r[x] * copies.get(r["cab_color"], 0) for x in ("removed", "added"))) for r in changes]
    changes = spark.createDataFrame(counts, "cab_color string, month_start date, trips_removed long, trips_added long")
    months = before.join(_month_totals(spark, warehouse, "after"), _MONTH, "full").join(changes, _MONTH, "left")
    return months.na.fill(0).select(
        *_MONTH, "trips_before", "trips_after", "trips_removed", "trips_added", "co2_before_kg", "co2_after_kg"
    )


def _fleet_totals(spark: SparkSession, warehouse: stages.Warehouse, fleets: Sequence[FleetSpec], when: str) -> DataFrame:
    """Enriched rows and CO2 of each fleet, kept in memory."""
    months = _month_totals(spark, warehouse, when).groupBy("cab_color")
    totals = months.agg(F.sum(f"trips_{when}").alias(f"rows_{when}"), F.sum(exact_kg(F.col(f"co2_{when}_kg"))).cast("double").alias(f"co2_{when}_kg"))
    none = {f"rows_{when}": F.lit(0).cast("long"), f"co2_{when}_kg": F.lit(0.0)}
    return per_fleet(spark, totals, fleets, defaults=none)


def apply_factors(
    spark: SparkSession,
    warehouse: stages.Warehouse,
    factors: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """Put a revised lookup in place of the stored one and enrich again the fleets whose factors differ.

    The lookup is replaced last, so a stopped run finds the same differences
    again.  Returns per fleet ``changed``, and its enriched rows and CO2
    before and afterwards.
    """

    def listed(lookup: DataFrame) -> dict[str, list[float]]:
        values = exact_factor_lookup(lookup, fleets, fallback).groupBy("cab_color")
        return dict(values.agg(F.sort_array(F.collect_list("co2_grams_per_mile"))).collect())

    before = _fleet_totals(spark, warehouse, fleets, "before")
    stored, revised = listed(warehouse.read_factors(spark)), listed(factors)
    changed = [fleet.name for fleet in fleets if stored[fleet.name] != revised[fleet.name]]
    if changed:
        clean = warehouse.read_clean(spark).where(F.col("cab_color").isin(changed))
        replace_months(_with_month(enrichment.enrich_trips(clean, factors, fleets, period, fallback)), warehouse.enriched)
    write_table(factors, warehouse.factors)
    stages.report(spark, warehouse.enriched_table(spark), warehouse.reports, fleets, period)
    both = before.join(_fleet_totals(spark, warehouse, fleets, "after"), "cab_color")
    differs = F.col("cab_color").isin(changed) if changed else F.lit(False)
    return both.select("cab_color", differs.alias("changed"), "rows_before", "rows_after", "co2_before_kg", "co2_after_kg")
