"""Keeping stored tables current without full rebuilds.

* :func:`rebuild_enriched_month` replaces one fleet-month of the enriched
  table from the current clean trips and leaves every other month alone.
* :func:`resumable_enrich` writes the enriched table a year of fleet-months
  at a time and records each finished fleet-month in a ledger, so a run that
  stopped part way can be resumed: finished months are skipped and a partly
  written month is replaced whole.
* :func:`incremental_load` loads only trip files not loaded before.  Each
  file's rows go to a partition of their own that is replaced whole when the
  file is (re)loaded, and a ledger records every finished file, so a load cut
  off by a stop is redone without duplicating rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, FleetSpec, Period
from cabcarbon.functions.time import pickup_month
from cabcarbon.operators import enrichment
from cabcarbon.operators.cleaning import filter_period
from cabcarbon.operators.profile import lookup_multiplicity
from cabcarbon.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cabcarbon.sources.conform import MissingTimestampColumn, conform_layout
from cabcarbon.sources.trip_files import group_by_schema
from cabcarbon.sources.writers import (
    list_files,
    path_exists,
    read_enriched,
    replace_months,
    write_enriched_partition,
)

# ------------------------------------------------------------ month rebuild


def rebuild_enriched_month(
    clean: DataFrame,
    factors: DataFrame,
    enriched_path: str,
    fleet: FleetSpec,
    year: int,
    month: int,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """Replace one fleet-month of the stored enriched table; return its stored rows after the run."""
    spark = clean.sparkSession
    month_period = Period.month(year, month)
    one_fleet = clean.where(F.col("cab_color") == fleet.name)
    rows = enrichment.enrich_trips(one_fleet, factors, fleets, month_period, fallback)
    write_enriched_partition(rows, enriched_path, fleet.name, month_period.start)
    stored = read_enriched(spark, enriched_path)
    return stored.where(
        (F.col("cab_color") == fleet.name) & (F.col("month_start") == F.lit(month_period.start))
    ).select(*ENRICHED_COLUMNS)


# ------------------------------------------------------- resumable enrichment

_LEDGER_SCHEMA = "cab_color string, month_start date, trip_rows bigint"


def _read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def resumable_enrich(
    clean: DataFrame,
    factors: DataFrame,
    enriched_path: str,
    ledger_path: str,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> DataFrame:
    """Write the enriched table year by year, skipping fleet-months that are complete.

    Each year's fleet-months are written in one job with dynamic partition
    overwrite, which replaces every written fleet-month folder whole, then
    recorded in the ledger.  After a stop between the two, a fleet-month that
    has all its rows is recorded without writing it again, and only one left
    half-written is redone.  Returns the stored table.
    """
    spark = clean.sparkSession
    trips = filter_period(clean, period)
    if "month_start" not in trips.columns:
        trips = trips.withColumn("month_start", pickup_month(F.col("pickup_datetime")))
    # One row per fleet-month with trips: at most fleets x months rows.
    wanted = trips.groupBy("cab_color", "month_start").agg(F.count(F.lit(1)).alias("trip_rows"))
    done = _read_ledger(spark, ledger_path, _LEDGER_SCHEMA).select("cab_color", "month_start")
    wanted = wanted.join(done, ["cab_color", "month_start"], "left_anti")
    if path_exists(spark, enriched_path):
        stored = read_enriched(spark, enriched_path).groupBy("cab_color", "month_start").agg(F.count(F.lit(1)).alias("stored_rows"))
        wanted = wanted.join(stored, ["cab_color", "month_start"], "left")
    else:
        wanted = wanted.withColumn("stored_rows", F.lit(None).cast("long"))
    factor_rows = {r["cab_color"]: r["factor_rows"] for r in lookup_multiplicity(factors, fleets).collect()}
    # Computed once: at most one row per fleet and month of the period.
    remaining = wanted.collect()
    complete = [r for r in remaining if r["stored_rows"] == r["trip_rows"] * factor_rows.get(r["cab_color"], 0)]
    if complete:
        spark.createDataFrame([tuple(r)[:3] for r in complete], _LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    remaining = [r for r in remaining if r not in complete]
    years = sorted({r["month_start"].year for r in remaining})
    for year in years:
        year_period = Period(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
        todo = spark.createDataFrame(
            [(r["cab_color"], r["month_start"], r["trip_rows"]) for r in remaining if r["month_start"].year == year],
            _LEDGER_SCHEMA,
        )
        year_trips = filter_period(trips, year_period).join(
            F.broadcast(todo.select("cab_color", "month_start")), ["cab_color", "month_start"], "left_semi"
        )
        enriched = enrichment.enrich_trips(year_trips.drop("month_start"), factors, fleets, year_period, fallback)
        replace_months(enriched.withColumn("month_start", pickup_month(F.col("pickup_datetime"))), enriched_path)
        todo.write.mode("append").parquet(ledger_path)
    if not path_exists(spark, enriched_path):
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return read_enriched(spark, enriched_path).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------- incremental load

_FILE_LEDGER_SCHEMA = "file_path string, cab_color string, columns array<string>"


def incremental_load(
    spark: SparkSession,
    sources: Sequence[tuple[FleetSpec, str]],
    raw_path: str,
    ledger_path: str,
) -> DataFrame:
    """Load trip files not loaded before into the raw table; return the stored raw table.

    ``sources`` pairs a fleet with a file, folder or glob of its Parquet trip
    files.  A file is known by its path.  New files are grouped by footer
    schema, each group conformed like a full load, and written with dynamic
    partition overwrite into one partition per file, then recorded in the
    ledger with its column names (used by the timestamp guard of later runs).
    """
    ledger = _read_ledger(spark, ledger_path, _FILE_LEDGER_SCHEMA)
    fleet_of = {fleet.name: fleet for fleet, _ in sources}
    present = [(path, fleet.name) for fleet, location in sources for path in list_files(spark, location)]
    listed = spark.createDataFrame(present, "file_path string, cab_color string")
    new: dict[str, list[str]] = {}
    for row in listed.join(ledger.select("file_path"), "file_path", "left_anti").orderBy("file_path").collect():
        new.setdefault(row["cab_color"], []).append(row["file_path"])
    # The column names that occur in any loaded file of a fleet: a few dozen.
    known = ledger.select("cab_color", F.explode("columns").alias("name")).distinct().collect()
    for fleet_name, paths in new.items():
        fleet = fleet_of[fleet_name]
        groups = group_by_schema(spark, paths)
        seen = {name for key in groups for name, _ in key} | {r["name"] for r in known if r["cab_color"] == fleet_name}
        for column in (fleet.pickup_column, fleet.dropoff_column):
            if column.lower() not in seen:
                raise MissingTimestampColumn(f"no {fleet.name} trip file has the column {column}")
        for key, group in groups.items():
            df = spark.read.parquet(*group).withColumn("load_file", F.xxhash64(F.col("_metadata.file_path")))
            conformed = conform_layout(df, fleet, extra_columns=("load_file",))
            (
                conformed.select(*RAW_COLUMNS, "load_file")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_file")
                .parquet(raw_path)
            )
            columns = [name for name, _ in key]
            spark.createDataFrame(
                [(p, fleet.name, columns) for p in group], _FILE_LEDGER_SCHEMA
            ).write.mode("append").parquet(ledger_path)
    if not path_exists(spark, raw_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    # The folders' load_file would come back as a column of its own.
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)
