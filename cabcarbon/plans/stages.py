"""The pipeline stages as jobs that store their results.

``load`` conforms trip files into the raw table and stores the lookup,
``clean`` stores distinct valid trips and verifies them, ``enrich`` stores
trips with CO2 and features partitioned by fleet and pickup month, and
``report`` writes the six emission reports as CSV files.  Every store is a
full refresh, so reruns never accumulate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, DEFAULT_PERIOD, DEFAULT_RULES, CleaningRules, FleetSpec, Period
from cabcarbon.operators import cleaning, enrichment, profile, quality, reports
from cabcarbon.operators.fleets import fleet_frame
from cabcarbon.schema import CLEAN_SCHEMA, FACTOR_SCHEMA, RAW_SCHEMA
from cabcarbon.sources.conform import conform_trips
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.sources.writers import (
    read_clean,
    read_enriched,
    write_clean,
    write_enriched,
    write_single_csv,
    write_table,
)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored stage tables under one root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_trips"

    @property
    def factors(self) -> str:
        return f"{self.root}/vehicle_emissions"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_trips"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched_trips"

    @property
    def enriched_pattern(self) -> str:
        return f"{self.root}/enriched_trips_pattern"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def findings(self, name: str) -> str:
        """Where the result of a profile or check is stored."""
        return f"{self.root}/findings/{name}"

    def read_raw(self, spark: SparkSession) -> DataFrame:
        """Raw trips, those in folders of their own for single deliveries included."""
        return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True).parquet(self.raw)

    def read_factors(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FACTOR_SCHEMA).parquet(self.factors)

    def read_clean(self, spark: SparkSession) -> DataFrame:
        """Clean trips, with the ``month_start`` partition column for month and year pruning."""
        return read_clean(spark, self.clean)

    def enriched_table(self, spark: SparkSession) -> DataFrame:
        return read_enriched(spark, self.enriched).drop("month_start")


def _fleet_counts(spark: SparkSession, table: DataFrame, fleets: Sequence[FleetSpec]) -> dict[str, int]:
    """Rows per fleet of a stored table (only ``cab_color`` is read; a few rows reach the driver).

    Counted by an aggregation over what was written rather than by metrics
    observed during the write: a stage rerun after a lost executor could
    report observed metrics twice.
    """
    counts = {r["cab_color"]: r["n"] for r in table.groupBy("cab_color").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {f.name: int(counts.get(f.name, 0)) for f in fleets}


def _kept(findings: DataFrame, path: str) -> DataFrame:
    """Run a profile or check now, and store its few rows beside the table it is about."""
    # A shuffle to one file, since merging partitions would run the whole last step in one task.
    write_table(findings.repartition(1), path)
    return findings.sparkSession.read.schema(findings.schema).parquet(path)


@dataclass(frozen=True)
class LoadResult:
    raw: DataFrame
    factors: DataFrame
    profile: DataFrame


def load(
    spark: SparkSession,
    layouts: Sequence[tuple[FleetSpec, DataFrame]],
    factor_table: DataFrame,
    warehouse: Warehouse,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
) -> LoadResult:
    """Store the raw trips of all layouts and the parsed lookup; profile the raw trips."""
    write_table(conform_trips(layouts, fleets), warehouse.raw)
    write_table(load_emission_factors(factor_table), warehouse.factors)
    raw = warehouse.read_raw(spark)
    profiled = _kept(profile.raw_profile(raw, fleets), warehouse.findings("raw_profile"))
    return LoadResult(raw, warehouse.read_factors(spark), profiled)


@dataclass(frozen=True)
class CleanResult:
    clean: DataFrame
    counts: DataFrame
    checks: DataFrame


def clean(
    spark: SparkSession,
    warehouse: Warehouse,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleanResult:
    """Store distinct valid trips; count raw and clean rows; run the five checks on the stored table."""
    raw = warehouse.read_raw(spark)
    write_clean(cleaning.clean_stored_trips(raw, rules), warehouse.clean)
    stored = warehouse.read_clean(spark).drop("month_start")
    raw_rows, clean_rows = _fleet_counts(spark, raw, fleets), _fleet_counts(spark, stored, fleets)
    counts = spark.createDataFrame(
        [(f.name, raw_rows[f.name], clean_rows[f.name]) for f in fleets],
        "cab_color string, raw_rows bigint, clean_rows bigint",
    )
    checks = _kept(quality.trip_checks(stored, fleets, rules), warehouse.findings("trip_checks"))
    return CleanResult(stored, counts, checks)


@dataclass(frozen=True)
class EnrichResult:
    enriched: DataFrame
    monthly_counts: DataFrame
    written_rows: dict[str, int]


def enrich(
    spark: SparkSession,
    warehouse: Warehouse,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
    fallback: float = DEFAULT_RULES.exact_fallback_gpm,
) -> EnrichResult:
    """Store trips enriched with the exact factor, partitioned by fleet and pickup month."""
    stored_clean = warehouse.read_clean(spark)
    enriched = enrichment.enrich_trips(stored_clean, warehouse.read_factors(spark), fleets, period, fallback)
    write_enriched(enriched, warehouse.enriched)
    stored = read_enriched(spark, warehouse.enriched).drop("month_start")
    monthly = _kept(profile.monthly_row_counts(stored_clean, period), warehouse.findings("monthly_row_counts"))
    return EnrichResult(stored, monthly, _fleet_counts(spark, stored, fleets))


@dataclass(frozen=True)
class PatternResult:
    enriched: DataFrame
    not_null: DataFrame


def enrich_pattern(
    spark: SparkSession,
    warehouse: Warehouse,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
) -> PatternResult:
    """Store trips enriched with the pattern factor and test its not-NULL columns."""
    enriched = enrichment.enrich_trips_pattern(
        warehouse.read_clean(spark), warehouse.read_factors(spark), fleets, period
    )
    write_table(enriched, warehouse.enriched_pattern)
    stored = spark.read.parquet(warehouse.enriched_pattern)
    return PatternResult(stored, _kept(quality.check_not_null(stored, fleets), warehouse.findings("not_null")))


# The six report files and the report each one holds.
REPORT_FILES = (
    "largest_co2_trip.csv",
    "buckets_hour_of_day.csv",
    "buckets_day_of_week.csv",
    "buckets_week_of_year.csv",
    "buckets_month_of_year.csv",
    "monthly_totals_co2_by_month.csv",
)


def report(
    spark: SparkSession,
    enriched: DataFrame,
    folder: str,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write the six emission reports as headed CSV files; ``report_file, data_rows`` per file written.

    Rows are ordered by configured fleet (yellow before green), buckets by
    mean CO2 descending then bucket, months ascending.  A report without rows
    is not written.  The four bucket reports come from one grouping-sets scan.
    """
    order = fleet_frame(spark, fleets).select("taxi_type", "fleet_order")
    # The bucket reports and monthly totals come from one scan of the enriched
    # trips into a few hundred rows, kept in memory for the five files they feed.
    aggregates = reports.report_aggregates(enriched, period).cache()
    buckets = reports.buckets_of(aggregates).join(F.broadcast(order), "taxi_type")
    largest = reports.largest_co2_trip(enriched, period)
    bucket_cols = ["taxi_type", "bucket", "avg_co2", "trips"]
    planned = [
        (
            REPORT_FILES[0],
            largest.join(F.broadcast(order), "taxi_type"),
            [F.col("fleet_order")],
            largest.columns,
        )
    ]
    for file_name, dimension in zip(REPORT_FILES[1:5], reports.DIMENSIONS):
        planned.append(
            (
                file_name,
                buckets.where(F.col("dimension") == dimension),
                [F.col("fleet_order"), F.desc("avg_co2"), F.asc("bucket")],
                bucket_cols,
            )
        )
    planned.append(
        (
            REPORT_FILES[5],
            reports.monthly_of(aggregates).join(F.broadcast(order), "taxi_type"),
            [F.col("fleet_order"), F.asc("month_start")],
            ["taxi_type", "month_start", "total_co2_kg"],
        )
    )
    written = []
    for file_name, df, sort, columns in planned:
        rows = write_single_csv(df, folder, file_name, sort, columns)
        if rows:
            written.append((file_name, rows))
    aggregates.unpersist()
    return spark.createDataFrame(written, "report_file string, data_rows bigint")
