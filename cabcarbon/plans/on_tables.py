"""Each query of the library as a function of a session and a data folder.

A data folder holds the trip layouts and the emission-factor lookup (see
:mod:`cabcarbon.sources.tables`).  Every function reads the whole folder and
returns a lazy ``DataFrame``; functions of jobs that store tables write them
in a new run folder under the session's shared checkpoint folder and return
what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, Period
from cabcarbon.operators import cleaning, co2_shares, enrichment, factors, profile, quality, report_audit, reports
from cabcarbon.operators import hourly_series
from cabcarbon.plans import best_stage, maintenance, stages, updates
from cabcarbon.plans.workspace import run_dir
from cabcarbon.schema import CLEAN_COLUMNS
from cabcarbon.sources.conform import conform_trips
from cabcarbon.sources.factors import load_emission_factors as parse_factor_table
from cabcarbon.sources.tables import TRIP_LAYOUTS, read_factor_table, read_layouts, read_raw_trips, table_path
from cabcarbon.sources.trip_files import read_trip_folders
from cabcarbon.sources.writers import write_enriched, write_table

# --------------------------------------------------------------------- inputs


def load_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup: ``vehicle_type`` as written and the factor parsed strictly."""
    return parse_factor_table(read_factor_table(spark, data_dir))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row of every layout in the raw trip columns (lazy; see :func:`load_trips`)."""
    return read_raw_trips(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_trips(_clean(spark, data_dir), load_emission_factors(spark, data_dir))


def _enriched_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_trips_pattern(_clean(spark, data_dir), load_emission_factors(spark, data_dir))


def _with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_trips(spark, data_dir, extra_columns=("source_file",))


# ------------------------------------------------------------------- cleaning


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw trips per fleet, before any rule: repeats collapse, NULLs and NaNs compare equal."""
    return cleaning.dedup_trips(raw_trips(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing the cleaning rules, repeats kept."""
    return cleaning.filter_valid_trips(raw_trips(spark, data_dir))


def filter_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the load profile looks at: 2015-2024 pickups, 0-200 miles, 0-8 passengers."""
    return cleaning.filter_plausible(raw_trips(spark, data_dir))


def clean_trips_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid trips, computed without storing them."""
    return _clean(spark, data_dir)


# -------------------------------------------------------------------- lookup


def factor_exact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's factors by exact, case-blind match of '<fleet>_taxi', 300 g/mile as fallback."""
    return factors.exact_factor_lookup(load_emission_factors(spark, data_dir))


def factor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: mean factor of types containing the fleet name, and the mean of all factors."""
    return factors.factor_averages(load_emission_factors(spark, data_dir))


def factor_pattern_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's single pattern factor: matched mean, else overall mean, else NULL."""
    return factors.pattern_factor_lookup(load_emission_factors(spark, data_dir))


def factor_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: trips of the period, the factor each policy picks and the CO2 each gives."""
    return enrichment.factor_policy_comparison(_clean(spark, data_dir), load_emission_factors(spark, data_dir))


# ---------------------------------------------------------------- enrichment


def enrich_trips_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the period with CO2 (exact factor), speed and calendar features, not stored."""
    return _enriched(spark, data_dir)


def enrich_trips_pattern_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the period enriched with the pattern factor, not stored."""
    return _enriched_pattern(spark, data_dir)


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of the period per fleet and pickup month."""
    return profile.monthly_row_counts(_clean(spark, data_dir))


# ------------------------------------------------------------ counts, profile


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fleet at every stage (raw, distinct, clean, enriched) and the lookup size."""
    return profile.stage_row_counts(raw_trips(spark, data_dir), load_emission_factors(spark, data_dir))


def fleet_month_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage per fleet and pickup month."""
    return profile.fleet_month_funnel(raw_trips(spark, data_dir), load_emission_factors(spark, data_dir))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each fleet's plausible raw trips with exact medians."""
    return profile.raw_profile(raw_trips(spark, data_dir))


def raw_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw profile with sketch medians, for fleets too large for exact ones."""
    return profile.raw_profile(raw_trips(spark, data_dir), approximate=True)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raw trips per fleet from a HyperLogLog sketch."""
    return profile.approx_distinct_trips(raw_trips(spark, data_dir))


# -------------------------------------------------------------------- quality


def check_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip checks on the raw trips: what cleaning has to remove."""
    return quality.trip_checks(raw_trips(spark, data_dir))


def check_trip_rules_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trip checks on clean trips computed without storing them."""
    return quality.trip_checks(_clean(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time and CO2 never NULL in the pattern-enriched trips, per fleet."""
    return quality.check_not_null(_enriched_pattern(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw trips cleaning drops, with their copies and the rules each breaks."""
    return quality.rejected_trips(raw_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips occurring more than once, with copies and distinct payment types."""
    return quality.duplicate_trip_groups(raw_trips(spark, data_dir))


def quality_violations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rule violations per fleet and pickup month."""
    return quality.quality_violations_by_month(raw_trips(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup month differs from the month their source file is named for."""
    return quality.misfiled_trips(_with_source(spark, data_dir))


def source_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing times and zones, and pickup range of each monthly source file."""
    return quality.source_file_profile(_with_source(spark, data_dir))


# -------------------------------------------------------------------- reports


def largest_co2_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's highest-CO2 trip of the period.

    Repeated trips stay in: they cannot change which one is highest, and
    collapsing them would shuffle every trip.
    """
    trips = cleaning.filter_valid_trips(raw_trips(spark, data_dir))
    return reports.largest_co2_trip(enrichment.enrich_trips(trips, load_emission_factors(spark, data_dir)))


def co2_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per trip and trips per fleet and pickup hour."""
    return reports.bucket_report(_enriched(spark, data_dir), "hour_of_day")


def co2_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per trip and trips per fleet and pickup weekday (0 is Sunday)."""
    return reports.bucket_report(_enriched(spark, data_dir), "day_of_week")


def co2_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per trip and trips per fleet and ISO week of pickup."""
    return reports.bucket_report(_enriched(spark, data_dir), "week_of_year")


def co2_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per trip and trips per fleet and pickup month of year."""
    return reports.bucket_report(_enriched(spark, data_dir), "month_of_year")


def co2_by_hour_for_period(
    spark: SparkSession, data_dir: str, start: str | dt.date = "2019-01-01", end: str | dt.date = "2020-01-01"
) -> DataFrame:
    """The hour-of-day report for pickups in ``[start, end)`` (by default the year 2019)."""
    period = Period.of(start, end)
    enriched = enrichment.enrich_trips(
        _clean(spark, data_dir), load_emission_factors(spark, data_dir), period=period
    )
    return reports.bucket_report(enriched, "hour_of_day", period)


def bucket_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest and lightest bucket per fleet and time dimension."""
    return reports.bucket_extremes(reports.all_bucket_reports(_enriched(spark, data_dir)))


def carbon_heavy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least carbon-heavy pickup hour per fleet."""
    return reports.carbon_heavy_hours(_enriched(spark, data_dir))


def rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four bucket reports in one result, ranked by mean CO2 within fleet and dimension."""
    return reports.rank_buckets(reports.all_bucket_reports(_enriched(spark, data_dir)))


def co2_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 per fleet and calendar month of pickup."""
    return reports.co2_monthly_totals(_enriched(spark, data_dir))


def co2_monthly_totals_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 per fleet and month from the pattern-enriched trips."""
    return reports.co2_monthly_totals(_enriched_pattern(spark, data_dir))


def co2_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total CO2 per fleet and calendar year of pickup."""
    return reports.co2_yearly_totals(_enriched(spark, data_dir))


def monthly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals on the full 120-month axis, 0.0 where a fleet had no trips."""
    return reports.monthly_gap_fill(reports.co2_monthly_totals(_enriched(spark, data_dir)))


def monthly_co2_by_fleet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled monthly series with one column per fleet."""
    return reports.monthly_by_fleet_wide(reports.co2_monthly_totals(_enriched(spark, data_dir)))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the reports agree per fleet: trip sums and monthly against yearly totals."""
    return reports.report_reconciliation(_enriched(spark, data_dir))



# ------------------------------------------------------ jobs that store tables


def _warehouse(spark: SparkSession, name: str) -> stages.Warehouse:
    return stages.Warehouse(run_dir(spark, name))


def _loaded(spark: SparkSession, data_dir: str, name: str) -> stages.Warehouse:
    warehouse = _warehouse(spark, name)
    stages.load(spark, read_layouts(spark, data_dir), read_factor_table(spark, data_dir), warehouse)
    return warehouse


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw trip table and the lookup (full refresh); return the stored raw trips."""
    warehouse = _warehouse(spark, "load")
    result = stages.load(spark, read_layouts(spark, data_dir), read_factor_table(spark, data_dir), warehouse)
    return result.raw


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then store the clean trip table; return the stored clean trips."""
    warehouse = _loaded(spark, data_dir, "clean")
    return stages.clean(spark, warehouse).clean


def check_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks run on the stored clean trip table."""
    warehouse = _loaded(spark, data_dir, "checks")
    return stages.clean(spark, warehouse).checks


def _cleaned(spark: SparkSession, data_dir: str, name: str) -> stages.Warehouse:
    warehouse = _loaded(spark, data_dir, name)
    stages.clean(spark, warehouse)
    return warehouse


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched table (exact factor), partitioned by fleet and month; return it."""
    warehouse = _cleaned(spark, data_dir, "enrich")
    return stages.enrich(spark, warehouse).enriched


def enrich_trips_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pattern-enriched table; return it."""
    warehouse = _cleaned(spark, data_dir, "enrich-pattern")
    return stages.enrich_pattern(spark, warehouse).enriched


def write_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six report CSV files from the enriched trips; ``report_file, data_rows``."""
    warehouse = _warehouse(spark, "reports")
    # Several jobs read the enriched trips: store them once.
    write_enriched(_enriched(spark, data_dir), warehouse.enriched)
    return stages.report(spark, warehouse.enriched_table(spark), warehouse.reports)


def emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the six reports from the stored enriched table and write them as files."""
    warehouse = _cleaned(spark, data_dir, "emissions-report")
    enriched = stages.enrich(spark, warehouse).enriched
    return stages.report(spark, enriched, warehouse.reports)


def files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the folder as trip files of any layout, then clean, enrich and report; the report files written."""
    warehouse = _warehouse(spark, "files-to-reports")
    sources = [(fleet, table_path(data_dir, name)) for name, fleet in TRIP_LAYOUTS]
    stages.load(spark, read_trip_folders(spark, sources), read_factor_table(spark, data_dir), warehouse)
    stages.clean(spark, warehouse)
    return stages.report(spark, stages.enrich(spark, warehouse).enriched, warehouse.reports)


def rebuild_enriched_month(
    spark: SparkSession, data_dir: str, fleet: str = "yellow", year: int = 2020, month: int = 4
) -> DataFrame:
    """Store the enriched table, then rebuild one fleet-month of it; that month's stored rows."""
    warehouse = _cleaned(spark, data_dir, "rebuild")
    stages.enrich(spark, warehouse)
    spec = {f.name: f for f in DEFAULT_FLEETS}[fleet]
    return maintenance.rebuild_enriched_month(
        warehouse.read_clean(spark), warehouse.read_factors(spark), warehouse.enriched, spec, year, month
    )


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich year by year with a ledger of finished fleet-months, resuming until done."""
    warehouse = _cleaned(spark, data_dir, "resume")
    ledger = f"{warehouse.root}/enrich_ledger"
    clean, lookup = warehouse.read_clean(spark), warehouse.read_factors(spark)
    return maintenance.resumable_enrich(clean, lookup, warehouse.enriched, ledger)


def incremental_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files of the folder incrementally (a second run finds nothing new)."""
    root = run_dir(spark, "incremental")
    sources = [(fleet, table_path(data_dir, name)) for name, fleet in TRIP_LAYOUTS]
    maintenance.incremental_load(spark, sources[:1], f"{root}/raw_trips", f"{root}/load_ledger")
    return maintenance.incremental_load(spark, sources, f"{root}/raw_trips", f"{root}/load_ledger")


def best_stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked bucket reports from each fleet's most advanced stored stage.

    Only the first fleet is fully enriched here.  The others have got as far
    as their CO2, so their speed and calendar buckets are derived.
    """
    warehouse = _cleaned(spark, data_dir, "best-stage")
    first = F.col("cab_color") == DEFAULT_FLEETS[0].name
    enriched = enrichment.enrich_trips(warehouse.read_clean(spark), warehouse.read_factors(spark))
    write_enriched(enriched.where(first), warehouse.enriched)
    with_co2 = f"{warehouse.root}/trips_with_co2"
    write_table(enriched.where(~first).select(*CLEAN_COLUMNS, "trip_co2_kgs"), with_co2)
    stored = [warehouse.enriched_table(spark), spark.read.parquet(with_co2), warehouse.read_clean(spark)]
    return reports.rank_buckets(reports.all_bucket_reports(best_stage.best_stage_trips(spark, stored)))


def zone_co2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 per fleet and pickup zone with each zone's share of its fleet's total."""
    return reports.zone_co2_totals(_enriched(spark, data_dir))


def monthly_co2_per_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total and mean CO2 per trip, mean miles and speed per fleet and month."""
    return reports.monthly_trip_trend(_enriched(spark, data_dir))


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips read as trip files: listed, grouped by footer schema, conformed and concatenated."""
    sources = [(fleet, table_path(data_dir, name)) for name, fleet in TRIP_LAYOUTS]
    return conform_trips(read_trip_folders(spark, sources))


def filter_month(
    spark: SparkSession, data_dir: str, fleet: str = "yellow", year: int = 2020, month: int = 4
) -> DataFrame:
    """Clean trips of one fleet picked up in one calendar month (by default yellow, April 2020)."""
    month_period = Period.month(year, month)
    return cleaning.filter_period(_clean(spark, data_dir), month_period).where(F.col("cab_color") == fleet)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of repeated raw trips per fleet."""
    return quality.check_duplicates(raw_trips(spark, data_dir))


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CO2 totals with each fleet's months numbered in calendar order."""
    return reports.order_series(reports.co2_monthly_totals(_enriched(spark, data_dir)))


def co2_by_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total and mean CO2 per fleet for each pickup and dropoff zone pair."""
    return reports.zone_pair_co2_totals(_enriched(spark, data_dir))


def zone_hour_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CO2 per trip by fleet, pickup zone and hour of day."""
    return reports.zone_hour_co2(_enriched(spark, data_dir))


def vehicle_switch_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 of each fleet had it driven each vehicle type of the lookup, beside its real CO2."""
    clean, lookup = _clean(spark, data_dir), load_emission_factors(spark, data_dir)
    return reports.vehicle_switch_co2(enrichment.enrich_trips(clean, lookup), clean, lookup)


def hourly_emission_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 emitted in every clock hour, each trip's CO2 spread over the time it drove."""
    return hourly_series.hourly_emission_series(_enriched(spark, data_dir))


def co2_share_by_tenth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each fleet's CO2 that each tenth of its trips causes, heaviest trips first."""
    path = f"{run_dir(spark, 'co2-values')}/trips_per_value"
    write_table(co2_shares.trips_per_co2_value(_enriched(spark, data_dir)), path)
    return co2_shares.co2_share_by_tenth(spark.read.parquet(path))


def co2_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the monthly totals count twice through refunds and miss through unknown passenger counts."""
    return report_audit.co2_report_gaps(raw_trips(spark, data_dir), load_emission_factors(spark, data_dir))


def apply_new_month(spark: SparkSession, data_dir: str, month: str = "2024-12") -> DataFrame:
    """Store the tables of all earlier files, then add one month's files; the months of the enriched table.

    Rows and CO2 of each fleet-month before and after the update.
    """
    warehouse = _warehouse(spark, "new-month")
    new = F.col("source_file").isin([f"{fleet.name}_tripdata_{month}.parquet" for fleet in DEFAULT_FLEETS])
    layouts = read_layouts(spark, data_dir)
    stages.load(spark, [(fleet, df.where(~new)) for fleet, df in layouts], read_factor_table(spark, data_dir), warehouse)
    stages.clean(spark, warehouse)
    stages.enrich(spark, warehouse)
    arrived = conform_trips([(fleet, df.where(new)) for fleet, df in layouts])
    months = updates.apply_trip_file(spark, warehouse, arrived, month)
    return months.where("trips_after > 0").drop("trips_removed", "trips_added")


def apply_new_factors(spark: SparkSession, data_dir: str, fleet: str = "green") -> DataFrame:
    """Store the enriched table under a lookup without one fleet's own type, then bring it up to the whole lookup."""
    warehouse = _warehouse(spark, "new-factors")
    lookup = read_factor_table(spark, data_dir)
    own = F.coalesce(F.lower("vehicle_type") == f"{fleet}_taxi", F.lit(False))
    stages.load(spark, read_layouts(spark, data_dir), lookup.where(~own), warehouse)
    stages.clean(spark, warehouse)
    stages.enrich(spark, warehouse)
    return updates.apply_factors(spark, warehouse, parse_factor_table(lookup))
