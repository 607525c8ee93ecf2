"""Run the pipeline from the command line, e.g. with ``spark-submit``.

    python -m cabcarbon all --tables /data/trips --warehouse /shared/wh
    python -m cabcarbon load --yellow /raw/yellow --green /raw/green \\
        --factors /raw/vehicle_emissions.csv --warehouse /shared/wh
    python -m cabcarbon clean --warehouse /shared/wh
    python -m cabcarbon enrich --warehouse /shared/wh [--policy pattern]
    python -m cabcarbon report --warehouse /shared/wh
    python -m cabcarbon rebuild-month --warehouse /shared/wh --fleet yellow --year 2020 --month 4
    python -m cabcarbon update --yellow /raw/yellow/2024-12.parquet --delivery 2024-12 --warehouse /shared/wh
    python -m cabcarbon stream --yellow /incoming/yellow --green /incoming/green \
        --factors /raw/vehicle_emissions.csv --warehouse /shared/wh [--once]

``--tables`` names a data folder holding the trip layouts and the lookup as
Parquet tables; ``--yellow``/``--green``/``--factors`` name folders of monthly
trip files and a lookup CSV instead.  ``update`` adds a delivery of trip files to
the stored tables and rewrites only the months that change; a delivery of the
same name replaces the earlier one.  ``stream`` keeps enriching trip files of
any layout as they arrive in the fleet folders into the warehouse's
``enriched_trips_stream`` table, until stopped or, with ``--once``, until the
files present are done; its checkpoint lets it resume where it stopped.  The session comes from the environment
(``spark-submit`` settings); see :func:`cabcarbon.plans.tuning.cluster_settings`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cabcarbon.config import DEFAULT_FLEETS, GREEN, YELLOW
from cabcarbon.plans import maintenance, stages, updates
from cabcarbon.sources.conform import conform_trips
from cabcarbon.sources.factors import read_emission_factor_csv, read_factor_text
from cabcarbon.sources.tables import read_factor_table, read_layouts
from cabcarbon.sources.trip_files import read_trip_folders
from cabcarbon.streaming.mixed_files import follow_trip_folder, followed_stream
from cabcarbon.streaming.trips import enriched_trip_stream, write_enriched_table


def _load(spark: SparkSession, args: argparse.Namespace, warehouse: stages.Warehouse) -> None:
    if args.tables:
        layouts, factor_table = read_layouts(spark, args.tables), read_factor_table(spark, args.tables)
    else:
        sources = [(f, p) for f, p in ((YELLOW, args.yellow), (GREEN, args.green)) if p]
        layouts = read_trip_folders(spark, sources)
        factor_table = read_factor_text(spark, args.factors)
    result = stages.load(spark, layouts, factor_table, warehouse)
    result.profile.show(truncate=False)


def _clean(spark: SparkSession, warehouse: stages.Warehouse) -> None:
    result = stages.clean(spark, warehouse)
    result.counts.show()
    result.checks.show(truncate=False)


def _enrich(spark: SparkSession, args: argparse.Namespace, warehouse: stages.Warehouse) -> None:
    if args.policy == "pattern":
        stages.enrich_pattern(spark, warehouse).not_null.show()
    else:
        print(stages.enrich(spark, warehouse).written_rows)


def _report(spark: SparkSession, warehouse: stages.Warehouse) -> None:
    stages.report(spark, warehouse.enriched_table(spark), warehouse.reports).show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace, warehouse: stages.Warehouse) -> None:
    """Follow folders of trip files in any layouts, and enrich what they hold from the raw table they fill."""
    raw, checkpoints = f"{warehouse.root}/raw_trips_stream", f"{warehouse.root}/_checkpoints"
    followed = [
        follow_trip_folder(
            spark, fleet, folder, raw, f"{checkpoints}/{fleet.name}_files",
            max_files_per_trigger=args.files_per_batch, available_now=args.once,
        )
        for fleet, folder in ((YELLOW, args.yellow), (GREEN, args.green))
        if folder
    ]
    if args.once:
        for query in followed:
            query.awaitTermination()
    lookup = read_emission_factor_csv(spark, args.factors)
    enriched = enriched_trip_stream(followed_stream(spark, raw), lookup)
    query = write_enriched_table(
        enriched,
        f"{warehouse.root}/enriched_trips_stream",
        f"{checkpoints}/enriched_trips_stream",
        available_now=args.once,
    )
    query.awaitTermination()


def _update(spark: SparkSession, args: argparse.Namespace, warehouse: stages.Warehouse) -> None:
    sources = [(f, p) for f, p in ((YELLOW, args.yellow), (GREEN, args.green)) if p]
    trips = conform_trips(read_trip_folders(spark, sources))
    changed = updates.apply_trip_file(spark, warehouse, trips, args.delivery)
    changed.where("trips_removed + trips_added > 0").orderBy("cab_color", "month_start").show(1000, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabcarbon", description="Taxi trip CO2 pipeline on Spark")
    parser.add_argument("step", choices=["all", "load", "clean", "enrich", "report", "rebuild-month", "update", "stream"])
    parser.add_argument("--warehouse", required=True, help="root folder of the stored stage tables")
    parser.add_argument("--tables", help="data folder with the trip layouts and the lookup as Parquet tables")
    parser.add_argument("--yellow", help="folder of yellow monthly trip files")
    parser.add_argument("--green", help="folder of green monthly trip files")
    parser.add_argument("--factors", help="emission-factor lookup CSV (with --yellow/--green)")
    parser.add_argument("--policy", choices=["exact", "pattern"], default="exact")
    parser.add_argument("--fleet", choices=[f.name for f in DEFAULT_FLEETS])
    parser.add_argument("--year", type=int)
    parser.add_argument("--month", type=int)
    parser.add_argument("--once", action="store_true", help="stream: stop when the files present are done")
    parser.add_argument("--files-per-batch", type=int, default=4, help="stream: trip files per micro-batch")
    parser.add_argument("--delivery", help="update: name of the delivery, e.g. 2024-12; the same name replaces it")
    args = parser.parse_args(argv)
    if args.step in ("all", "load") and not (args.tables or (args.factors and (args.yellow or args.green))):
        parser.error("loading needs --tables, or --factors with --yellow and/or --green")
    if args.step == "rebuild-month" and not (args.fleet and args.year and args.month):
        parser.error("rebuild-month needs --fleet, --year and --month")
    if args.step == "update" and not (args.delivery and (args.yellow or args.green)):
        parser.error("update needs --delivery, and --yellow and/or --green")
    if args.step == "stream" and not (args.factors and (args.yellow or args.green)):
        parser.error("stream needs --factors with --yellow and/or --green")

    spark = SparkSession.builder.appName(f"cabcarbon-{args.step}").getOrCreate()
    warehouse = stages.Warehouse(args.warehouse.rstrip("/"))
    if args.step in ("all", "load"):
        _load(spark, args, warehouse)
    if args.step in ("all", "clean"):
        _clean(spark, warehouse)
    if args.step in ("all", "enrich"):
        _enrich(spark, args, warehouse)
    if args.step in ("all", "report"):
        _report(spark, warehouse)
    if args.step == "update":
        _update(spark, args, warehouse)
    if args.step == "stream":
        _stream(spark, args, warehouse)
    if args.step == "rebuild-month":
        fleet = {f.name: f for f in DEFAULT_FLEETS}[args.fleet]
        rows = maintenance.rebuild_enriched_month(
            warehouse.read_clean(spark), warehouse.read_factors(spark), warehouse.enriched, fleet, args.year, args.month
        )
        print(f"{args.fleet} {args.year}-{args.month:02d}: {rows.count()} enriched rows stored")
    return 0


if __name__ == "__main__":
    sys.exit(main())
