"""The streaming jobs run over a data folder until every file present is processed.

Each job streams the folder's trip layouts (one file source per layout, whose
files arrive in micro-batches of up to ``BATCH_BYTES``), keeps its checkpoint
and output in a new run folder under the session's shared checkpoint folder,
runs with an ``availableNow`` trigger, and returns the stored result once the
stream is drained.  A long-running stream built from
:mod:`cabcarbon.streaming.trips` (as ``python -m cabcarbon stream`` does)
keeps one checkpoint and resumes from it: files already processed are not
read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULT_FLEETS, FleetSpec
from cabcarbon.operators.cleaning import valid_trip
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.plans.workspace import run_dir
from cabcarbon.schema import CLEAN_SCHEMA
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.sources.tables import TRIP_LAYOUTS, read_factor_table, table_path
from cabcarbon.sources.writers import is_folder, path_exists, read_enriched
from cabcarbon.streaming import trips as st


#: Trip files of one layout that a micro-batch takes, in bytes: enough for all tasks, and a bound on what they hold.
BATCH_BYTES = 256 << 20


def folder_sources(spark: SparkSession, data_dir: str) -> list[st.TripFileSource]:
    """One stream source per trip layout of a data folder, stored as one file or as a folder of part files."""
    sources = []
    for name, fleet in TRIP_LAYOUTS:
        path = table_path(data_dir, name)
        schema = spark.read.parquet(path).schema
        if is_folder(spark, path):
            sources.append(st.TripFileSource(fleet, path, schema))
        else:
            sources.append(st.TripFileSource(fleet, data_dir, schema, f"{name}.parquet"))
    return sources


def _raw(spark: SparkSession, data_dir: str, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    return st.trip_stream(spark, folder_sources(spark, data_dir), fleets, max_bytes_per_trigger=BATCH_BYTES)


def _factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_emission_factors(read_factor_table(spark, data_dir))


def _clean_trips(spark: SparkSession, data_dir: str, root: str) -> str:
    """Stream the folder's distinct valid trips into a table under ``root``; the table's path once drained."""
    valid = _raw(spark, data_dir).where(valid_trip())
    st.write_distinct_trips(st.canonical_trips(valid), f"{root}/clean", f"{root}/_cp_clean").awaitTermination()
    return f"{root}/clean"


def _enriched(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The enriched clean trips as a stream that follows the clean trip table."""
    clean = spark.readStream.schema(CLEAN_SCHEMA).parquet(_clean_trips(spark, data_dir, root))
    return enrich_trips(clean, _factors(spark, data_dir))


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip files into the clean trip table; the stored table once drained."""
    root = run_dir(spark, "stream-ingest")
    return spark.read.schema(CLEAN_SCHEMA).parquet(_clean_trips(spark, data_dir, root))


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream distinct trips: each emitted once, whichever batch holds its first copy."""
    root = run_dir(spark, "stream-dedup")
    st.write_distinct_trips(st.canonical_trips(_raw(spark, data_dir)), f"{root}/distinct", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/distinct")


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips through cleaning and exact-factor enrichment into the partitioned enriched table."""
    root = run_dir(spark, "stream-enrich")
    enriched = _enriched(spark, data_dir, root)
    st.write_enriched_table(enriched, f"{root}/enriched", f"{root}/_checkpoint").awaitTermination()
    return read_enriched(spark, f"{root}/enriched").drop("month_start")


def stream_monthly_co2_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CO2 totals per fleet kept current as trip files arrive."""
    root = run_dir(spark, "stream-monthly")
    enriched = _enriched(spark, data_dir, root)
    st.write_complete_report(st.monthly_co2_stream(enriched), f"{root}/report", f"{root}/_checkpoint").awaitTermination()
    return st.monthly_co2_result(spark.read.parquet(f"{root}/report"))


def stream_co2_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour-of-day CO2 report per fleet kept current as trip files arrive."""
    root = run_dir(spark, "stream-hourly")
    enriched = _enriched(spark, data_dir, root)
    st.write_complete_report(st.hourly_co2_stream(enriched), f"{root}/report", f"{root}/_checkpoint").awaitTermination()
    return st.hourly_co2_result(spark.read.parquet(f"{root}/report"))


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw trip checks per fleet kept current as trip files arrive.

    Two queries over the same files: one keeps the four row-rule counts per
    fleet, the other keeps copies per distinct trip and records each trip as
    soon as it has a second copy.
    """
    root = run_dir(spark, "stream-checks")
    rows = st.write_complete_report(st.row_check_stream(_raw(spark, data_dir)), f"{root}/row_checks", f"{root}/_cp_rows")
    copies = st.write_repeated_trips(st.trip_copy_stream(_raw(spark, data_dir)), f"{root}/repeated", f"{root}/_cp_copies")
    rows.awaitTermination()
    copies.awaitTermination()
    row_checks = spark.read.parquet(f"{root}/row_checks")
    repeated = (
        spark.read.parquet(f"{root}/repeated")
        if path_exists(spark, f"{root}/repeated")
        else spark.createDataFrame([], CLEAN_SCHEMA)
    )
    return st.check_result(spark, row_checks, repeated)
