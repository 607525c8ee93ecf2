"""Storing jobs: full refresh, month rebuild, resumed enrichment and report files."""

import csv
import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from cabcarbon.config import Period, YELLOW
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrichment import enrich_trips
from cabcarbon.plans import maintenance, stages
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.sources.writers import read_enriched, write_enriched, write_single_csv
from tests.trips import EDGE_TRIPS, factor_frame, raw_frame


def _inputs(spark):
    clean = clean_trips(raw_frame(spark, EDGE_TRIPS))
    lookup = load_emission_factors(factor_frame(spark, [("yellow_taxi", "380")]))
    return clean, lookup


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebuild_month_touches_only_that_month(spark, scratch):
    clean, lookup = _inputs(spark)
    path = os.path.join(scratch, "enriched")
    write_enriched(enrich_trips(clean, lookup), path)
    before = read_enriched(spark, path)
    others_before = _rows(before.where(F.col("month_start") != F.lit("2024-01-01").cast("date")))
    # January 2024 now has no clean trips: its stored rows must go.
    emptier = clean.where(F.month("pickup_datetime") != 1)
    out = maintenance.rebuild_enriched_month(emptier, lookup, path, YELLOW, 2024, 1)
    assert out.count() == 0
    after = read_enriched(spark, path)
    assert _rows(after.where(F.col("month_start") != F.lit("2024-01-01").cast("date"))) == others_before
    again = maintenance.rebuild_enriched_month(clean, lookup, path, YELLOW, 2024, 1)
    assert again.count() == 3
    assert _rows(read_enriched(spark, path).drop("month_start")) == _rows(enrich_trips(clean, lookup))


def test_resumed_enrichment_equals_one_run(spark, scratch):
    clean, lookup = _inputs(spark)
    path, ledger = os.path.join(scratch, "enriched"), os.path.join(scratch, "ledger")
    maintenance.resumable_enrich(clean, lookup, path, ledger, period=Period(dt.date(2015, 1, 1), dt.date(2024, 1, 1)))
    # A stop left a half-written month of a later year: junk rows in its folder.
    junk = enrich_trips(clean, lookup).where(F.year("pickup_datetime") == 2024).limit(1)
    junk.drop("cab_color").write.mode("append").parquet(os.path.join(path, "cab_color=yellow", "month_start=2024-02-01"))
    final = maintenance.resumable_enrich(clean, lookup, path, ledger)
    assert _rows(final) == _rows(enrich_trips(clean, lookup))
    assert _rows(maintenance.resumable_enrich(clean, lookup, path, ledger)) == _rows(final)


def test_report_files(spark, scratch):
    clean, lookup = _inputs(spark)
    enriched = enrich_trips(clean, lookup)
    folder = os.path.join(scratch, "reports")
    written = {r.report_file: r.data_rows for r in stages.report(spark, enriched, folder).collect()}
    assert set(written) == set(stages.REPORT_FILES)
    with open(os.path.join(folder, "buckets_hour_of_day.csv")) as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["taxi_type", "bucket", "avg_co2", "trips"]
    means = [float(r[2]) for r in rows[1:]]
    assert means == sorted(means, reverse=True)
    assert len(rows) - 1 == written["buckets_hour_of_day.csv"]
    with open(os.path.join(folder, "largest_co2_trip.csv")) as f:
        top = list(csv.reader(f))
    assert top[1][:3] == ["YELLOW", "2015-01-25 01:39:43", "2015-01-25 02:04:48"]
    # A rerun replaces every file whole.
    stages.report(spark, enriched, folder)
    # (The local file system keeps hidden checksum files beside each file.)
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == sorted(stages.REPORT_FILES)


def test_report_rows_are_made_by_many_tasks(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    rows = spark.range(0, 80, numPartitions=8).select("id", task("id").alias("task"))
    assert write_single_csv(rows, scratch, "rows.csv", [F.col("id")], ["id", "task"]) == 80
    with open(os.path.join(scratch, "rows.csv")) as f:
        written = list(csv.reader(f))[1:]
    assert [int(r[0]) for r in written] == list(range(80))
    assert len({r[1] for r in written}) == 8


def test_month_filter_prunes_partitions(spark, scratch):
    clean, lookup = _inputs(spark)
    path = os.path.join(scratch, "enriched")
    write_enriched(enrich_trips(clean, lookup), path)
    one = read_enriched(spark, path).where(
        (F.col("cab_color") == "yellow") & (F.col("month_start") == F.lit("2024-02-01").cast("date"))
    )
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cab_color" in plan or "PartitionFilters: [isnotnull(month_start" in plan
    assert one.count() == 2


def test_stage_jobs_count_their_rows(spark, scratch):
    from cabcarbon.schema import RAW_COLUMNS

    warehouse = stages.Warehouse(os.path.join(scratch, "wh"))
    raw = raw_frame(spark, EDGE_TRIPS).select(*RAW_COLUMNS)
    raw.write.parquet(warehouse.raw)
    factor_frame(spark, [("yellow_taxi", "380")]).select(
        "vehicle_type", F.col("co2_grams_per_mile").cast("double")
    ).write.parquet(warehouse.factors)
    cleaned = stages.clean(spark, warehouse)
    assert {r.cab_color: (r.raw_rows, r.clean_rows) for r in cleaned.counts.collect()} == {
        "yellow": (22, 11),
        "green": (0, 0),
    }
    assert all(r.passed for r in cleaned.checks.collect())
    enriched = stages.enrich(spark, warehouse)
    assert enriched.written_rows == {"yellow": 9, "green": 0}
    assert enriched.enriched.count() == 9
    # A rerun replaces the tables instead of adding rows.
    stages.clean(spark, warehouse)
    assert stages.enrich(spark, warehouse).enriched.count() == 9


def test_clean_table_prunes_months(spark, scratch):
    from cabcarbon.config import Period
    from cabcarbon.operators.cleaning import filter_period
    from cabcarbon.sources.writers import read_clean, write_clean

    clean, _ = _inputs(spark)
    path = os.path.join(scratch, "clean")
    write_clean(clean, path)
    stored = read_clean(spark, path)
    assert _rows(stored.drop("month_start")) == _rows(clean)
    january = filter_period(stored, Period.month(2024, 1))
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert january.count() == 3


def test_csv_timestamps_show_fractions_only_when_present(spark, scratch):
    from cabcarbon.sources.writers import write_single_csv

    # Made-up report rows: one whole-second time and one with a fraction.
    df = spark.createDataFrame([("a", "2015-01-25 01:39:43"), ("b", "2024-03-01 00:00:00.9")], "k string, t string")
    df = df.select("k", F.col("t").cast("timestamp_ntz").alias("t"))
    folder = os.path.join(scratch, "out")
    assert write_single_csv(df, folder, "times.csv", [F.col("k")], ["k", "t"]) == 2
    with open(os.path.join(folder, "times.csv")) as f:
        assert list(csv.reader(f)) == [["k", "t"], ["a", "2015-01-25 01:39:43"], ["b", "2024-03-01 00:00:00.900000"]]
    assert write_single_csv(df.where("k = 'none'"), folder, "empty.csv", [F.col("k")], ["k", "t"]) == 0
    assert not os.path.exists(os.path.join(folder, "empty.csv"))
