"""Streams over tables stored as folders, strict factors, wall-clock report times, stored findings."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabcarbon.plans import on_tables, stages
from cabcarbon.sources.factors import load_emission_factors
from cabcarbon.sources.tables import TRIP_LAYOUTS, read_factor_table, read_layouts, table_path
from cabcarbon.sources.writers import write_single_csv
from cabcarbon.streaming import jobs
from cabcarbon.streaming.trips import trip_stream, write_trip_table
from tests.trips import factor_frame


@pytest.fixture(scope="module")
def part_files(spark, data_root, tmp_path_factory):
    """The small tables, each stored as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    small = os.path.join(data_root, "sf0.001")
    for name in [name for name, _ in TRIP_LAYOUTS] + ["emission_factors"]:
        spark.read.parquet(table_path(small, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "stream,batch",
    [(jobs.stream_dedup_trips, on_tables.dedup_trips), (jobs.stream_co2_by_hour, on_tables.co2_by_hour)],
)
def test_streams_read_every_part_file(spark, part_files, stream, batch):
    got, expected = stream(spark, part_files), batch(spark, part_files)
    assert expected.count() > 0
    assert got.exceptAll(expected.select(got.columns)).count() == 0
    assert got.count() == expected.count()


def test_small_files_share_a_micro_batch(spark, part_files, scratch):
    sources = jobs.folder_sources(spark, part_files)
    for limit, batches in ((jobs.BATCH_BYTES, 1), (1, 3)):
        raw = trip_stream(spark, sources, max_bytes_per_trigger=limit)
        checkpoint = os.path.join(scratch, f"checkpoint-{limit}")
        write_trip_table(raw, os.path.join(scratch, f"trips-{limit}"), checkpoint).awaitTermination()
        assert len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()]) == batches


def test_streaming_jobs_limit_bytes_not_files(spark, part_files, monkeypatch):
    taken = []
    monkeypatch.setattr(jobs.st, "trip_stream", lambda *_, **limits: taken.append(limits) or trip_stream(*_, **limits))
    jobs.stream_trip_ingest(spark, part_files)
    assert taken == [{"max_bytes_per_trigger": jobs.BATCH_BYTES}]


@pytest.mark.parametrize("text", ["380d", "0x1p3", "NaN", "3 80"])
def test_other_text_than_numbers_fails(spark, text):
    with pytest.raises(PySparkException):
        load_emission_factors(factor_frame(spark, [("yellow_taxi", text)])).collect()


def test_white_space_around_factors(spark):
    rows = load_emission_factors(factor_frame(spark, [("a", "\t"), ("b", " 402.5\n"), ("c", ".5e1")])).collect()
    assert [r.co2_grams_per_mile for r in rows] == [None, 402.5, 5.0]


def test_report_times_keep_the_wall_clock(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' as at, 1 as n")
        assert write_single_csv(rows, scratch, "r.csv", [F.col("n")], ["at", "n"]) == 1
        assert open(os.path.join(scratch, "r.csv")).read().splitlines() == ["at,n", "2024-03-10 02:30:00,1"]
        assert write_single_csv(rows.where("n = 2"), scratch, "r.csv", [F.col("n")], ["at", "n"]) == 0
        assert open(os.path.join(scratch, "r.csv")).read().splitlines() == ["at,n"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stages_store_what_they_find(spark, data_root, scratch):
    small, warehouse = os.path.join(data_root, "sf0.001"), stages.Warehouse(scratch)
    stages.load(spark, read_layouts(spark, small), read_factor_table(spark, small), warehouse)
    stages.clean(spark, warehouse)
    stages.enrich(spark, warehouse)
    stages.enrich_pattern(spark, warehouse)
    for name in ("raw_profile", "trip_checks", "monthly_row_counts", "not_null"):
        assert spark.read.parquet(warehouse.findings(name)).count() > 0, name
