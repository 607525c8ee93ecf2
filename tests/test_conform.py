"""Conforming trip files whose layouts drift: types, letter case, missing columns."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon.config import GREEN, YELLOW
from cabcarbon.plans.maintenance import incremental_load
from cabcarbon.sources.conform import MissingTimestampColumn, conform_trips

T0 = dt.datetime(2024, 1, 7, 8, 0, 0)
T1 = dt.datetime(2024, 1, 7, 8, 30, 0)


def _write(path, columns: dict) -> str:
    """Write a made-up trip file for a test."""
    pq.write_table(pa.table(columns), path)
    return path


def test_types_case_and_missing_columns(spark, scratch):
    a = _write(
        os.path.join(scratch, "a.parquet"),
        {
            "tpep_pickup_datetime": [T0],
            "tpep_dropoff_datetime": [T1],
            "passenger_count": pa.array([2], pa.int64()),
            "trip_distance": [1.5],
            "PULocationID": pa.array([7], pa.int32()),
            "extra_column": ["ignored"],
        },
    )
    b = _write(
        os.path.join(scratch, "b.parquet"),
        {
            "TPEP_DROPOFF_DATETIME": [T1, T1, T1],
            "tpep_pickup_datetime": [T0, T0, T0],
            "passenger_count": [1.7, 2.5, 0.5],
            "trip_distance": [float("nan"), 2.0, 3.0],
            "payment_type": pa.array([1, 2, 3], pa.int64()),
        },
    )
    raw = conform_trips([(YELLOW, spark.read.parquet(a)), (YELLOW, spark.read.parquet(b))])
    rows = sorted(raw.collect(), key=lambda r: (r.passenger_count, r.trip_distance if r.trip_distance == r.trip_distance else -1))
    assert [r.passenger_count for r in rows] == [0, 2, 2, 2]
    assert raw.schema["passenger_count"].dataType.simpleString() == "int"
    assert {r.pu_location_id for r in rows} == {7, None}
    assert sum(1 for r in rows if r.trip_distance != r.trip_distance) == 1
    assert "extra_column" not in raw.columns


def test_pickup_missing_from_one_file_is_null(spark, scratch):
    a = _write(os.path.join(scratch, "a.parquet"), {"lpep_pickup_datetime": [T0], "lpep_dropoff_datetime": [T1]})
    b = _write(os.path.join(scratch, "b.parquet"), {"lpep_dropoff_datetime": [T1]})
    raw = conform_trips([(GREEN, spark.read.parquet(a)), (GREEN, spark.read.parquet(b))])
    assert sorted(r.pickup_datetime is None for r in raw.collect()) == [False, True]


def test_pickup_missing_from_all_files_fails(spark, scratch):
    b = _write(os.path.join(scratch, "b.parquet"), {"lpep_dropoff_datetime": [T1]})
    with pytest.raises(MissingTimestampColumn, match="lpep_pickup_datetime"):
        conform_trips([(GREEN, spark.read.parquet(b))])


def test_fleet_without_files_has_no_rows(spark, scratch):
    a = _write(os.path.join(scratch, "a.parquet"), {"tpep_pickup_datetime": [T0], "tpep_dropoff_datetime": [T1]})
    raw = conform_trips([(YELLOW, spark.read.parquet(a))])
    assert [r.cab_color for r in raw.collect()] == ["yellow"]


def test_incremental_load_groups_schemas_and_skips_loaded_files(spark, scratch):
    folder = os.path.join(scratch, "yellow")
    os.makedirs(folder)
    _write(
        os.path.join(folder, "yellow_tripdata_2015-01.parquet"),
        {"tpep_pickup_datetime": [T0], "tpep_dropoff_datetime": [T1], "passenger_count": pa.array([1], pa.int64())},
    )
    raw_path, ledger = os.path.join(scratch, "raw"), os.path.join(scratch, "ledger")
    first = incremental_load(spark, [(YELLOW, folder)], raw_path, ledger)
    assert first.count() == 1
    # A new file in another layout: double passengers, repeated rows kept.
    _write(
        os.path.join(folder, "yellow_tripdata_2015-02.parquet"),
        {"tpep_pickup_datetime": [T0, T0], "tpep_dropoff_datetime": [T1, T1], "passenger_count": [1.5, 1.5]},
    )
    second = incremental_load(spark, [(YELLOW, folder)], raw_path, ledger)
    assert sorted(r.passenger_count for r in second.collect()) == [1, 2, 2]
    third = incremental_load(spark, [(YELLOW, folder)], raw_path, ledger)
    assert third.count() == 3
    assert spark.read.parquet(ledger).count() == 2


def test_incremental_load_redoes_a_cut_off_file(spark, scratch):
    folder = os.path.join(scratch, "green")
    os.makedirs(folder)
    _write(os.path.join(folder, "green_tripdata_2016-01.parquet"), {"lpep_pickup_datetime": [T0], "lpep_dropoff_datetime": [T1]})
    raw_path, ledger = os.path.join(scratch, "raw"), os.path.join(scratch, "ledger")
    incremental_load(spark, [(GREEN, folder)], raw_path, ledger)
    # A stop after the rows were written but before the ledger recorded the file:
    # simulated by clearing the ledger, so the next run loads the file again.
    spark.createDataFrame([], "file_path string, cab_color string, columns array<string>").write.mode(
        "overwrite"
    ).parquet(ledger)
    again = incremental_load(spark, [(GREEN, folder)], raw_path, ledger)
    assert again.count() == 1


def test_folders_with_two_layouts_load_by_name(spark, scratch):
    from cabcarbon.sources.trip_files import read_trip_folders

    folder = os.path.join(scratch, "yellow", "2015")
    os.makedirs(folder)
    _write(
        os.path.join(folder, "yellow_tripdata_2015-01.parquet"),
        {"tpep_pickup_datetime": [T0], "tpep_dropoff_datetime": [T1], "passenger_count": pa.array([3], pa.int64())},
    )
    _write(
        os.path.join(folder, "yellow_tripdata_2015-02.parquet"),
        {"TPEP_PICKUP_DATETIME": [T0], "tpep_dropoff_datetime": [T1], "passenger_count": [1.7]},
    )
    empty = os.path.join(scratch, "green")
    os.makedirs(empty)
    layouts = read_trip_folders(spark, [(YELLOW, os.path.join(scratch, "yellow")), (GREEN, empty)])
    assert len(layouts) == 2
    raw = conform_trips(layouts)
    assert sorted((r.cab_color, r.passenger_count) for r in raw.collect()) == [("yellow", 2), ("yellow", 3)]


def test_empty_enriched_table_keeps_its_schema(spark, scratch):
    from cabcarbon.schema import ENRICHED_SCHEMA
    from cabcarbon.sources.writers import write_enriched

    path = os.path.join(scratch, "enriched")
    write_enriched(spark.createDataFrame([], ENRICHED_SCHEMA), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 0
    assert set(ENRICHED_SCHEMA.fieldNames()) <= set(stored.columns)


def test_incremental_guard_remembers_earlier_files(spark, scratch):
    folder = os.path.join(scratch, "yellow")
    os.makedirs(folder)
    _write(
        os.path.join(folder, "yellow_tripdata_2016-01.parquet"),
        {"tpep_pickup_datetime": [T0], "tpep_dropoff_datetime": [T1]},
    )
    raw_path, ledger = os.path.join(scratch, "raw"), os.path.join(scratch, "ledger")
    incremental_load(spark, [(YELLOW, folder)], raw_path, ledger)
    # A later file lacks the pickup column, as one monthly file does: its pickups are NULL.
    _write(os.path.join(folder, "yellow_tripdata_2016-02.parquet"), {"tpep_dropoff_datetime": [T1, T1]})
    raw = incremental_load(spark, [(YELLOW, folder)], raw_path, ledger)
    assert sorted(r.pickup_datetime is None for r in raw.collect()) == [False, True, True]
    # A fleet whose files never had the column fails, naming it.
    other = os.path.join(scratch, "green")
    os.makedirs(other)
    _write(os.path.join(other, "green_tripdata_2016-01.parquet"), {"lpep_dropoff_datetime": [T1]})
    with pytest.raises(MissingTimestampColumn, match="lpep_pickup_datetime"):
        incremental_load(spark, [(GREEN, other)], os.path.join(scratch, "raw2"), os.path.join(scratch, "ledger2"))
