"""Folders that hold trip files of several layouts: batch load, stream with stops, and the verified load.

The trips are made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon.config import GREEN, YELLOW
from cabcarbon.plans.stages import Warehouse
from cabcarbon.plans.verified_load import verified_load
from cabcarbon.sources.conform import conform_trips
from cabcarbon.sources.trip_files import group_by_schema, read_trip_folders
from cabcarbon.streaming import mixed_files
from cabcarbon.streaming.mixed_files import follow_trip_folder, read_followed

T = dt.datetime(2019, 3, 1, 8)
TIMES = {"tpep_pickup_datetime": [T, T + dt.timedelta(hours=1)], "tpep_dropoff_datetime": [T + dt.timedelta(minutes=9), None]}
LAYOUTS = {
    "new": TIMES | {"passenger_count": [1, 2], "PULocationID": pa.array([4, 5], pa.int32()), "trip_distance": [1.5, 2.5]},
    "early": TIMES | {"passenger_count": [1.5, 2.5], "pulocationid": [4, None], "trip_distance": [1.5, 2.5]},
    "no zones": TIMES | {"passenger_count": [0, 2], "trip_distance": [1.5, float("nan")], "extra": ["a", "b"]},
    "no pickup": {"tpep_dropoff_datetime": [T, T], "passenger_count": [1, None], "trip_distance": [3.0, 4.0]},
}


def _write(folder, name, layout):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    pq.write_table(pa.table(LAYOUTS[layout]), os.path.join(folder, name))


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_one_job_groups_all_files(spark, scratch):
    for number in range(12):
        _write(scratch, f"part {number % 3}/file=%{number}.parquet", list(LAYOUTS)[number % 4])
    tracker = spark.sparkContext.statusTracker()
    paths = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(scratch).select("path").collect()]
    spark.sparkContext.setJobGroup("footers", "footers")
    groups = group_by_schema(spark, paths)
    jobs = len(tracker.getJobIdsForGroup("footers"))
    spark.sparkContext.setJobGroup("other", "other")
    assert sorted(map(len, groups.values())) == [3, 3, 3, 3] and jobs <= 3
    assert sorted(p for group in groups.values() for p in group) == sorted(paths)


@pytest.mark.parametrize("order", [["new", "early", "no zones", "no pickup"], ["no pickup", "no zones", "early", "new"]])
def test_followed_folder_equals_a_batch_load(spark, scratch, monkeypatch, order):
    """Files arrive one by one, the follower is cut off once after it stored rows, and starts again."""
    folder, raw, checkpoint = (os.path.join(scratch, name) for name in ("in", "raw", "checkpoint"))
    store = mixed_files.store_trip_files

    def cut_off(*args):
        store(*args)
        raise RuntimeError("made-up stop")

    for number, layout in enumerate(order):
        _write(folder, f"{layout}/yellow_{number}.parquet", layout)
        _write(folder, f"yellow_again_{number}.parquet", layout)
        if number == 1:
            monkeypatch.setattr(mixed_files, "store_trip_files", cut_off)
            with pytest.raises(Exception, match="made-up stop"):
                follow_trip_folder(spark, YELLOW, folder, raw, checkpoint, max_files_per_trigger=1).awaitTermination()
            monkeypatch.setattr(mixed_files, "store_trip_files", store)
        follow_trip_folder(spark, YELLOW, folder, raw, checkpoint, max_files_per_trigger=1).awaitTermination()
    batch = conform_trips(read_trip_folders(spark, [(YELLOW, folder)]))
    assert len(_rows(batch)) == 16 and _rows(read_followed(spark, raw)) == _rows(batch)


def test_verified_load_logs_what_was_written(spark, scratch):
    folder = os.path.join(scratch, "yellow")
    for layout in LAYOUTS:
        _write(folder, f"{layout}.parquet", layout)
    factors = os.path.join(scratch, "factors.csv")
    with open(factors, "w") as file:
        file.write('vehicle_type,fuel_type,co2_grams_per_mile\nyellow_taxi,"gas, ""plus""\nmore", 380 \nother ,,\n')
    warehouse = Warehouse(os.path.join(scratch, "wh"))
    log = verified_load(spark, [(YELLOW, folder), (GREEN, os.path.join(scratch, "none"))], factors, warehouse)
    found = {(r.stage, r.cab_color, r.measure): r.value for r in log.collect()}
    assert len(found) == 2 * (3 + 6 + 4)
    assert found["load", "yellow", "rows_written"] == 8 and found["load", "green", "lookup_rows"] == 2
    # Clean are the first trips of the two layouts with zones: the others lack a time or passengers.
    assert found["clean", "yellow", "rows_written"] == warehouse.read_clean(spark).count() == 2
    assert found["enrich", "yellow", "rows_written"] == 2 and found["enrich", "yellow", "months"] == 1
    assert all(value == 0 for (stage, fleet, measure), value in found.items() if fleet == "green" and measure != "lookup_rows")
    assert spark.read.parquet(warehouse.findings("run_log")).count() == len(found)
