"""Misfiled rows and per-file profiles on made-up rows tagged with their source file."""

import datetime as dt

from pyspark.sql import functions as F

from cabcarbon.operators.quality import misfiled_trips, source_file_profile


def _rows(spark, rows):
    # Made-up rows: (fleet, source file, pickup, pickup zone).
    df = spark.createDataFrame(rows, "cab_color string, source_file string, p string, pu_location_id int")
    return df.select(
        "cab_color",
        "source_file",
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("p").cast("timestamp_ntz").alias("dropoff_datetime"),
        "pu_location_id",
    )


def test_misfiled_rows(spark):
    df = _rows(
        spark,
        [
            ("yellow", "yellow_tripdata_2015-01.parquet", "2014-12-20 10:00:00", 1),
            ("yellow", "yellow_tripdata_2015-01.parquet", "2014-12-21 10:00:00", 1),
            ("yellow", "yellow_tripdata_2015-01.parquet", "2015-01-05 10:00:00", 1),
            ("yellow", "yellow_tripdata_2024-12.parquet", "2025-01-02 10:00:00", None),
            ("yellow", "yellow_tripdata_2016-02.parquet", None, None),
            ("yellow", "green_tripdata_2016-02.parquet", "2016-05-01 10:00:00", 1),
            ("green", "notes.txt", "2016-05-01 10:00:00", 1),
        ],
    )
    got = sorted(tuple(r) for r in misfiled_trips(df).collect())
    assert got == [
        ("yellow", "yellow_tripdata_2015-01.parquet", dt.date(2015, 1, 1), dt.date(2014, 12, 1), 2, 1),
        ("yellow", "yellow_tripdata_2024-12.parquet", dt.date(2024, 12, 1), dt.date(2025, 1, 1), 1, -1),
    ]
    profile = {r.source_file: r for r in source_file_profile(df).collect()}
    feb = profile["yellow_tripdata_2016-02.parquet"]
    assert (feb.trip_rows, feb.null_pickups, feb.null_zones, feb.first_pickup) == (1, 1, 1, None)
    assert profile["yellow_tripdata_2015-01.parquet"].trip_rows == 3
