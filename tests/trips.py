"""Small trip tables built by the tests (the rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.schema import RAW_COLUMNS

# pickup, dropoff, passengers, miles, pickup zone, payment type; dropoff zone is 2 and total 30.0 throughout.
EDGE_TRIPS = [
    ("2015-01-25 01:39:43", "2015-01-25 02:04:48", 2, 100.0, 1, 1),
    ("2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, 1, 1),
    ("2024-01-07 08:00:00", "2024-01-07 08:30:00", 1, 10.0, 1, 2),
    ("2024-01-08 09:00:00", "2024-01-08 09:30:00", 0, 10.0, 1, 1),
    ("2024-01-08 10:00:00", "2024-01-08 10:30:00", None, 10.0, 1, 1),
    ("2024-01-08 11:00:00", "2024-01-08 11:30:00", -1, 10.0, 1, 1),
    ("2024-01-08 12:00:00", "2024-01-08 12:30:00", 1, 0.0, 1, 1),
    ("2024-01-08 13:00:00", "2024-01-08 13:30:00", 1, -1.0, 1, 1),
    ("2024-01-08 14:00:00", "2024-01-08 14:30:00", 1, 100.01, 1, 1),
    ("2024-01-08 15:00:00", "2024-01-08 15:30:00", 1, float("nan"), 1, 1),
    ("2024-01-31 23:00:00", "2024-02-01 23:00:00", 1, 24.0, 1, 1),
    ("2024-02-02 00:00:00", "2024-02-03 00:00:01", 1, 24.0, 1, 1),
    ("2024-02-03 00:00:00", "2024-02-03 00:00:00", 1, 5.0, 1, 1),
    ("2024-02-03 01:00:00", "2024-02-03 00:59:00", 1, 5.0, 1, 1),
    ("2024-02-03 02:00:00", None, 1, 5.0, 1, 1),
    ("2014-12-31 23:59:59", "2015-01-01 00:29:59", 1, 5.0, 1, 1),
    ("2025-01-01 00:00:00", "2025-01-01 00:30:00", 1, 5.0, 1, 1),
    ("2021-01-01 12:00:00", "2021-01-01 12:30:00", 1, 5.0, 1, 1),
    ("2024-12-30 12:00:00", "2024-12-30 12:30:00", 1, 5.0, None, 1),
    ("2024-12-30 12:00:00", "2024-12-30 12:30:00", 1, 5.0, None, 1),
    ("2024-03-01 00:00:00.900", "2024-03-02 00:00:01.100", 1, 5.0, 1, 1),
    ("2024-03-10 01:30:00", "2024-03-10 02:30:00", 1, 5.0, 1, 1),
]


def raw_frame(spark: SparkSession, rows, fleet: str = "yellow") -> DataFrame:
    """Raw trips from (pickup, dropoff, passengers, miles, zone, payment) tuples."""
    df = spark.createDataFrame(
        rows, "p string, d string, passenger_count int, trip_distance double, pu_location_id int, payment_type int"
    )
    return df.select(
        F.lit(fleet).alias("cab_color"),
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("dropoff_datetime"),
        "passenger_count",
        "trip_distance",
        "pu_location_id",
        F.lit(2).alias("do_location_id"),
        "payment_type",
        F.lit(30.0).alias("total_amount"),
    ).select(*RAW_COLUMNS)


def factor_frame(spark: SparkSession, rows) -> DataFrame:
    """A lookup table as stored: text columns (vehicle type, grams per mile)."""
    return spark.createDataFrame(rows, "vehicle_type string, co2_grams_per_mile string")
