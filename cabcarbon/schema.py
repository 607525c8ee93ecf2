"""Column names and types of every stage and report.

One table holds all fleets; ``cab_color`` (lower case) identifies the fleet in
stored tables and ``taxi_type`` (upper case) in reports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The seven trip columns that identify a trip (a trip has no id of its own).
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "total_amount",
)
# Key of a trip across fleets.
FLEET_TRIP_KEY = ("cab_color",) + TRIP_KEY

_TRIP_TYPES = {
    "cab_color": StringType(),
    "pickup_datetime": TimestampNTZType(),
    "dropoff_datetime": TimestampNTZType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
    "pu_location_id": IntegerType(),
    "do_location_id": IntegerType(),
    "payment_type": IntegerType(),
    "total_amount": DoubleType(),
}

RAW_COLUMNS = (
    "cab_color",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "total_amount",
)
CLEAN_COLUMNS = FLEET_TRIP_KEY
FEATURE_COLUMNS = ("hour_of_day", "day_of_week", "week_of_year", "month_of_year")
ENRICHED_COLUMNS = CLEAN_COLUMNS + ("trip_co2_kgs", "avg_mph") + FEATURE_COLUMNS


def _struct(names, extra=None) -> StructType:
    types = dict(_TRIP_TYPES, **(extra or {}))
    return StructType([StructField(n, types[n], True) for n in names])


RAW_SCHEMA = _struct(RAW_COLUMNS)
CLEAN_SCHEMA = _struct(CLEAN_COLUMNS)
ENRICHED_SCHEMA = _struct(
    ENRICHED_COLUMNS,
    {
        "trip_co2_kgs": DoubleType(),
        "avg_mph": DoubleType(),
        "hour_of_day": IntegerType(),
        "day_of_week": IntegerType(),
        "week_of_year": IntegerType(),
        "month_of_year": IntegerType(),
    },
)

FACTOR_SCHEMA = StructType(
    [StructField("vehicle_type", StringType(), True), StructField("co2_grams_per_mile", DoubleType(), True)]
)

BUCKET_SCHEMA = StructType(
    [
        StructField("taxi_type", StringType(), True),
        StructField("bucket", IntegerType(), True),
        StructField("avg_co2", DoubleType(), True),
        StructField("trips", LongType(), True),
    ]
)
LARGEST_TRIP_SCHEMA = StructType(
    [
        StructField("taxi_type", StringType(), True),
        StructField("pickup_ts", TimestampNTZType(), True),
        StructField("dropoff_ts", TimestampNTZType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("passenger_count", IntegerType(), True),
        StructField("trip_co2_kgs", DoubleType(), True),
        StructField("avg_mph", DoubleType(), True),
    ]
)
MONTHLY_SCHEMA = StructType(
    [
        StructField("taxi_type", StringType(), True),
        StructField("month_start", DateType(), True),
        StructField("total_co2_kg", DoubleType(), True),
    ]
)
CHECK_SCHEMA = StructType(
    [
        StructField("cab_color", StringType(), True),
        StructField("check", StringType(), True),
        StructField("violations", LongType(), True),
        StructField("passed", BooleanType(), True),
    ]
)
