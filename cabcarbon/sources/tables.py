"""The trip and lookup tables of a data folder.

A data folder holds one Parquet table per trip-file layout, each row tagged
with the monthly file (``source_file``) it came from, plus the emission-factor
lookup.  The layouts and the fleet each one belongs to are listed in
:data:`TRIP_LAYOUTS`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.config import DEFAULT_FLEETS, GREEN, YELLOW, FleetSpec
from cabcarbon.sources.conform import conform_trips

# Trip tables of a data folder and the fleet of each: yellow trips come in a
# current (2017-2024) and an early (2015-2016) layout, green trips in one.
TRIP_LAYOUTS: tuple[tuple[str, FleetSpec], ...] = (
    ("yellow_trip_records", YELLOW),
    ("yellow_trip_records_early", YELLOW),
    ("green_trip_records", GREEN),
)
FACTOR_TABLE = "emission_factors"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_layouts(spark: SparkSession, data_dir: str) -> list[tuple[FleetSpec, DataFrame]]:
    """Each trip layout of the folder as (fleet, DataFrame), in its own file schema."""
    return [(fleet, spark.read.parquet(table_path(data_dir, name))) for name, fleet in TRIP_LAYOUTS]


def read_raw_trips(
    spark: SparkSession,
    data_dir: str,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    *,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """All trips of the folder conformed to the raw trip columns (one row per source row)."""
    return conform_trips(read_layouts(spark, data_dir), fleets, extra_columns=extra_columns)


def read_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emission-factor lookup as stored: every column text."""
    return spark.read.parquet(table_path(data_dir, FACTOR_TABLE))
