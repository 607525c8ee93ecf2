"""Reporting from the most advanced stage stored for each fleet.

Reports normally read the enriched table.  When a fleet has not been
enriched yet, the next stage down is used instead, and columns a stage lacks
are derived from those it has: the pickup and dropoff times from the
canonical or the fleet's own timestamp columns, the calendar buckets from the
pickup, and the speed from the times.  A stage without CO2 gives the fleet no
report rows; that is logged, not raised.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, FleetSpec
from cabcarbon.functions.time import calendar_features, elapsed_seconds
from cabcarbon.operators.enrichment import trip_speed
from cabcarbon.schema import ENRICHED_SCHEMA

_log = logging.getLogger(__name__)
_TIMESTAMP_SOURCES = {
    "pickup_datetime": ("pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("dropoff_datetime", "tpep_dropoff_datetime", "lpep_dropoff_datetime"),
}


def _first_present(names: dict[str, str], candidates: Sequence[str]) -> Column:
    present = [F.col(f"`{names[c]}`") for c in candidates if c in names]
    if not present:
        return F.lit(None).cast("timestamp_ntz")
    if candidates[0] in names:
        return present[0]
    return F.coalesce(*present) if len(present) > 1 else present[0]


def derive_report_columns(stage: DataFrame) -> DataFrame | None:
    """The enriched columns from whatever a stage holds; None without a CO2 column."""
    names = {c.lower(): c for c in stage.columns}
    if "trip_co2_kgs" not in names:
        return None
    pickup = _first_present(names, _TIMESTAMP_SOURCES["pickup_datetime"])
    dropoff = _first_present(names, _TIMESTAMP_SOURCES["dropoff_datetime"])
    derived = calendar_features(pickup)
    derived["avg_mph"] = trip_speed(F.col(f"`{names['trip_distance']}`"), elapsed_seconds(pickup, dropoff)) if (
        "trip_distance" in names
    ) else F.lit(None).cast("double")
    derived["pickup_datetime"] = pickup
    derived["dropoff_datetime"] = dropoff
    out = []
    for field in ENRICHED_SCHEMA.fields:
        if field.name in names and field.name not in _TIMESTAMP_SOURCES:
            value = F.col(f"`{names[field.name]}`")
        elif field.name in derived:
            value = derived[field.name]
        else:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return stage.select(*out)


def best_stage_trips(
    spark: SparkSession, stages: Sequence[DataFrame], fleets: Sequence[FleetSpec] = DEFAULT_FLEETS
) -> DataFrame:
    """Per fleet, the rows of the first stage (most advanced first) that has rows of that fleet."""
    picked: list[DataFrame] = []
    for fleet in fleets:
        for stage in stages:
            rows = stage.where(F.col("cab_color") == fleet.name)
            if rows.isEmpty():
                continue
            derived = derive_report_columns(rows)
            if derived is None:
                _log.warning("%s: the most advanced stage has no trip_co2_kgs; no report rows", fleet.name)
            else:
                picked.append(derived)
            break
        else:
            _log.warning("%s: no stage holds trips of this fleet", fleet.name)
    if not picked:
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    out = picked[0]
    for df in picked[1:]:
        out = out.unionByName(df)
    return out
