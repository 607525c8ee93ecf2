"""The configured fleets as a small DataFrame.

Per-fleet results are joined to the fleet list so that a fleet without rows
still shows up, with zeros, and so that reports can be ordered as configured.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, FleetSpec


def fleet_frame(spark: SparkSession, fleets: Sequence[FleetSpec] = DEFAULT_FLEETS) -> DataFrame:
    """``cab_color, taxi_type, factor_key, fleet_order``: one row per configured fleet."""
    rows = [
        F.struct(
            F.lit(f.name).alias("cab_color"),
            F.lit(f.report_name).alias("taxi_type"),
            F.lit(f.factor_key).alias("factor_key"),
            F.lit(i).alias("fleet_order"),
        )
        for i, f in enumerate(fleets)
    ]
    # Generated inside the JVM from literals: no Python data source, no job to plan it.
    return spark.range(1).select(F.inline(F.array(*rows)))


def per_fleet(
    spark: SparkSession,
    result: DataFrame,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    *,
    key: str = "cab_color",
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Give every configured fleet a row of ``result`` (at most one row per fleet).

    Fleets missing from ``result`` get ``defaults`` (NULL for unlisted columns).
    ``result`` is an aggregate with one row per fleet, so it is broadcast.
    """
    listed = fleet_frame(spark, fleets).select(key)
    joined = listed.join(F.broadcast(result), key, "left")
    out = []
    for name in [key] + [c for c in result.columns if c != key]:
        col = F.col(name)
        if defaults and name in defaults:
            col = F.coalesce(col, defaults[name])
        out.append(col.alias(name))
    return joined.select(*out)

