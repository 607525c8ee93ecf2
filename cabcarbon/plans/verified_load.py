"""From delivered trip files and the lookup CSV to the enriched table, with a log of what each stage wrote.

Every figure of the log is counted on the stored tables after they were
written, not on the data that went into them.  A check that fails is logged
and stops nothing: whether to use the tables is up to the reader of the log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.config import DEFAULT_FLEETS, FleetSpec
from cabcarbon.operators import quality
from cabcarbon.operators.fleets import per_fleet
from cabcarbon.plans import stages
from cabcarbon.sources.factors import read_factor_text
from cabcarbon.sources.trip_files import read_trip_folders
from cabcarbon.sources.writers import read_enriched, write_table

_log = logging.getLogger(__name__)


def _measures(counts: DataFrame, stage: str, fleets: Sequence[FleetSpec]) -> DataFrame:
    """One row per fleet and column of ``counts`` (one row per fleet at most), 0 for a fleet without rows."""
    names = [c for c in counts.columns if c != "cab_color"]
    full = per_fleet(counts.sparkSession, counts, fleets, defaults={c: F.lit(0).cast("long") for c in names})
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("value")) for c in names])
    return full.select(F.lit(stage).alias("stage"), "cab_color", F.inline(rows))


def _count_rows(table: DataFrame) -> DataFrame:
    return table.groupBy("cab_color").agg(F.count(F.lit(1)).alias("rows_written"))


def verified_load(
    spark: SparkSession,
    sources: Sequence[tuple[FleetSpec, str]],
    factor_csv: str,
    warehouse: stages.Warehouse,
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
) -> DataFrame:
    """Load, clean and enrich from files alone; the run's log, which is stored with the findings.

    ``sources`` pairs a fleet with the folder of its trip files.  The log has
    one row per ``stage``, ``cab_color`` and ``measure`` with its ``value``.
    """
    loaded = stages.load(spark, read_trip_folders(spark, sources), read_factor_text(spark, factor_csv), warehouse, fleets)
    lookup_rows = loaded.factors.count()
    plausible = loaded.profile.select("cab_color", F.col("rows").alias("plausible_rows"))
    written = per_fleet(spark, _count_rows(loaded.raw), fleets, defaults={"rows_written": F.lit(0).cast("long")})
    load = written.join(F.broadcast(plausible), "cab_color", "left").na.fill(0).withColumn("lookup_rows", F.lit(lookup_rows))

    cleaned = stages.clean(spark, warehouse, fleets)
    checks = cleaned.checks.select(F.lit("clean").alias("stage"), "cab_color", F.col("check").alias("measure"), F.col("violations").alias("value"))

    stages.enrich(spark, warehouse, fleets)
    enriched = read_enriched(spark, warehouse.enriched)
    months = enriched.groupBy("cab_color").agg(F.count(F.lit(1)).alias("rows_written"), F.count_distinct("month_start").alias("months"))
    nulls = quality.check_not_null(enriched, fleets)
    nulls = nulls.select(
        F.lit("enrich").alias("stage"), "cab_color", F.concat(F.lit("null_"), "column_name").alias("measure"), F.col("null_rows").alias("value")
    )

    log = _measures(load, "load", fleets)
    for part in (_measures(_count_rows(cleaned.clean), "clean", fleets), checks, _measures(months, "enrich", fleets), nulls):
        log = log.unionByName(part)
    write_table(log.repartition(1), warehouse.findings("run_log"))
    log = spark.read.schema(log.schema).parquet(warehouse.findings("run_log"))
    # Five checks and two columns per fleet at most.
    for row in checks.unionByName(nulls).where("value > 0").collect():
        _log.warning("%s, %s: %s is %d", row["stage"], row["cab_color"], row["measure"], row["value"])
    return log
